"""Structured Streaming jobs over report files and the rate feed."""
