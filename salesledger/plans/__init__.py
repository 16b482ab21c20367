"""One job per question, each a function of (spark, tables_dir)."""
