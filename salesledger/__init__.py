"""Daily app-store sales reports turned into one euro sales table, on Spark.

``plans`` holds one job per question, each a function ``(spark, tables_dir)``
returning a DataFrame; ``operators`` and ``functions`` are the DataFrame and
Column building blocks they are made of; ``sources`` reads the input tables
or a folder of report files; ``streaming`` holds the Structured Streaming jobs.
"""
