"""tessera: batch, streaming and machine-learning jobs for taxi, ride, movie,
payment, search, blog and lesson data, written as DataFrame functions on
Spark SQL, Structured Streaming and Spark ML.

Packages:
    sources    readers and writers (text, CSV, Parquet, JSON responses, tables, topics)
    functions  column expressions (text, dates and zones, JSON messages, UDFs)
    operators  reusable relational building blocks (filters, aggregates, joins,
               ranking, keyed operations, splits)
    ml         feature pipelines, regression tuning, matrix factorisation
    streaming  Structured Streaming jobs with checkpoints
    plans      the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
