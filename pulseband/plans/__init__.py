"""Named queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They wire together readers, operators, jobs and streams with default parameters. Queries that write
tables use `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
