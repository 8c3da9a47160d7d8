"""Jobs of the sales warehouse: staging, dimensions, fact, reports, checks, audit.

Each job takes a SparkSession and the folder of landed source tables (one
Parquet dataset per table), plus optional settings, and returns a DataFrame.
Jobs that write place their tables under a root folder, by default a fresh one
under the session's shared ``spark.checkpoint.dir``.
"""
