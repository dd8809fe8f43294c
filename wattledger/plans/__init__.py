"""Named reports and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs write under ``output_dir``, which defaults to a new directory in the cluster's shared scratch space.
Each ``*_sql`` module holds the DuckDB reference queries that tests compare with the matching plans.
"""
