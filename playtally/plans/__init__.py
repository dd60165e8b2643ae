"""Batch jobs that read a dataset, write tables and return the written data.

Every job takes a Spark session, an input directory and an optional output directory. The output defaults to a new
directory under `spark.checkpoint.dir`.
"""
