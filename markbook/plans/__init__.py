"""Predefined queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a job with a sink give it a new directory under ``spark.checkpoint.dir`` and return
the job's output. The input folder is never modified.
"""
