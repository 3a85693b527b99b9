"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Most also take ``out_dir``, where they write their tables and reuse any up-to-date tables from earlier jobs.
If it is omitted, tables are written to a new directory under ``spark.checkpoint.dir``.
"""
