"""Batch jobs.

Every job takes a SparkSession and the directory of landed tables and returns a DataFrame.
Jobs that write output also take ``output_dir``; if it is omitted, they write to scratch space that
lasts for the lifetime of the Spark application.
"""
