"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write or publish
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be
expressed in SQL, a ``.sql`` file of the same name beside it holds the reference query, and tests compare the results.
"""
