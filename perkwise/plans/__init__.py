"""Batch jobs.

Every job takes a Spark session and a source, which is a folder of tables or a `Warehouse`, and
returns its main result as a DataFrame. Jobs that write results also take an `output_dir`,
which defaults to a new folder under `spark.checkpoint.dir`.
"""
