"""Jobs that connect operators to input sources and output tables.

A job takes a SparkSession and an input location and returns a DataFrame. Jobs that write tables
also take ``output_dir``, the warehouse root. Pass the same root again to resume or refresh, or omit
it for a trial run in a new directory under ``spark.checkpoint.dir``.
"""
