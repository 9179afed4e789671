"""Job entry points. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
