"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output accept an ``output_dir``. If it is omitted, they write under
``spark.checkpoint.dir``, where the output is kept for the lifetime of the application.
"""
