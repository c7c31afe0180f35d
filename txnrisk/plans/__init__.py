"""Jobs: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that keep models or tables write them below ``spark.checkpoint.dir``.
"""
