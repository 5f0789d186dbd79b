"""Jobs and reports, organized by domain.

Each module has DataFrame transformations that implement the logic, and entry points of the form
``name(spark, data_dir)`` that run them on the input tables in a directory. Entry points that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
