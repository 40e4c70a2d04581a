"""Batch jobs and reports.

Each takes ``(spark, source)``, where ``source`` is a folder of Parquet tables, the output folder of
an upstream job or a ``Database``. Jobs that modify tables also take ``output``, the warehouse
folder to publish to, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
