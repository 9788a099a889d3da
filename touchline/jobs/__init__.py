"""Batch jobs: functions that take ``(spark, source, target)``, write tables and read them back.

If ``target`` is omitted, a job writes to a new folder under ``spark.checkpoint.dir``.
"""
