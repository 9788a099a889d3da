"""Read-only reports: functions that take ``(spark, source)`` and query the feed tables."""
