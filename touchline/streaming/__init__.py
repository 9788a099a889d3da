"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. Since a state
store could then never evict old entries, jobs keep their state in partitioned tables instead.
Each batch rewrites only the affected partitions.
"""
