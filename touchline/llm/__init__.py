"""Operators that prepare a text corpus for training: filtering, deduplication, mixing and packing.

Unless documented otherwise, an operator preserves every input row and column and adds its result
columns. A result column overwrites an input column of the same name; no other name collisions are
possible. Null text is treated as an empty string, and empty input produces an empty result.

Most operators trigger Spark jobs eagerly. They materialize their results under
``spark.checkpoint.dir``, so losing an executor only requires recomputing the current step.
"""
