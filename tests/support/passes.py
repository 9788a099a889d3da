"""Counting how often rows are read."""

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def with_read_counter(rows: DataFrame, tally: Accumulator) -> DataFrame:
    """The same rows, each of which adds one to ``tally`` whenever it is read."""

    def note() -> bool:
        tally.add(1)
        return True

    return rows.where(udf(note, "boolean").asNondeterministic()())
