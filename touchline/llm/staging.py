"""Staging tables in the shared folder that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import make_unique_path, temporary_setting
from touchline.sources.files import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that persists for the lifetime of the shared folder."""
    return _materialize_to_parquet(rows, make_unique_path(rows.sparkSession, "table"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with temporary_folder(spark) as temp_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, (temp_dir / uuid.uuid4().hex).path
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Shuffle files are not read again after the write, so clean them up to keep only one step's on disk at a time.
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
