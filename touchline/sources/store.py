"""Output tables stored as partitioned Parquet.

Overwrites use Spark's dynamic partition overwrite, which stages new files and commits them only
after the whole job succeeds. If a job fails or loses executors, the existing rows remain
readable. Each table supports one writer at a time.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    first,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    rank,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.functions.logic import all_not_null
from touchline.operators.skew import repartition_for_memory, join_lookup, task_rows
from touchline.schemas import INT, STRING, build_schema
from touchline.session import make_unique_path, temporary_setting
from touchline.sources.files import Location

DEFAULT_BUCKETS = 8

_TARGET_BUCKET_BYTES = 512 * 2**20
_MAX_BROADCAST_KEYS = 1_000_000
# Salted groups are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_GROUPS_PER_TASK = 4


def resolve_output_folder(spark: SparkSession, target: str | None) -> Location:
    """Return a job's output folder: ``target`` if given, otherwise a unique path under the shared folder."""
    return Location(spark, target or make_unique_path(spark, "output"))


class PartitionedTable:
    """A table partitioned by one column, whose partitions can be read or overwritten independently.

    The column must have low cardinality and path-safe values, such as dates or metric names. With
    ``rebalance``, a shuffle compacts each small partition into one file and splits large ones across
    tasks. Without it, every task writes a file to each partition for which it has rows.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_column: str,
        rebalance: bool = True,
    ):
        self.location = location
        self.schema = schema
        self.partition_column = partition_column
        self.rebalance = rebalance

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default). Return an empty DataFrame if the table does not exist."""
        spark = self.location.spark
        if not self.location.exists():
            return spark.createDataFrame([], self.schema).limit(0)
        df = (
            spark.read.schema(self.schema)
            .parquet(self.location.path)
            .select(self.schema.names)
        )
        return (
            df
            if partitions is None
            else df.where(col(self.partition_column).isin(list(partitions)))
        )

    def partitions_of(self, df: DataFrame) -> Counter:
        """Return the row count for each partition value in ``df``, sorted by partition value."""
        return Counter(
            dict(sorted(df.groupBy(self.partition_column).count().collect()))
        )

    def replace(self, df: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows."""
        folders = [
            self.location / f"{self.partition_column}={value}" for value in partitions
        ]
        old_files = (
            [folder.first_match("*.parquet") for folder in folders]
            if self.location.exists()
            else []
        )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.location.path)
        for folder, old_file in zip(folders, old_files):
            if old_file and old_file.exists():
                empty_df = df.to(self.schema).drop(self.partition_column).limit(0)
                empty_df.write.mode("overwrite").parquet(folder.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplication."""
        self._writer(df).mode("append").parquet(self.location.path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> list:
        """Append rows whose key is not yet in the table, and return the partition values in ``df``.

        Rows that share a key must be exact duplicates. Only keys in the affected partitions are
        read, and a retry after a failure appends only the missing rows. This takes a single
        shuffle: each write task also deduplicates its rows and filters out existing keys.
        """
        row_counts = self.partitions_of(df)
        if not (partitions := list(row_counts)):
            return partitions
        row_counts += self._stored_sizes(partitions)
        existing_df = self.read(partitions).select(
            *dict.fromkeys([self.partition_column, *key]), lit(True).alias("_old")
        )
        incoming_df = df.to(self.schema).withColumn("_old", lit(False))
        combined_df = self._in_lots(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            key,
            row_counts,
        )
        window_columns = list(dict.fromkeys([self.partition_column, "_lot", *key]))
        value_columns = (
            name for name in self.schema.names if name not in window_columns
        )
        key_window = Window.partitionBy(*window_columns).orderBy(
            desc("_old"), *value_columns
        )
        key_exists = first("_old").over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        ) & all_not_null(*key)
        is_duplicate = row_number().over(key_window) > rank().over(key_window)
        flagged_df = combined_df.withColumn(
            "_known", col("_old") | key_exists | is_duplicate
        )
        new_df = flagged_df.where(~col("_known")).select(self.schema.names)
        new_df.write.partitionBy(self.partition_column).mode("append").parquet(
            self.location.path
        )
        return partitions

    def _stored_sizes(self, partitions: Iterable) -> Counter:
        """Return row counts for the given partitions, which Spark's V2 Parquet reader gets from file footers."""
        spark = self.location.spark
        folders = (
            self.location / f"{self.partition_column}={value}" for value in partitions
        )
        if not (paths := [folder.path for folder in folders if folder.exists()]):
            return Counter()
        with (
            temporary_setting(spark, "spark.sql.sources.useV1SourceList", ""),
            temporary_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
        ):
            reader = spark.read.schema(self.schema).option(
                "basePath", self.location.path
            )
            return self.partitions_of(reader.parquet(*paths))

    def _in_lots(
        self, df: DataFrame, key: Sequence[str], row_counts: Mapping
    ) -> DataFrame:
        """Salt partitions by key hash into bounded groups (``_lot``) using ``row_counts``, and repartition by group."""
        rows_per_group = task_rows(df.sparkSession) / _GROUPS_PER_TASK
        group_counts = lit(
            [math.ceil(row_count / rows_per_group) for row_count in row_counts.values()]
        )
        num_groups = map_from_arrays(lit(list(row_counts)), group_counts)[
            col(self.partition_column)
        ]
        salted_df = df.withColumn("_lot", pmod(xxhash64(*key), num_groups))
        return repartition_for_memory(
            salted_df,
            [self.partition_column, "_lot"],
            sum(row_counts.values()),
            always=True,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.to(self.schema)
        output_df = (
            df.hint("rebalance", self.partition_column) if self.rebalance else df
        )
        return output_df.write.partitionBy(self.partition_column)


class FullRefreshTable:
    """A table that is fully overwritten on every write.

    Rows are stored in a single partition, ``edition=current``, because Spark deletes an unpartitioned
    table's data before computing the new rows.
    """

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the table, raising an error if it has never been written."""
        return self.location.spark.read.schema(self.schema).parquet(
            (self.location / "edition=current").path
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, committing only after all rows are written."""
        table = PartitionedTable(
            self.location,
            build_schema(self.schema, edition=STRING),
            "edition",
            rebalance=False,
        )
        table.replace(df.withColumn("edition", lit("current")), ["current"])
        (self.location / "edition=current").make_folder()


class KeyedTable:
    """A hash-bucketed table updated by key. An update writes only the affected buckets, once each.

    Bucket ``n`` has two slot folders under ``_slots``, numbered ``2n`` and ``2n + 1``. The manifest
    ``_current.json`` lists each bucket's active slot. An update writes to the inactive slots and then
    replaces the manifest, so a failure at any point leaves either the old table or the new one. Readers
    use the manifest, and the files they read are not overwritten until the second subsequent update.

    The bucket count is at least ``buckets``, increases as the table grows, and never decreases.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: Sequence[str],
        buckets: int = DEFAULT_BUCKETS,
    ):
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.schema = schema
        self.key = list(key)
        self._least_buckets = buckets
        self._slots = PartitionedTable(
            location / "_slots", build_schema(schema, slot=INT), "slot"
        )
        self._pointer = location / "_current.json"

    def read(self) -> DataFrame:
        """Read the table. Return an empty DataFrame if it has never been written."""
        return self._read(self._current())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, scanning only the matching buckets."""
        if not (slots := self._current()):
            return self._read([])
        bucket_ids, join_keys_df = self._touched(keys_df, len(slots))
        return join_lookup(
            self._read([slots[bucket] for bucket in bucket_ids]),
            join_keys_df,
            self.key,
            "left_semi",
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without merging it with existing rows. Not idempotent: a retry appends duplicates."""
        if slots := self._resized():
            self._slots.append(self._placed(df, slots))
        else:
            self._lay_out(df, self._least_buckets, [])

    def merge(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert ``df`` by applying ``merge_fn`` to the existing and new rows. It must handle keys independently."""
        self._rewrite(
            df,
            lambda existing_df, _: merge_fn(
                existing_df.unionByName(df.to(self.schema))
            ),
        )

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows whose key is in ``keys_df`` with ``df``, which may have fewer rows or be empty."""

        def replace_rows(existing_df: DataFrame, stale_keys_df: DataFrame) -> DataFrame:
            return join_lookup(
                existing_df, stale_keys_df, self.key, "left_anti"
            ).unionByName(df.to(self.schema))

        self._rewrite(keys_df, replace_rows)

    def _rewrite(
        self, keys_df: DataFrame, update_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets for ``keys_df`` by applying ``update_fn`` to their existing rows and those keys."""
        if not (slots := self._resized()):
            self._lay_out(
                update_fn(self._read([]), keys_df.select(self.key)),
                self._least_buckets,
                [],
            )
            return
        bucket_ids, join_keys_df = self._touched(keys_df, len(slots))
        if stale_slots := {slots[bucket] for bucket in bucket_ids}:
            new_slots = [slot ^ 1 if slot in stale_slots else slot for slot in slots]
            self._commit(
                update_fn(self._read(stale_slots), join_keys_df), new_slots, slots
            )

    def _resized(self) -> list[int]:
        """Rebucket the table if it needs more buckets, and return the active slots."""
        slots = self._current()
        required_buckets = (
            math.ceil(self._slots.location.size() / _TARGET_BUCKET_BYTES)
            if slots
            else 0
        )
        if slots and max(required_buckets, self._least_buckets) > len(slots):
            self._lay_out(
                self._read(slots), max(2 * required_buckets, self._least_buckets), slots
            )
            return self._current()
        return slots

    def _lay_out(self, df: DataFrame, buckets: int, previous_slots: list[int]) -> None:
        active_slots = set(previous_slots)
        self._commit(
            df,
            [2 * bucket + (2 * bucket in active_slots) for bucket in range(buckets)],
            previous_slots,
        )

    def _commit(
        self, df: DataFrame, slots: list[int], previous_slots: list[int]
    ) -> None:
        """Write ``df`` to the newly assigned slots, then update the manifest to ``slots``."""
        self._slots.replace(self._placed(df, slots), set(slots) - set(previous_slots))
        self._pointer.write_text(json.dumps(slots))

    def _current(self) -> list[int]:
        return json.loads(self._pointer.read_text() or "[]")

    def _read(self, slots: Collection[int]) -> DataFrame:
        return self._slots.read(slots).drop("slot")

    def _placed(self, df: DataFrame, slots: list[int]) -> DataFrame:
        return df.withColumn(
            "slot",
            from_json(lit(json.dumps(slots)), "array<int>")[self._bucket(len(slots))],
        )

    def _touched(self, keys_df: DataFrame, buckets: int) -> tuple[list[int], DataFrame]:
        """Return the affected bucket IDs and join keys. Small key sets are broadcast to avoid shuffling the table."""
        if (
            keys_df.isLocal()
            and len(bucket_rows := keys_df.select(self._bucket(buckets)).collect())
            <= _MAX_BROADCAST_KEYS
        ):
            # Bucket IDs for a driver-local DataFrame are computed without launching a Spark job.
            return sorted({bucket for (bucket,) in bucket_rows}), broadcast(
                keys_df.select(self.key)
            )
        row_counts = dict(keys_df.groupBy(self._bucket(buckets)).count().collect())
        distinct_df = keys_df.select(self.key).distinct()
        return sorted(row_counts), (
            broadcast(distinct_df)
            if sum(row_counts.values()) <= _MAX_BROADCAST_KEYS
            else distinct_df
        )

    def _bucket(self, buckets: int) -> Column:
        typed_key = (col(name).cast(self.schema[name].dataType) for name in self.key)
        return pmod(xxhash64(*typed_key), lit(buckets)).cast("int")
