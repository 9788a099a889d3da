"""Data skew utilities: bound partition sizes, detect oversized groups and join on hot keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from touchline.session import materialize

MAX_GROUP_ROWS_SETTING = "spark.touchline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
TASK_ROWS_SETTING = "spark.touchline.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Expected number of sampled rows for a group at the limit, which estimates its size to within about 10%.
_SAMPLED_ROWS_AT_LIMIT = 100
_MAX_BROADCAST_GROUPS = 10_000
_MAX_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class GroupSizes:
    """The keys of the ``oversized`` groups (or None) and estimated row totals for ordinary and oversized groups."""

    keys: Sequence[str]
    oversized: DataFrame | None
    ordinary_rows: int
    oversized_rows: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into ordinary and oversized groups. The second result is None if no group is oversized."""
        if self.oversized is None:
            return df, None
        ordinary_df, oversized_df = (
            join_lookup(df, self.oversized, self.keys, how)
            for how in ("left_anti", "left_semi")
        )
        return ordinary_df, oversized_df


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the target row count for a sorting task, across all its groups."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> GroupSizes:
    """Identify groups that are too large for one task and estimate row counts for partitioning.

    Sizes are estimated from a sample of the key columns, with each row counted ``row_weight``
    times. The estimate affects only the choice of plan and the partition count, never the result.
    A small set of keys gets a broadcast hint; a larger one is fully materialised for a shuffle join.
    """
    limit = max(1, max_group_rows(df.sparkSession) // row_weight)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"))
    )
    is_oversized = col("_sampled") > limit * fraction
    sample_counts = dict(sizes.groupBy(is_oversized).agg(F.sum("_sampled")).collect())
    ordinary_rows, oversized_rows = (
        round(sample_counts.get(flag, 0) * row_weight / fraction)
        for flag in (False, True)
    )
    oversized_keys = (
        materialise_join_keys(
            sizes.where(is_oversized).select(*keys), _MAX_BROADCAST_GROUPS
        )
        if oversized_rows
        else None
    )
    return GroupSizes(keys, oversized_keys, ordinary_rows, oversized_rows)


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> DataFrame | None:
    """Return the keys of the oversized groups found by :func:`estimate_group_sizes`, or None if there are none."""
    return estimate_group_sizes(df, keys, row_weight).oversized


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ordinary and oversized groups. The second result is None if no group is oversized.

    Triggers one or two small jobs. If ``df`` is expensive to compute, pass a cheaper DataFrame
    whose groups are at least as large as ``sized_by``.
    """
    return estimate_group_sizes(
        df if sized_by is None else sized_by, keys, row_weight
    ).split(df)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
    spread: str = "id",
) -> DataFrame:
    """Apply ``reduce_fn``, which reduces each group through finer groupings, such as a top N per price.

    Ordinary groups are repartitioned by key once, so the reduction needs no further shuffle. Oversized
    groups are repartitioned by the ``spread`` column and shuffled at each step, so they are small by the
    time they reach a single task. ``reduce_fn`` may first expand each row into ``row_weight`` rows.
    """
    if not keys:
        return reduce_fn(df)
    sizes = estimate_group_sizes(df if sized_by is None else sized_by, keys, row_weight)
    ordinary_df, oversized_df = sizes.split(df)
    reduced_df = reduce_fn(
        repartition_for_parallelism(ordinary_df, keys, sizes.ordinary_rows)
    )
    if oversized_df is None:
        return reduced_df
    return reduced_df.unionByName(
        reduce_fn(
            oversized_df.repartition(
                compute_num_partitions(df.sparkSession, sizes.oversized_rows), spread
            )
        )
    )


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the smallest multiple of the core count that keeps rows per partition within :func:`task_rows`."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * task_rows(spark))))


def repartition_for_memory(
    df: DataFrame, keys: Sequence[str], row_count: int, always: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count`` to bound task memory.

    Spark sizes partitions by compressed bytes, up to a fixed partition count, which is a poor proxy for
    the memory needed to sort them. Small inputs are returned unchanged unless ``always`` is set.
    """
    if keys and _needs_more_partitions(df.sparkSession, row_count):
        return df.repartition(compute_num_partitions(df.sparkSession, row_count), *keys)
    return df.repartition(*keys) if keys and always else df


def repartition_for_parallelism(
    df: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Repartition groups of bounded size by ``keys`` ahead of compute-heavy work.

    Spark coalesces partitions by byte size alone, which would leave cores idle. An explicit partition count
    prevents that, and is used unless the session configures far more shuffle partitions than it has cores.
    Given ``row_count``, this uses at least as many partitions as :func:`repartition_for_memory`.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_within_task_limit = (
        num_partitions <= _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if is_within_task_limit and row_count <= num_partitions * task_rows(spark):
        return df.repartition(num_partitions, *keys)
    return repartition_for_memory(df, keys, row_count, always=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise and count ``df``, adding a broadcast hint only if it has at most ``max_rows`` rows."""
    df = materialize(df)
    return broadcast(df) if df.count() <= max_rows else df


def collect_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Materialise a narrow DataFrame, on the driver if it has at most ``max_rows`` rows. Return None if it is empty."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(df)
    return (
        df.sparkSession.createDataFrame(arrow_table, df.schema)
        if arrow_table.num_rows
        else None
    )


def materialise_join_keys(keys_df: DataFrame, max_rows: int) -> DataFrame | None:
    """Materialise a narrow DataFrame of join keys, or return None if it is empty.

    Hints a broadcast join up to ``max_rows`` rows and a shuffle hash join above that, so the wide side is never sorted.
    """
    arrow_table = keys_df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialize(keys_df).hint("shuffle_hash")
    return (
        broadcast(keys_df.sparkSession.createDataFrame(arrow_table, keys_df.schema))
        if arrow_table.num_rows
        else None
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on keys that may be skewed in ``df``.

    Spark's skew join optimisation applies only if both sides are shuffled just before the join. A
    lookup that was aggregated or ranked by the same keys would skip that shuffle, so the join keys are
    packed into one struct, by which neither side is partitioned yet.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.select(struct(*keys).alias("_key"), *value_columns)
    return df.join(keyed_lookup, struct(*keys) == col("_key"), how).drop("_key")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Run a salted :func:`join_lookup` against a much smaller lookup, which is replicated once per salt.

    Every key in ``df``, skewed or not, is distributed over ``num_salts`` buckets by hashing the ``spread`` column.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(spread), lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return join_lookup(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other_df``. Keys may be skewed on either side."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` up to 1,000, Spark applies the group limit before the shuffle, so large groups are not a concern.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], *recency_columns: str
) -> DataFrame:
    """Return the latest row of each group, as ordered by ``recency_columns``."""
    return top_n_per_group(
        df, keys, [desc(name) for name in recency_columns], 1, "_age"
    ).drop("_age")


def _needs_more_partitions(spark: SparkSession, row_count: int) -> bool:
    """Check whether tasks could exceed the target row count, as Spark may coalesce a shuffle to one partition per core."""
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return row_count > min_partitions * task_rows(spark)
