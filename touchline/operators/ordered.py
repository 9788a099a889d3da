"""Skew-tolerant window functions that stay exact and parallel when a group is too large for one task.

A standard window sends a whole group to one task. Here an oversized group is range-partitioned into
slices instead. Each slice is scanned independently and aggregated to one summary row; the same scan
over the summaries gives each slice the carry value from the other slices. Normal-sized groups are
not split, and with no oversized groups the plan is just a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from touchline.operators.skew import (
    estimate_group_sizes,
    repartition_for_memory,
    task_rows,
    compute_num_partitions,
)
from touchline.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class _WindowFrames:
    """Window specs that share the same partition keys and sort columns."""

    keys: Sequence[str]
    order: Sequence[Column]

    @property
    def forward(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def whole(self) -> WindowSpec:
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def earlier(self) -> WindowSpec:
        return self.forward.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def later(self) -> WindowSpec:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort order instead.
        return _WindowFrames(
            self.keys, [column.desc() for column in self.order]
        ).earlier


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be evaluated per slice and merged across slices.

    ``scan`` is the window function, ``summary`` aggregates a slice given the value and the sort key,
    and ``merge`` combines the within-slice and cross-slice results.
    If ``at_edge`` is set, the cross-slice result applies only to the boundary row that it matches.
    """

    value: Column
    scan: Callable[[Column, _WindowFrames], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce
    at_edge: Callable[[_WindowFrames], Column] | None = None

    def over(self, frames: _WindowFrames, carry: Column | None = None) -> Column:
        """Evaluate the measure over ``frames``, merging in the ``carry`` from other slices if given."""
        if carry is not None and self.at_edge:
            carry = when(self.at_edge(frames), carry)
        return self.merge(
            self.scan(self.value, frames), lit(None) if carry is None else carry
        )


def lag_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's value, or null in a group's first row."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: lag(column).over(frames.forward),
        summary=max_by,
        at_edge=lambda frames: lag(_SLICE_COLUMN).over(frames.forward).isNull(),
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value, or null in a group's last row."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: lead(column).over(frames.forward),
        summary=min_by,
        at_edge=lambda frames: lead(_SLICE_COLUMN).over(frames.forward).isNull(),
    )


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: last(column, ignorenulls=True).over(frames.earlier),
        summary=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
    )


def next_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the first non-null value in the following rows."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: last(column, ignorenulls=True).over(frames.later),
        summary=lambda column, sort_key: min_by(
            column, when(column.isNotNull(), sort_key)
        ),
    )


def min_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the minimum non-null value in the preceding rows."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: F.min(column).over(frames.earlier),
        summary=lambda column, _: F.min(column),
        merge=least,
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows, or 0 if there are no non-null values."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: F.sum(column).over(frames.earlier),
        summary=lambda column, _: F.sum(column),
        merge=lambda local_sum, carry: coalesce(local_sum, lit(0))
        + coalesce(carry, lit(0)),
    )


def count_before() -> WindowMeasure:
    """Return a measure for the number of preceding rows."""
    return sum_before(lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return WindowMeasure(
        _to_column(value),
        scan=lambda column, frames: F.sum(column).over(frames.whole),
        summary=lambda column, _: F.sum(column),
        merge=lambda local_sum, carry: coalesce(carry, local_sum),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support window measures. See :func:`build_ordered_groups`."""

    _ordinary: DataFrame
    _sliced: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[Column]
    _sliced_rows: int

    @property
    def rows(self) -> DataFrame:
        """All rows, with the measures added so far."""
        return (
            self._ordinary
            if self._sliced is None
            else self._ordinary.unionByName(self._sliced.drop(_SLICE_COLUMN))
        )

    def add(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add one column per measure, named by its keyword."""
        frames = _WindowFrames(self._keys, self._order)
        columns = {name: measure.over(frames) for name, measure in measures.items()}
        sliced = None if self._sliced is None else self._add_across_slices(measures)
        return replace(
            self, _ordinary=self._ordinary.withColumns(columns), _sliced=sliced
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows used by subsequent measures. Normal-sized groups are not reshuffled."""
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from row-level expressions."""
        return self._map(lambda df: df.withColumns(columns))

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        sliced = None if self._sliced is None else transform(self._sliced)
        return replace(self, _ordinary=transform(self._ordinary), _sliced=sliced)

    def _add_across_slices(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
        sliced = materialize(self._sliced)
        slice_frames = _WindowFrames([_SLICE_COLUMN], self._order)
        summary_frames = _WindowFrames(self._keys, [col(_SLICE_COLUMN)])
        summaries = sliced.groupBy(*self._keys, _SLICE_COLUMN).agg(
            *(
                measure.summary(measure.value, struct(*self._order)).alias(name)
                for name, measure in measures.items()
            )
        )
        carry_struct = struct(
            *(
                measure.scan(col(name), summary_frames).alias(name)
                for name, measure in measures.items()
            )
        )
        # There is one carry row per slice, and the join reuses the shuffle required by the window.
        carries = summaries.select(_SLICE_COLUMN, carry_struct.alias("_carried")).hint(
            "shuffle_hash"
        )
        columns = {
            name: measure.over(slice_frames, col("_carried")[name])
            for name, measure in measures.items()
        }
        sliced = repartition_for_memory(sliced, [_SLICE_COLUMN], self._sliced_rows)
        return sliced.join(carries, _SLICE_COLUMN).withColumns(columns).drop("_carried")


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    distinct: bool = False,
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort each group by ``order``, ascending with nulls first.

    The sort key must be unique within a group, except for exact duplicate rows removed by ``distinct``.
    ``sized_by`` and ``row_weight`` are as in :func:`touchline.operators.skew.split_by_group_size`.
    """
    order = [_to_column(column) for column in order]
    sizes = estimate_group_sizes(df if sized_by is None else sized_by, keys, row_weight)
    ordinary, oversized = sizes.split(df)
    ordinary = repartition_for_memory(ordinary, keys, sizes.ordinary_rows)
    if distinct:
        # Duplicates are adjacent in the sort that the measures already require, so lag is cheaper than hashing.
        is_duplicate = (
            lag(struct(*order))
            .over(_WindowFrames(keys, order).forward)
            .eqNullSafe(struct(*order))
        )
        ordinary = (
            ordinary.withColumn("_is_copy", is_duplicate)
            .where(~col("_is_copy"))
            .drop("_is_copy")
        )
    if oversized is not None:
        partitioned = _partition_by_range(
            oversized.distinct() if distinct else oversized,
            [*keys, *order],
            sizes.oversized_rows,
        )
        oversized = partitioned.withColumn(
            _SLICE_COLUMN, struct(*keys, spark_partition_id().alias("_range"))
        )
    return OrderedGroups(ordinary, oversized, list(keys), order, sizes.oversized_rows)


def _partition_by_range(
    df: DataFrame, order: Sequence[Column | str], estimated_rows: int
) -> DataFrame:
    """Range-partition ``df``, scaling the partition count with ``estimated_rows`` to bound partition size."""
    spark = df.sparkSession
    if estimated_rows <= task_rows(spark):
        return df.repartitionByRange(*order)
    return df.repartitionByRange(compute_num_partitions(spark, estimated_rows), *order)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
