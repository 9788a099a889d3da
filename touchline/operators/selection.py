"""Select the optimal rows of each group under a budget and a quota (a knapsack problem).

Only the top ``quota`` rows at each price can be selected. Spark filters out the others before the
shuffle, which leaves at most ``quota`` rows per affordable price regardless of group size. A row is
also dominated if ``quota`` rows outrank it at the same or a lower price, and Spark prunes such rows over
progressively wider price ranges. The remaining rows form the shortlist, which a vectorised dynamic program
solves exactly. The shortlist embeds the full rows, so the table is scanned once and never joined back.

Ties are broken by lowest cost, then by the lexicographically smallest list of ids sorted in descending order.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DecimalType, IntegralType

from touchline.functions.numbers import to_millionths
from touchline.operators import knapsack
from touchline.operators.skew import top_n_per_group
from touchline.session import register_module_by_value

# Spark's maximum-precision decimal type. The job fails if a squad's total score overflows it.
SCORE_SUM_TYPE = pa.decimal128(38, 0)
# Each price range merges 64 narrower ranges. This value does not affect results.
_RANGE_BITS = 6

register_module_by_value(knapsack.__name__)


def select_under_budget(
    df: DataFrame,
    *,
    group_by: Sequence[str],
    id_column: str,
    cost_column: str,
    value_column: str,
    budget: int,
    quota: int,
    fill_quota: bool = False,
) -> DataFrame:
    """Return the rows of each group that maximise total value at a total cost of at most ``budget``.

    Ids must be unique within a group and costs must be integers; fractional values are compared in
    millionths. Rows with a null or negative cost, or without a finite value, are never selected. Up
    to ``quota`` rows with a positive value are selected. With ``fill_quota``, exactly ``quota`` are
    selected regardless of sign, and a group that cannot afford that many returns no rows. The optimum
    is exact for values, budgets and quotas of any size.
    """
    if budget < 0 or quota < 1:
        raise ValueError("the budget must be at least 0 and the quota at least 1")
    if not isinstance(df.schema[cost_column].dataType, IntegralType):
        raise TypeError(f"{cost_column} must hold whole numbers")
    entries = to_entries(
        df, group_by, col(id_column), col(cost_column), col(value_column)
    )
    shortlisted = top_n_per_price(
        entries.where(is_candidate(lit(budget), fill_quota)), group_by, quota
    )
    groups = _prune_dominated_by_group(shortlisted, group_by, quota, budget)

    def solve(
        indices: list[int], costs: np.ndarray, scores: np.ndarray
    ) -> list[int] | None:
        best = knapsack.find_best_choice(costs, scores, quota, budget, fill_quota)
        return best and [indices[item] for item in best.picks]

    picks = solve_shortlists(
        col("_shortlist"), ["_cost", "_score"], solve, pa.list_(pa.int32())
    )
    picked_rows = inline(get_picked_rows(col("_shortlist"), col("_picks")))
    return (
        groups.withColumn("_picks", picks)
        .select(*group_by, picked_rows)
        .select(df.columns)
    )


def to_entries(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Column,
    cost: Column,
    value: Column,
    *extra_columns: Column,
) -> DataFrame:
    """Select ``keys``, ``_id``, ``_cost``, an integer ``_score``, the non-key columns as ``_row``, and ``extra_columns``."""
    value_type = df.select(value).schema[0].dataType
    is_integral = isinstance(value_type, IntegralType) or (
        isinstance(value_type, DecimalType) and value_type.scale == 0
    )
    return df.select(
        *keys,
        row_id.alias("_id"),
        cost.cast("long").alias("_cost"),
        (value if is_integral else to_millionths(value)).alias("_score"),
        struct(*(name for name in df.columns if name not in keys)).alias("_row"),
        *extra_columns,
    )


def is_candidate(budget: Column, fill_quota: bool) -> Column:
    """Check that an entry is within budget and has a positive score, or any non-null score with ``fill_quota``."""
    score = col("_score")
    return col("_cost").between(0, budget) & (
        score.isNotNull() if fill_quota else score > 0
    )


def top_n_per_price(entries: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` entries by score for each group and price, ranked in ``_rank``."""
    return top_n_per_group(
        entries, [*keys, "_cost"], [desc("_score"), "_id"], n, "_rank"
    )


def entry_struct(*extra_fields: str) -> Column:
    """Build the struct that represents an entry in a shortlist."""
    return struct("_id", "_cost", "_score", "_row", *extra_fields)


def get_picked_rows(shortlist: Column, picks: Column) -> Column:
    """Return the rows at the given shortlist indices."""
    return transform(picks, lambda index: get(shortlist, index)["_row"])


def solve_frontier(
    shortlist: Column,
    quota: int,
    budget: int,
    fill_quota: bool = False,
    min_budget: int = 0,
) -> Column:
    """Compute the Pareto frontier of choices for budgets from ``min_budget`` to ``budget``, by ascending cost.

    Each choice is a struct of ``cost``, ``score`` and ``picks``, the shortlist indices of its
    entries. The optimum for a given budget is the last choice whose cost does not exceed it.
    """

    def solve(indices: list[int], costs: np.ndarray, scores: np.ndarray) -> list[tuple]:
        choices = knapsack.compute_pareto_frontier(
            costs, scores, quota, budget, fill_quota, min_budget
        )
        return [
            (cost, score, [indices[item] for item in picks])
            for cost, score, picks in choices
        ]

    choice_type = pa.struct(
        {"cost": pa.int64(), "score": SCORE_SUM_TYPE, "picks": pa.list_(pa.int32())}
    )
    return solve_shortlists(
        shortlist, ["_cost", "_score"], solve, pa.list_(choice_type)
    )


def solve_shortlists(
    shortlist: Column, fields: Sequence[str], solve: Callable, return_type: pa.DataType
) -> Column:
    """Call ``solve`` on each shortlist with the indices and ``fields`` of its entries, ordered by id.

    Only the ids and those fields are sent to Python, as Arrow batches; the full rows stay in the JVM.
    """

    def solve_batch(ids: pa.Array, *columns: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(ids.value_lengths().to_numpy()).tolist()
        flat_ids, *flat_columns = (
            column.flatten().to_numpy(zero_copy_only=False)
            for column in (ids, *columns)
        )
        results = []
        for start, end in zip([0, *end_offsets], end_offsets):
            indices = np.argsort(flat_ids[start:end])
            results.append(
                solve(
                    indices.tolist(),
                    *(values[start:end][indices] for values in flat_columns),
                )
            )
        return pa.array(results, return_type)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in every pushed-down filter.
    solver_udf = arrow_udf(
        solve_batch, from_arrow_type(return_type)
    ).asNondeterministic()
    return solver_udf(*(shortlist[name] for name in ("_id", *fields)))


def _prune_dominated_by_group(
    entries: DataFrame, keys: Sequence[str], quota: int, budget: int
) -> DataFrame:
    """Collect each group's undominated entries as ``_shortlist``, pruning each price range before merging it."""
    ranges = entries.select(
        *keys, col("_cost").alias("_range"), array(entry_struct()).alias("_shortlist")
    )
    parent_range = shiftright("_range", _RANGE_BITS).alias("_range")
    merged = flatten(collect_list("_shortlist"))
    for _ in range(0, max(1, int(budget).bit_length()), _RANGE_BITS):
        ranges = ranges.groupBy(*keys, parent_range).agg(
            _prune_dominated(merged, quota).alias("_shortlist")
        )
    return ranges.drop("_range")


def _prune_dominated(shortlist: Column, quota: int) -> Column:
    """Drop entries outranked by at least ``quota`` others of equal or lower cost. Break score ties by lower cost, then id."""

    def compare_entries(left: Column, right: Column) -> Column:
        left_key = struct(left["_cost"], right["_score"], left["_id"])
        right_key = struct(right["_cost"], left["_score"], right["_id"])
        return when(left_key < right_key, -1).when(left_key > right_key, 1).otherwise(0)

    def make_accumulator(retained: Column, top_scores: Column) -> Column:
        return struct(retained.alias("kept"), top_scores.alias("leaders"))

    def merge_entry(acc: Column, entry: Column) -> Column:
        top_scores = acc["leaders"]
        score = entry["_score"]
        is_below_quota = size(top_scores) < quota
        remaining_scores = when(is_below_quota, top_scores).otherwise(
            F.slice(top_scores, 2, size(top_scores))
        )
        updated = make_accumulator(
            concat(acc["kept"], array(entry)),
            sort_array(concat(remaining_scores, array(score))),
        )
        return when(is_below_quota | (score > get(top_scores, 0)), updated).otherwise(
            acc
        )

    empty = F.slice(shortlist, 1, 0)
    return aggregate(
        array_sort(shortlist, compare_entries),
        make_accumulator(empty, empty["_score"]),
        merge_entry,
    )["kept"]
