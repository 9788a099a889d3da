"""Compare players with equally priced or cheaper players in the same league and position, without a self-join.

Players are sorted by price, so each one only needs to be compared with the preceding rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from touchline.functions.numbers import sum_columns
from touchline.operators.ordered import OrderedGroups, min_before, build_ordered_groups
from touchline.operators.skew import top_n_per_group
from touchline.operators.squads import LEAGUE_KEYS, lookup_by_position
from touchline.rules import LINES, Line

_PEER_KEYS = ("league_id", "position")


def filter_undominated_players(
    players: DataFrame,
    value_col: str,
    keys: Sequence[str] = LEAGUE_KEYS,
    lines: Sequence[Line] = LINES,
) -> DataFrame:
    """Keep players dominated by fewer players than their position's quota, adding that count as ``beaten_by``.

    One player dominates another by costing no more and ranking higher by ``value_col``, then price, then id.
    Dropped players cannot be in an optimal squad, since a dominating player could always replace them.
    """
    group_keys = [*keys, "position"]
    max_quota = max(line.quota for line in lines)
    eligible = players.where(col("position").isin([line.position for line in lines]))
    candidates = _top_n_per_price(eligible, group_keys, value_col, max_quota)
    by_price = build_ordered_groups(
        candidates, group_keys, ["now_cost", "_rank"], sized_by=players
    )
    rows, top_keys = _running_top_n(by_price, _player_sort_key(value_col), max_quota)
    beaten_by = sum_columns(
        when(top_key < _player_sort_key(value_col), 1).otherwise(0)
        for top_key in top_keys
    )
    with_counts = rows.select(*players.columns, beaten_by.alias("beaten_by"))
    return with_counts.where(
        col("beaten_by") < lookup_by_position(lines, [line.quota for line in lines])
    )


def find_affordable_options(
    buyers: DataFrame, options: DataFrame, value_col: str, count: int
) -> DataFrame:
    """Find each buyer's top ``count`` options in the same league and position that cost at most its ``now_cost``.

    Returns the buyer's columns, a 1-based ``option_rank`` and an ``option`` struct of ``id``, ``now_cost``
    and ``value``. Options are ordered by ``value_col`` descending, then price, then id.
    """
    candidates = _top_n_per_price(options, _PEER_KEYS, value_col, count)
    offers = candidates.select(
        *_PEER_KEYS, "now_cost", "_rank", _player_sort_key(value_col).alias("_offer")
    )
    # Buyers sort after offers at the same price. Sorting by id lets a skewed price be split across partitions.
    combined = offers.unionByName(
        buyers.withColumn("_rank", lit(count + 1)), allowMissingColumns=True
    )
    input_keys = buyers.select(*_PEER_KEYS).unionByName(options.select(*_PEER_KEYS))
    by_price = build_ordered_groups(
        combined, _PEER_KEYS, ["now_cost", "_rank", "id"], sized_by=input_keys
    )
    rows, top_offers = _running_top_n(by_price, col("_offer"), count)
    exploded_offers = posexplode(array_compact(array(*top_offers))).alias(
        "_place", "_found"
    )
    option = struct(
        "_found.id", "_found.now_cost", (-col("_found.loss")).alias("value")
    )
    buyer_options = rows.where(col("_offer").isNull()).select(
        *buyers.columns, exploded_offers
    )
    return buyer_options.select(
        *buyers.columns,
        (col("_place") + 1).alias("option_rank"),
        option.alias("option"),
    )


def _player_sort_key(value_col: str) -> Column:
    """Return a struct that sorts players by ``value_col`` descending, then price, then id."""
    return struct((-col(value_col)).alias("loss"), "now_cost", "id")


def _top_n_per_price(
    players: DataFrame, group_keys: Sequence[str], value_col: str, count: int
) -> DataFrame:
    return top_n_per_group(
        players, [*group_keys, "now_cost"], [desc(value_col), "id"], count, "_rank"
    )


def _running_top_n(
    groups: OrderedGroups, sort_key: Column, count: int
) -> tuple[DataFrame, list[Column]]:
    """Return the rows and columns holding the ``count`` smallest preceding ``sort_key`` values, padded with nulls.

    Works like insertion into a sorted list, one rank at a time: the larger of the incoming value and
    the current value at that rank is carried over to the next rank.
    """
    top_values = []
    for rank in range(count):
        groups = groups.add(**{f"_holder_{rank}": min_before(sort_key)})
        top_values.append(col(f"_holder_{rank}"))
        displaced = when(sort_key > top_values[-1], sort_key).when(
            sort_key <= top_values[-1], top_values[-1]
        )
        groups = groups.with_columns(**{f"_displaced_{rank}": displaced})
        sort_key = col(f"_displaced_{rank}")
    return groups.rows, top_values
