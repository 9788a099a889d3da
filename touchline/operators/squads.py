"""Select optimal squads with the budget split across positions.

A *pool* is a group of players from which one squad is selected: a league, a league and a metric,
or a league at one fetch time. Each pool is aggregated into one row with a bounded shortlist per line. Each
line is solved once for all its possible budget shares, so scoring a split takes four array lookups.

The input requires the columns ``id``, ``position`` and ``now_cost``. All player columns are passed
through, so prune unneeded columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.functions.logic import switch
from touchline.functions.numbers import sum_columns
from touchline.functions.splits import allowed_splits
from touchline.operators.players import unpivot_metrics
from touchline.operators.selection import (
    to_entries,
    top_n_per_price,
    entry_struct,
    solve_frontier,
    is_candidate,
    get_picked_rows,
)
from touchline.operators.skew import reduce_groups, repartition_for_parallelism
from touchline.rules import LINES, STANDARD_RULES, TENTHS_PER_UNIT, Line, SquadRules
from touchline.schemas import DISPLAY_SQUAD, SQUAD_MEMBER

LEAGUE_KEYS = ("league_id",)
_METRIC_KEYS = ("league_id", "metric")


def select_best_squads(
    players: DataFrame,
    value: Column | str,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
) -> DataFrame:
    """Return the players in each pool's best squad by ``value``, with their line's budget as ``position_share``.

    Splits are ranked by highest total value, then lowest cost, then smallest shares.
    """
    pools = shortlist_pools(players, value, keys, rules)
    return _select_squad_members(pools, keys, rules).select(
        *players.columns, "position_share"
    )


def select_best_squads_by_metric(
    players: DataFrame,
    metrics: Sequence[str],
    keep: Sequence[str] = (),
    rules: SquadRules = STANDARD_RULES,
) -> DataFrame:
    """Select each league's best squad for every numeric column in ``metrics`` in a single pass.

    Returns ``league_id``, ``metric``, ``id``, ``position``, ``now_cost``, ``value`` and the columns in
    ``keep``. Leagues of ordinary size are shuffled once, before the metrics are unpivoted.
    """
    pools = reduce_groups(
        players,
        LEAGUE_KEYS,
        lambda df: _build_metric_shortlists(df, metrics, keep, rules),
        row_weight=max(1, len(metrics)),
    )
    return _select_squad_members(pools, _METRIC_KEYS, rules).drop("position_share")


def select_snapshot_squads(
    players: DataFrame,
    metrics: Sequence[str],
    keep: Sequence[str] = (),
    player_count: int | None = None,
) -> DataFrame:
    """Like :func:`select_best_squads_by_metric`, for one snapshot per league and with the ``SQUAD_MEMBER`` columns.

    A league that fits in one document also fits in one task, so skew detection is skipped.
    ``player_count`` is only used to size partitions and may be an overestimate. If omitted, the players are counted first.
    """
    leagues = repartition_for_parallelism(
        players, LEAGUE_KEYS, (player_count or players.count()) * len(metrics)
    )
    pools = _build_metric_shortlists(
        leagues, metrics, [*SQUAD_MEMBER.names, *keep], STANDARD_RULES
    )
    return _select_squad_members(pools, _METRIC_KEYS, STANDARD_RULES).drop(
        "position_share"
    )


def build_display_squads(players: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Format :func:`select_snapshot_squads` for display, with club short name, badge path and a zero-based ``row_index``."""
    display_window = Window.partitionBy(*_METRIC_KEYS).orderBy(
        lookup_by_position(LINES, range(len(LINES))), "id"
    )
    squads = select_snapshot_squads(
        players, metrics, keep=["team_short_name", "image_path"]
    )
    return squads.withColumn("row_index", row_number().over(display_window) - 1).select(
        DISPLAY_SQUAD.names
    )


def select_tiered_squads(
    players: DataFrame,
    value: Column | str,
    num_tiers: int,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
) -> DataFrame:
    """Repeatedly select each pool's best squad from the remaining players, numbering the squads in ``tier``.

    All tiers reuse one sufficiently deep shortlist, so additional tiers add no shuffle.
    """
    pools = shortlist_pools(players, value, keys, rules, depth=num_tiers)
    for tier in range(num_tiers):
        pools = with_best_split(solve_lines(pools, rules), rules).withColumn(
            f"_squad_{tier}", squad_players(rules)
        )
        selected_ids = col(f"_squad_{tier}.id")
        pools = pools.withColumns(
            {
                _shortlist(line): _exclude_ids(col(_shortlist(line)), selected_ids)
                for line in rules.lines
            }
        )
    by_tier = array(*(f"_squad_{tier}" for tier in range(num_tiers)))
    squads = pools.select(*keys, posexplode(by_tier).alias("_tier", "_squad"))
    return squads.select(*keys, (col("_tier") + 1).alias("tier"), inline("_squad"))


def compute_line_frontiers(
    players: DataFrame,
    value: Column | str,
    budget: int,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
) -> DataFrame:
    """Return the Pareto frontier of ``cost`` and ``score`` per pool and ``position``, up to ``budget`` tenths."""
    pools = shortlist_pools(
        players, value, keys, rules, budgets=[budget] * len(rules.lines)
    )
    solved = pools.select(
        *keys,
        *(
            solve_frontier(col(_shortlist(line)), line.quota, budget).alias(line.label)
            for line in rules.lines
        ),
    )
    line_structs = (
        struct(lit(line.position).alias("position"), col(line.label).alias("_choices"))
        for line in rules.lines
    )
    choices = solved.select(*keys, inline(array(*line_structs))).select(
        *keys, "position", inline("_choices")
    )
    return choices.where(col("score") > 0).drop("picks")


def shortlist_pools(
    players: DataFrame,
    value: Column | str,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
    *,
    enter: Callable[[DataFrame], DataFrame] = lambda players: players,
    pools_per_player: int = 1,
    sized_by: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Run :func:`build_shortlists` with a single shuffle for pools of ordinary size.

    If a player belongs to up to ``pools_per_player`` pools, ``enter`` produces one row per pool and adds the
    keys that identify it. It runs after the shuffle. ``sized_by`` is passed to :func:`reduce_groups`.
    """

    def expand_and_shortlist(df: DataFrame) -> DataFrame:
        return build_shortlists(enter(df), value, keys, rules, **options)

    existing_keys = [key for key in keys if key in players.columns]
    return reduce_groups(
        players, existing_keys, expand_and_shortlist, sized_by, pools_per_player
    )


def build_shortlists(
    players: DataFrame,
    value: Column | str,
    keys: Sequence[str] = LEAGUE_KEYS,
    rules: SquadRules = STANDARD_RULES,
    *,
    keep_empty: bool = False,
    depth: int = 1,
    budgets: Sequence[int] | None = None,
) -> DataFrame:
    """Build one row per pool, holding each line's top ``depth * quota`` players at every price.

    Players with a null ``value`` are excluded. With ``keep_empty``, pools without any candidates
    still get a row. ``budgets`` overrides each line's maximum spend, in tenths.
    """
    budgets = budgets or [share * TENTHS_PER_UNIT for share in rules.greatest_shares]
    quotas = [line.quota * depth for line in rules.lines]
    entries = to_squad_entries(players, value, keys, rules.lines)
    line_index = col("_line")
    is_eligible = is_candidate(get(lit(list(budgets)), line_index), rules.fill_quotas)
    if keep_empty:
        entries = entries.withColumns(
            {name: when(is_eligible, col(name)) for name in ("_line", "_cost")}
        )
    else:
        entries = entries.where(is_eligible)
    shortlisted = top_n_per_price(entries, [*keys, "_line"], max(quotas))
    return shortlisted.groupBy(*keys).agg(
        *(
            collect_list(
                when((line_index == index) & (col("_rank") <= quota), entry_struct())
            ).alias(_shortlist(line))
            for index, (line, quota) in enumerate(zip(rules.lines, quotas))
        )
    )


def to_squad_entries(
    players: DataFrame, value: Column | str, keys: Sequence[str], lines: Sequence[Line]
) -> DataFrame:
    """Convert players to selection entries with their line index in ``_line``, which is null for unmatched positions."""
    value = col(value) if isinstance(value, str) else value
    line_index = lookup_by_position(lines, range(len(lines))).alias("_line")
    return to_entries(players, keys, col("id"), col("now_cost"), value, line_index)


def solve_lines(pools: DataFrame, rules: SquadRules = STANDARD_RULES) -> DataFrame:
    """Add each line's best choice for every possible budget share to the shortlisted pools."""
    frontiers, by_share = {}, {}
    for line, min_share, max_share in zip(
        rules.lines, rules.least_shares, rules.greatest_shares
    ):
        name = _choices_column_name(line)
        shortlist = col(_shortlist(line))
        frontiers[name] = solve_frontier(
            shortlist,
            line.quota,
            max_share * TENTHS_PER_UNIT,
            rules.fill_quotas,
            min_share * TENTHS_PER_UNIT,
        )
        by_share[name] = _best_choice_per_share(col(name), min_share, max_share)
    return pools.withColumns(frontiers).withColumns(by_share)


def explode_splits(pools: DataFrame, rules: SquadRules = STANDARD_RULES) -> DataFrame:
    """Explode each solved pool into one row per allowed ``split``."""
    return pools.withColumn("split", explode(allowed_splits(rules)))


def with_best_split(
    pools: DataFrame, rules: SquadRules = STANDARD_RULES, budget: Column | None = None
) -> DataFrame:
    """Add the best ``split`` to each solved pool, or null if quotas must be filled and no split is feasible.

    ``budget`` may vary by row, up to the budget in ``rules``.
    """

    def build_sort_key(split: Column) -> Column:
        cost = squad_cost(rules, split)
        sort_key = struct(
            (-squad_score(rules, split)).alias("loss"),
            cost.alias("cost"),
            split.alias("split"),
        )
        return when(cost.isNotNull(), sort_key) if rules.fill_quotas else sort_key

    return pools.withColumn(
        "split",
        array_min(transform(allowed_splits(rules, budget), build_sort_key))["split"],
    )


def squad_score(
    rules: SquadRules = STANDARD_RULES, split: Column | None = None
) -> Column:
    """Return the total score of the squad selected from a solved pool under ``split``."""
    return sum_columns(choice["score"] for choice in _get_line_choices(rules, split))


def squad_cost(
    rules: SquadRules = STANDARD_RULES, split: Column | None = None
) -> Column:
    """Return the total cost, in tenths, of the squad selected under ``split``."""
    return sum_columns(choice["cost"] for choice in _get_line_choices(rules, split))


def squad_players(
    rules: SquadRules = STANDARD_RULES, split: Column | None = None
) -> Column:
    """Return the players selected under ``split`` as an array of structs, ordered by line."""
    choices = zip(rules.lines, _get_line_choices(rules, split))
    return concat(
        *(
            get_picked_rows(col(_shortlist(line)), choice["picks"])
            for line, choice in choices
        )
    )


def lookup_by_position(lines: Sequence[Line], values: Sequence[Column | int]) -> Column:
    """Map the row's ``position`` to the corresponding item in ``values``, or null for unmatched positions."""
    return switch(
        col("position"), {line.position: value for line, value in zip(lines, values)}
    )


def _build_metric_shortlists(
    players: DataFrame, metrics: Sequence[str], keep: Sequence[str], rules: SquadRules
) -> DataFrame:
    columns = list(dict.fromkeys(["league_id", "id", "position", "now_cost", *keep]))
    return build_shortlists(
        unpivot_metrics(players, metrics, columns), "value", _METRIC_KEYS, rules
    )


def _select_squad_members(
    pools: DataFrame, keys: Sequence[str], rules: SquadRules
) -> DataFrame:
    """Return the players in each shortlisted pool's best squad, with their ``position_share``."""
    members = with_best_split(solve_lines(pools, rules), rules).select(
        *keys, "split", inline(squad_players(rules))
    )
    share = lookup_by_position(
        rules.lines, [col("split")[index] for index in range(len(rules.lines))]
    )
    return members.withColumn("position_share", share).drop("split")


def _get_line_choices(rules: SquadRules, split: Column | None) -> list[Column]:
    split = col("split") if split is None else split
    shares = enumerate(zip(rules.lines, rules.least_shares))
    return [
        get(_choices_column_name(line), split[index] - min_share)
        for index, (line, min_share) in shares
    ]


def _best_choice_per_share(frontier: Column, min_share: int, max_share: int) -> Column:
    def get_best_choice(share: Column) -> Column:
        return try_element_at(
            F.filter(
                frontier, lambda choice: choice["cost"] <= share * TENTHS_PER_UNIT
            ),
            lit(-1),
        )

    return transform(sequence(lit(min_share), lit(max_share)), get_best_choice)


def _exclude_ids(shortlist: Column, ids: Column) -> Column:
    return F.filter(shortlist, lambda entry: ~array_contains(ids, entry["_id"]))


def _shortlist(line: Line) -> str:
    return f"_{line.label}_shortlist"


def _choices_column_name(line: Line) -> str:
    return f"_{line.label}_choices"
