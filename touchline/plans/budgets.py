"""Reports on budget allocation and requested squads."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lag,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from touchline.functions.logic import switch
from touchline.functions.numbers import from_score, to_budget_units
from touchline.functions.splits import allowed_splits, share_columns
from touchline.operators.players import is_available, is_differential
from touchline.operators.skew import join_lookup
from touchline.operators.squads import (
    squad_cost,
    compute_line_frontiers,
    squad_score,
    shortlist_pools,
    solve_lines,
    squad_players,
    with_best_split,
    explode_splits,
)
from touchline.plans.inputs import load_players_with_position
from touchline.rules import (
    COMPARED_METRICS,
    STANDARD_RULES,
    TENTHS_PER_UNIT,
    SquadRules,
)
from touchline.sources.tables import FeedTables

# Allowed request values. Valid budgets range from the smallest that can be split up to REQUEST_RULES.budget.
REQUEST_METRICS = (*COMPARED_METRICS, "assists")
REQUEST_RULES = SquadRules(budget=120)
DEFAULT_POOL = "available"


def value_frontier(spark: SparkSession, source: str) -> DataFrame:
    """Return the Pareto frontier of cost (in tenths) against total points for each league and position."""
    players = load_players_with_position(spark, source).where(is_available())
    players = players.select("league_id", "id", "position", "now_cost", "total_points")
    frontiers = compute_line_frontiers(
        players,
        "total_points",
        budget=max(STANDARD_RULES.greatest_shares) * TENTHS_PER_UNIT,
    )
    return frontiers.withColumn("total_points", col("score").cast("long")).drop("score")


def score_splits(spark: SparkSession, source: str) -> DataFrame:
    """Return the squad size, cost and points for each of the 67 budget splits in every league."""
    return explode_splits(_solve_leagues(spark, source, "total_points")).select(
        "league_id",
        *share_columns(col("split")),
        size(squad_players()).alias("squad_size"),
        to_budget_units(squad_cost()).alias("total_cost"),
        squad_score().cast("long").alias("total_points"),
    )


def best_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the budget split across positions that maximises the ICT index in each league."""
    return with_best_split(_solve_leagues(spark, source, "ict_index")).select(
        "league_id",
        col("split").alias("costs"),
        to_budget_units(squad_cost()).alias("total_cost"),
        from_score(squad_score()).alias("ict_index"),
    )


def budget_sensitivity(spark: SparkSession, source: str, most: int = 110) -> DataFrame:
    """Return each league's maximum points and marginal gain at every budget from 93 to ``most``."""
    rules = SquadRules(budget=most)
    budget = explode(sequence(lit(rules.least_budget), lit(most)))
    leagues = _solve_leagues(spark, source, "total_points", rules).withColumn(
        "budget", budget
    )
    best_squads = with_best_split(leagues, rules, col("budget")).select(
        "league_id",
        "budget",
        squad_score(rules).cast("long").alias("total_points"),
        to_budget_units(squad_cost(rules)).alias("total_cost"),
    )
    previous_points = lag("total_points").over(
        Window.partitionBy("league_id").orderBy("budget")
    )
    return best_squads.withColumn("gain", col("total_points") - previous_points)


def budget_splits(spark: SparkSession, source: str) -> DataFrame:
    """Return the allowed splits and request count for each valid requested budget."""
    valid_requests = _load_requests(spark, source).where(_is_valid_budget())
    budgets = valid_requests.groupBy("budget").agg(count("*").alias("requests"))
    splits = budgets.withColumn(
        "split", explode(allowed_splits(REQUEST_RULES, col("budget")))
    )
    return splits.select("budget", *share_columns(col("split")), "requests")


def requested_squads(spark: SparkSession, source: str) -> DataFrame:
    """Return the player ids, cost and value of each requested squad, or a status giving the rejection reason.

    Each (league, metric, pool) combination is solved once and reused across requests and budgets.
    """
    pool_filters = {
        DEFAULT_POOL: is_available(),
        "differentials": is_differential(),
        "all": lit(True),
    }
    rejection_reason = (
        when(
            col("metric").isNull() | ~col("metric").isin(*REQUEST_METRICS), "bad_metric"
        )
        .when(~col("pool").isin(*pool_filters), "bad_pool")
        .when(~_is_valid_budget(), "bad_budget")
    )
    requests = _load_requests(spark, source).withColumn("refusal", rejection_reason)
    metric_pool_pairs = list(product(REQUEST_METRICS, pool_filters))
    metric, pool = (
        get(lit(list(names)), col("kind")) for names in zip(*metric_pool_pairs)
    )
    league_requests = _aggregate_requests_by_league(
        requests.where(col("refusal").isNull()), metric_pool_pairs
    )

    def explode_into_pools(players: DataFrame) -> DataFrame:
        metric_value = switch(
            metric, {name: col(name).cast("double") for name in REQUEST_METRICS}
        )
        exploded = players.select("*", explode("asked").alias("kind", "budgets"))
        return exploded.select(
            *pool_keys,
            "id",
            "position",
            "now_cost",
            when(switch(pool, pool_filters), metric_value).alias("value"),
        )

    # Include the budgets in the pool key to avoid shuffling the wide solved rows in a later join.
    pool_keys = ["league_id", "kind", "budgets"]
    join_keys = ["league_id", "metric", "pool", "budget"]
    shortlisted = shortlist_pools(
        join_lookup(
            load_players_with_position(spark, source), league_requests, ["league_id"]
        ),
        "value",
        pool_keys,
        REQUEST_RULES,
        enter=explode_into_pools,
        pools_per_player=len(metric_pool_pairs),
        sized_by=FeedTables(spark, source).players,
        keep_empty=True,
    )
    solved = solve_lines(shortlisted, REQUEST_RULES).withColumns(
        {"metric": metric, "pool": pool}
    )
    solved = solved.withColumn(
        "budget", explode(_decode_budget_bitmask(col("budgets")))
    )
    best_squads = with_best_split(solved, REQUEST_RULES, col("budget")).select(
        *join_keys,
        sort_array(squad_players(REQUEST_RULES)["id"]).alias("player_ids"),
        to_budget_units(squad_cost(REQUEST_RULES)).alias("total_cost"),
        from_score(squad_score(REQUEST_RULES)).alias("total_value"),
    )
    status = coalesce(
        "refusal", when(col("player_ids").isNull(), "unknown_league").otherwise("ok")
    )
    responses = join_lookup(requests, best_squads, join_keys, "left")
    return responses.select(
        "request_id",
        "league_id",
        status.alias("status"),
        "player_ids",
        "total_cost",
        "total_value",
    )


def _solve_leagues(
    spark: SparkSession, source: str, metric: str, rules: SquadRules = STANDARD_RULES
) -> DataFrame:
    """Solve each league using its available players, keeping leagues whose players are all unavailable."""
    value = when(is_available(), col(metric)).alias("value")
    players = load_players_with_position(spark, source).select(
        "league_id", "id", "position", "now_cost", value
    )
    return solve_lines(
        shortlist_pools(players, "value", rules=rules, keep_empty=True), rules
    )


def _load_requests(spark: SparkSession, source: str) -> DataFrame:
    defaults = {"pool": DEFAULT_POOL, "budget": STANDARD_RULES.budget}
    return FeedTables(spark, source).squad_requests.distinct().fillna(defaults)


def _aggregate_requests_by_league(
    requests: DataFrame, metric_pool_pairs: list[tuple[str, str]]
) -> DataFrame:
    """Build the ``asked`` map for each league, from ``metric_pool_pairs`` index to a bitmask of requested budgets.

    The range of valid budgets is small enough to use one bit each, with bit 0 as the minimum budget.
    """
    pair_indices = {
        f"{metric} {pool}": index
        for index, (metric, pool) in enumerate(metric_pool_pairs)
    }
    pair_index = switch(concat_ws(" ", "metric", "pool"), pair_indices).alias("kind")
    budget_bit = expr(f"shiftleft(1L, int(budget) - {REQUEST_RULES.least_budget})")
    bitmasks = requests.groupBy("league_id", pair_index).agg(
        bit_or(budget_bit).alias("budgets")
    )
    bitmask_map = map_from_entries(collect_list(struct("kind", "budgets")))
    return bitmasks.groupBy("league_id").agg(bitmask_map.alias("asked"))


def _decode_budget_bitmask(bitmask: Column) -> Column:
    min_budget, max_budget = (
        lit(budget).cast("long")
        for budget in (REQUEST_RULES.least_budget, REQUEST_RULES.budget)
    )
    return F.filter(
        sequence(min_budget, max_budget),
        lambda budget: bit_get(bitmask, (budget - min_budget).cast("int")) == 1,
    )


def _is_valid_budget() -> Column:
    return col("budget").between(REQUEST_RULES.least_budget, REQUEST_RULES.budget)
