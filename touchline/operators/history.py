"""Change detection between consecutive pulls of a player or match. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_dt_interval,
    struct,
    when,
)

from touchline.functions.logic import true_condition_names
from touchline.functions.times import hours_between
from touchline.operators.fixtures import HOME, explode_match_sides
from touchline.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_sum,
    previous_non_null,
    build_ordered_groups,
    lag_value,
    count_before,
)
from touchline.operators.players import is_available
from touchline.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema

MATCH_HOURS = 2

PRICE_PERIOD = build_schema(
    id=LONG,
    league_id=LONG,
    version=INT,
    now_cost=LONG,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    price_change=LONG,
    pulls=LONG,
)
ALERT = build_schema(
    id=LONG,
    league_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
    kind=STRING,
    previous_fetched_at=TIMESTAMP_NTZ,
    previous_cost=LONG,
    now_cost=LONG,
    previous_team=LONG,
    team=LONG,
)


def group_pull_histories(pulls: DataFrame) -> OrderedGroups:
    """Deduplicate pulls, group them by ``id`` and order each group by ``fetched_at``."""
    return build_ordered_groups(pulls, ["id"], ["fetched_at"], distinct=True)


def with_previous_pull(pulls: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_fetched_at`` and ``previous_<column>`` from the previous pull, dropping each id's first pull."""
    measures = {
        f"previous_{name}": lag_value(name) for name in ("fetched_at", *columns)
    }
    return (
        group_pull_histories(pulls)
        .add(**measures)
        .rows.where(col("previous_fetched_at").isNotNull())
    )


def find_state_runs(pulls: DataFrame, state: Column) -> OrderedGroups:
    """Return the first pull of each run of consecutive pulls with the same ``state`` (gaps and islands).

    Adds ``pulls``, the run's row count, and ``ended_at``, the start of the next run (null for the last run).
    """
    numbered = group_pull_histories(pulls).add(
        _state=lag_value(state), _number=count_before(), _all=group_sum(lit(1))
    )
    run_starts = numbered.where(
        (col("_number") == 0) | ~state.eqNullSafe(col("_state"))
    )
    runs = run_starts.add(
        _next_number=lead_value("_number"), ended_at=lead_value("fetched_at")
    )
    return runs.with_columns(pulls=coalesce("_next_number", "_all") - col("_number"))


def build_price_periods(player_pulls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per player and price period, ignoring null prices."""
    priced_pulls = player_pulls.where(col("now_cost").isNotNull()).select(
        "id", "league_id", "fetched_at", "now_cost"
    )
    periods = (
        find_state_runs(priced_pulls, col("now_cost"))
        .add(earlier=count_before(), old_cost=lag_value("now_cost"))
        .rows
    )
    return periods.withColumns(
        {
            "version": (col("earlier") + 1).cast("int"),
            "valid_from": col("fetched_at"),
            "valid_to": col("ended_at"),
            "price_change": col("now_cost") - col("old_cost"),
        }
    ).select(PRICE_PERIOD.names)


def find_unavailable_spells(player_pulls: DataFrame) -> DataFrame:
    """Return one row per continuous period of player unavailability, regardless of changes to the news text."""
    pulls = player_pulls.select("id", "league_id", "fetched_at", "news", "now_cost")
    spells = (
        find_state_runs(pulls, is_available())
        .add(cost_on_return=lead_value("now_cost"))
        .rows.where(~is_available())
    )
    return spells.select(
        "id",
        "league_id",
        col("fetched_at").alias("started_at"),
        col("ended_at").alias("returned_at"),
        col("news").alias("first_news"),
        "pulls",
        hours_between(col("fetched_at"), col("ended_at")).alias("hours_out"),
        (col("cost_on_return") - col("now_cost")).alias("price_change"),
    )


def build_change_alerts(observations: DataFrame) -> DataFrame:
    """Return one row per change in ``now_cost``, ``available`` or ``team`` between a player's consecutive pulls."""
    pull_pairs = with_previous_pull(observations, "now_cost", "available", "team")
    pull_pairs = pull_pairs.withColumnRenamed("previous_now_cost", "previous_cost")
    alert_kinds = true_condition_names(
        price_rise=col("now_cost") > col("previous_cost"),
        price_fall=col("now_cost") < col("previous_cost"),
        flagged=col("previous_available") & ~col("available"),
        cleared=~col("previous_available") & col("available"),
        club_change=col("team") != col("previous_team"),
    )
    return pull_pairs.withColumn("kind", explode(alert_kinds)).select(ALERT.names)


def find_single_match_intervals(
    intervals: DataFrame, fixtures: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Return the intervals from :func:`with_previous_pull` in which exactly one match of the player's club ended.

    Adds that match's ``match_id``, ``gameweek``, ``fixture_home_away`` and ``fixture_difficulty_rating``.
    Pulls and matches are unioned into one timeline per club to avoid a range join. An interval
    qualifies if, as of its end, the latest match ended inside it and the previous match did not.
    ``sized_by`` holds the source pulls of the intervals and is used to estimate group sizes.
    """
    club_keys = ["league_id", "team"]
    finished_sides = explode_match_sides(
        fixtures.where(col("finished") & col("kickoff_time").isNotNull())
    )
    finished_sides = finished_sides.where(
        (col("fixture_home_away") == HOME) | (col("team") != col("opponent_id"))
    )
    ended_at = col("kickoff_time") + make_dt_interval(hours=lit(MATCH_HOURS))
    match_columns = [
        "match_id",
        "gameweek",
        "fixture_home_away",
        "fixture_difficulty_rating",
    ]
    matches = finished_sides.select(
        *club_keys,
        ended_at.alias("fetched_at"),
        col("match_id").alias("id"),
        struct(ended_at.alias("ended_at"), *match_columns).alias("_match"),
    )
    is_pull = col("_match").isNull()
    timeline = build_ordered_groups(
        intervals.unionByName(matches, allowMissingColumns=True),
        club_keys,
        ["fetched_at", is_pull, "id"],
        sized_by=sized_by.select(club_keys).unionByName(
            finished_sides.select(club_keys)
        ),
    )
    timeline = timeline.add(_last=previous_non_null("_match"))
    timeline = timeline.add(
        _end_before=previous_non_null(when(~is_pull, col("_last.ended_at")))
    )
    interval_start = col("previous_fetched_at")
    previous_match_end = col("_end_before")
    has_single_match = (col("_last.ended_at") > interval_start) & (
        previous_match_end.isNull() | (previous_match_end <= interval_start)
    )
    return timeline.rows.where(is_pull & has_single_match).select(
        *intervals.columns, *(f"_last.{name}" for name in match_columns)
    )
