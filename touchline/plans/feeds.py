"""Reports on feed lookups, changes, refresh gaps and data quality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lit,
    map_zip_with,
    struct,
    transform,
    when,
)

from touchline.functions.logic import all_not_null, any_of, true_condition_names
from touchline.functions.text import is_bad_decimal, is_invalid_kickoff
from touchline.functions.times import slot_number, slot_start
from touchline.operators.documents import (
    SNAPSHOT_FEED,
    VALID,
    index_by_id,
    check_documents,
    get_valid_documents,
)
from touchline.operators.ordered import build_ordered_groups, lag_value
from touchline.rules import REFRESH_HOURS
from touchline.schemas import NUMERIC_STRING_COLUMNS
from touchline.sources.tables import FeedTables

# Player fields tracked by the change feed.
TRACKED_FIELDS = ("element_type", "news", "now_cost", "team", "total_points")
# A snapshot holds a few hundred players, so it counts as that many rows when sizing tasks.
_ROWS_PER_SNAPSHOT = 200


def ingest_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Return each club and position name variant in valid snapshots, with when and how often it was seen."""
    snapshots = get_valid_documents(
        FeedTables(spark, source).snapshot_docs, SNAPSHOT_FEED
    )
    lookups = snapshots.select(
        "doc_id", "league_id", "fetched_at", "content.teams", "content.element_types"
    ).distinct()
    combined_entries = concat(
        transform("teams", _club_entry), transform("element_types", _position_entry)
    )
    entries = lookups.select("league_id", "fetched_at", inline(combined_entries))
    return entries.groupBy("league_id", "kind", "id", "name", "short_name").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count("*").alias("documents"),
    )


def snapshot_changes(spark: SparkSession, source: str) -> DataFrame:
    """Build a change feed of the players added, removed or changed between a league's consecutive valid snapshots.

    Each snapshot is compared with the previous one within a single row, which avoids a player-level join.
    """
    documents = FeedTables(spark, source).snapshot_docs
    players = transform("content.elements", _tracked_fields_struct).alias("players")
    snapshots = get_valid_documents(documents, SNAPSHOT_FEED).select(
        "league_id", "fetched_at", "doc_id", players
    )
    sort_keys = ["fetched_at", "doc_id"]
    ordered_snapshots = build_ordered_groups(
        snapshots,
        ["league_id"],
        sort_keys,
        distinct=True,
        sized_by=documents,
        row_weight=_ROWS_PER_SNAPSHOT,
    )
    pairs = ordered_snapshots.add(
        previous_doc_id=lag_value("doc_id"), previous_players=lag_value("players")
    ).rows
    changes = map_zip_with(
        index_by_id(col("previous_players")), index_by_id(col("players")), _diff_player
    )
    diffs = pairs.select(
        "league_id", "doc_id", "previous_doc_id", explode(changes).alias("id", "change")
    )
    return diffs.where(all_not_null("change")).select(
        "league_id", "doc_id", "previous_doc_id", "id", "change.*"
    )


def refresh_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of three-hour slots in which a league has no valid snapshot, so that they can be backfilled."""
    checked_docs = check_documents(
        FeedTables(spark, source).snapshot_docs, SNAPSHOT_FEED
    )
    is_valid = col("status") == VALID
    slots = checked_docs.groupBy(
        "league_id", slot_number(col("fetched_at"), REFRESH_HOURS).alias("slot")
    ).agg(
        bool_or(is_valid).alias("covered"), count_distinct("doc_id").alias("documents")
    )
    # A league has at most eight slots a day regardless of fetch frequency, so the window needs no skew handling.
    league_window = Window.partitionBy("league_id").orderBy("slot")
    cumulative_invalid_docs = F.sum(
        when(col("covered"), 0).otherwise(col("documents"))
    ).over(league_window)
    gaps = (
        slots.withColumn("wasted", cumulative_invalid_docs)
        .where("covered")
        .withColumns(
            {
                "first_missed": lag("slot").over(league_window) + 1,
                "invalid_docs": col("wasted") - lag("wasted").over(league_window),
            }
        )
    )
    return gaps.where(col("first_missed") < col("slot")).select(
        "league_id",
        slot_start(col("first_missed"), REFRESH_HOURS).alias("gap_start"),
        slot_start(col("slot"), REFRESH_HOURS).alias("gap_end"),
        (col("slot") - col("first_missed")).alias("missed_slots"),
        "invalid_docs",
    )


def feed_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the player, match and club rows that would fail a job or silently alter its output, by league and problem."""
    tables = FeedTables(spark, source)
    players = _flag_known_ids(tables.players, "team", tables.teams)
    players = _flag_known_ids(players, "element_type", tables.element_types)
    matches = _flag_known_ids(
        _flag_known_ids(tables.fixtures, "team_h", tables.teams), "team_a", tables.teams
    )
    name_counts = tables.teams.groupBy("league_id", "name").agg(
        count("*").alias("clubs"), F.min("id").alias("id")
    )
    player_problems = _explode_problems(
        players,
        lit(1),
        unknown_team=~all_not_null("known_team"),
        unknown_position=~all_not_null("known_element_type"),
        bad_cost=col("now_cost").isNull() | (col("now_cost") <= 0),
        bad_number=any_of(is_bad_decimal(col(name)) for name in NUMERIC_STRING_COLUMNS),
        unclear_news=col("news").isNull() | col("news").rlike(r"\A +\z"),
    )
    match_problems = _explode_problems(
        matches,
        lit(1),
        unknown_side=~all_not_null("known_team_h", "known_team_a"),
        bad_kickoff=is_invalid_kickoff(col("kickoff_time")),
        missing_score=col("finished") & ~all_not_null("team_h_score", "team_a_score"),
    )
    club_problems = _explode_problems(
        name_counts,
        col("clubs"),
        missing_name=~all_not_null("name"),
        shared_name=all_not_null("name") & (col("clubs") > 1),
    )
    problems = player_problems.unionByName(match_problems).unionByName(club_problems)
    return problems.groupBy("league_id", "problem").agg(
        F.sum("rows").alias("bad_rows"), F.min("id").alias("first_id")
    )


def _club_entry(club: Column) -> Column:
    return club.withField("kind", lit("team"))


def _position_entry(position: Column) -> Column:
    entry = struct(position["id"].alias("id"), position["singular_name"].alias("name"))
    return entry.withField("short_name", lit(None).cast("string")).withField(
        "kind", lit("position")
    )


def _tracked_fields_struct(player: Column) -> Column:
    return struct(*(player[name].alias(name) for name in ("id", *TRACKED_FIELDS)))


def _diff_player(_: Column, old: Column, new: Column) -> Column:
    """Return a player's change between two snapshots, or null if unchanged. Either side may be null."""
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    field_changed = {
        name: (change_type == "changed") & ~old[name].eqNullSafe(new[name])
        for name in TRACKED_FIELDS
    }
    change = struct(
        change_type.alias("kind"),
        true_condition_names(**field_changed).alias("changed_fields"),
    )
    return when(~old.eqNullSafe(new), change)


def _flag_known_ids(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Add ``known_<column>``: true if the column matches an id in ``lookup``, otherwise null."""
    return df.join(
        lookup.select(col("id").alias(column), lit(True).alias(f"known_{column}")),
        column,
        "left",
    )


def _explode_problems(
    df: DataFrame, row_count: Column, **conditions: Column
) -> DataFrame:
    """Explode each row into one row per problem. ``row_count`` is the number of source rows it represents."""
    problem = explode(true_condition_names(**conditions))
    return df.select(
        "league_id", "id", row_count.alias("rows"), problem.alias("problem")
    )
