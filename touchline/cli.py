"""Command-line interface: ``python -m touchline <command> --source FOLDER [--target FOLDER]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import archives, publish, refresh, sketches, upserts, warehouse
from touchline.models import next_pull, outcomes, prices, strength, styles, transfers
from touchline.plans import budgets, entrants, feeds, fixtures, history, players, squads
from touchline.session import build_session
from touchline.sources.files import Location
from touchline.sources.store import DEFAULT_BUCKETS, FullRefreshTable
from touchline.streaming import documents as document_streams
from touchline.streaming import inbox as inbox_stream
from touchline.streaming import matches as match_streams
from touchline.streaming import players as player_streams
from touchline.streaming import runner

STREAMS = {
    job.name: job
    for job in (
        document_streams.SnapshotRefresh,
        document_streams.FeedPairs,
        player_streams.PlayerArchive,
        player_streams.PlayerAlerts,
        player_streams.MarketWindows,
        match_streams.NextFixtures,
        match_streams.Standings,
        upserts.CurrentPlayers,
        upserts.CurrentFixtures,
        upserts.PriceHistory,
    )
}


def follow(
    spark: SparkSession,
    source: str,
    target: str,
    stream: str,
    inbox: str,
    every: str = runner.REFRESH_INTERVAL,
    once: bool = False,
    max_files: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update a stream's tables from inbox files until stopped, or with ``once`` process available files and exit."""
    job = STREAMS[stream](spark, source, target, buckets)
    runner.start(job, inbox, None if once else every, max_files).awaitTermination()
    return job.read()


COMMANDS: tuple[Callable[..., DataFrame], ...] = (
    warehouse.player_table,
    warehouse.fixture_table,
    warehouse.player_fixtures,
    warehouse.squad_tables,
    warehouse.display_squads,
    refresh.two_task_refresh,
    refresh.refresh_all,
    publish.database_publish,
    publish.publish_warehouse,
    publish.scheduled_publish,
    archives.validate_documents,
    archives.ingest_players,
    archives.ingest_fixtures,
    upserts.player_upsert,
    upserts.fixture_upsert,
    upserts.price_history,
    sketches.approx_flagged_players,
    follow,
    inbox_stream.follow_feeds,
    inbox_stream.inbox_refresh,
    document_streams.snapshot_refresh,
    document_streams.stream_feed_pairs,
    player_streams.stream_player_archive,
    player_streams.stream_player_alerts,
    player_streams.stream_market_windows,
    match_streams.stream_next_fixtures,
    match_streams.stream_standings,
    feeds.ingest_lookups,
    feeds.snapshot_changes,
    feeds.refresh_gaps,
    feeds.feed_quality_report,
    players.clean_players,
    players.position_percentiles,
    players.approx_percentiles,
    players.differentials,
    players.top_players,
    players.value_shortlist,
    players.replacement_options,
    players.club_summary,
    fixtures.run_sql,
    fixtures.next_fixtures_sql,
    fixtures.fixture_listing,
    fixtures.finished_fixtures,
    fixtures.fixture_outlook,
    fixtures.blank_and_double_gameweeks,
    fixtures.league_standings,
    fixtures.difficulty_calibration,
    squads.optimal_squad,
    squads.best_by_position,
    squads.select_under_budget,
    squads.full_squad,
    squads.starting_eleven,
    squads.free_split_squad,
    squads.differential_squad,
    squads.reserve_squads,
    squads.single_budget_squad,
    squads.club_limited_squad,
    squads.fixture_weighted_squad,
    squads.squads_by_metric,
    squads.squad_totals,
    squads.consensus_picks,
    squads.attach_identity,
    squads.squad_fixtures,
    entrants.entrant_review,
    budgets.value_frontier,
    budgets.score_splits,
    budgets.best_split,
    budgets.budget_sensitivity,
    budgets.budget_splits,
    budgets.requested_squads,
    history.fixture_reschedules,
    history.match_points,
    history.availability_spells,
    history.percentile_history,
    history.transfer_leaders,
    history.squad_turnover,
    history.squad_backtest,
    history.approx_metric_quantiles,
    strength.team_strength,
    styles.similar_players,
    styles.player_archetypes,
    prices.fair_price_model,
    next_pull.points_forecast,
    next_pull.price_rise_model,
    outcomes.match_outcome_model,
    outcomes.projected_standings,
    transfers.forecast_transfer_plan,
)


def _renaming(text: str) -> tuple[str, str]:
    default_name, custom_name = text.split("=")
    return default_name, custom_name


# Each command exposes only the options that match its function's parameters.
_OPTIONS = {
    "source": {"help": "the folder that holds the feed tables"},
    "target": {
        "help": "the folder for the job's tables; by default a new one under spark.checkpoint.dir"
    },
    "metrics": {"nargs": "+", "help": "the numeric player columns to pick squads by"},
    "tasks": {"nargs": "+", "help": "the tasks to run"},
    "retry_seconds": {
        "type": float,
        "help": "how long to wait before retrying a failed task",
    },
    "run_id": {
        "help": "the run's name, under which it can be resumed; by default the present three-hour slot"
    },
    "schema": {"help": "the database schema to publish to"},
    "names": {
        "nargs": "+",
        "type": _renaming,
        "metavar": "USUAL=OWN",
        "help": "other names for the database tables",
    },
    "dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the fetch dates to replace",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that is not learned from",
    },
    "batches": {"type": int, "help": "the number of batches to load the history in"},
    "buckets": {
        "type": int,
        "help": "the least number of hash buckets in each table that is changed by key",
    },
    "count": {"type": int, "help": "how many rows or groups to give"},
    "tiers": {"type": int, "help": "the number of squads per league"},
    "most": {"type": int, "help": "the greatest budget"},
    "weeks": {"type": int, "help": "the number of gameweeks to plan"},
    "text": {"help": "SQL that reads {players} and {fixtures}"},
    "stream": {"choices": list(STREAMS), "help": "the stream to run"},
    "inbox": {
        "help": "the folder in which files land: Parquet under <table>, raw responses under <table>.json"
    },
    "snapshots": {"help": "the folder in which the snapshot feed's raw responses land"},
    "fixtures": {"help": "the folder in which the fixture feed's raw responses land"},
    "every": {"help": "the time between two batches, such as '3 hours'"},
    "once": {"action": "store_true", "help": "stop once the inbox is drained"},
    "max_files": {"type": int, "help": "the most files per batch and folder"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Fantasy-football tables and squads on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--save",
            help="store the result as a Parquet table in this folder, instead of showing it",
        )
        for name, parameter in inspect.signature(command).parameters.items():
            if name in _OPTIONS:
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    command, master, output_path = (
        arguments.pop(name) for name in ("command", "master", "save")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    result_df = command(spark, **arguments)
    if output_path:
        FullRefreshTable(Location(spark, output_path), result_df.schema).replace(
            result_df
        )
    else:
        result_df.show()
