"""Test that larger inputs increase task count rather than task size, without changing the results."""

import json
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from tests.support import rows as made
from tests.support.compare import assert_matches_sql, physical_plan, to_sorted_tuples
from touchline.models import transfers
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from touchline.plans import budgets, budgets_sql, players, players_sql

SESSION_PARTITIONS = 8


@pytest.fixture(scope="module")
def leagues(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write 16 synthetic leagues with four pulls each and some duplicates. League 1 has 30 players, the others 15."""
    table_names = (
        "players",
        "player_pulls",
        "fixtures",
        "snapshot_docs",
        "fixture_docs",
        "squad_requests",
    )
    tables = {name: [] for name in table_names}
    for league in range(1, 17):
        squad = [
            made.player(
                100 * league + n,
                league_id=league,
                element_type=position_id,
                now_cost=40 + n,
                form=f"{n % 7}.5",
            )
            for n, position_id in enumerate(
                made.SQUAD_POSITIONS * (2 if league == 1 else 1)
            )
        ]
        pulls = [
            made.with_pull_timestamps(
                {**row, "total_points": day * (row["id"] % 9)}, 20 * day
            )
            for row in squad
            for day in range(4)
        ]
        upcoming_match = made.match(
            2 * league, league_id=league, event=2, kickoff_time=made.kickoff_at(200)
        )
        matches = [
            upcoming_match,
            made.finished_match(2 * league + 1, 1, 2, 3, 0, league_id=league),
        ]
        request_params = [
            ("total_points", "available", 93),
            ("total_points", "available", 120),
            ("assists", "all", 100),
        ]
        tables["players"] += squad
        tables["player_pulls"] += pulls + pulls[:2]
        tables["fixtures"] += matches
        tables["snapshot_docs"].append(
            made.document(league, made.snapshot_body(squad), league_id=league)
        )
        tables["fixture_docs"].append(
            made.document(league, json.dumps(matches), league_id=league)
        )
        tables["squad_requests"] += [
            {
                "request_id": 10 * league + n,
                "league_id": league,
                "metric": metric,
                "pool": pool,
                "budget": budget,
            }
            for n, (metric, pool, budget) in enumerate(request_params)
        ]
    return made.write_source(tmp_path_factory.mktemp("leagues"), **tables)


def max_shuffle_partitions(df: DataFrame, *keys: str) -> int:
    """Return the largest partition count of any hash shuffle on exactly these keys, or 0 if there is none."""
    keys_pattern = ", ".join(rf"{key}#\d+L?" for key in keys)
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys_pattern}, (\d+)\)", physical_plan(df)
            ),
        ),
        default=0,
    )


def test_requests_are_repartitioned_before_fan_out_join_with_players(
    spark, configure, leagues
):
    configure({TASK_ROWS_SETTING: 600, MAX_GROUP_ROWS_SETTING: 540})
    squads_df = budgets.requested_squads(spark, leagues)
    assert (
        max_shuffle_partitions(squads_df, "league_id") > SESSION_PARTITIONS
        and max_shuffle_partitions(squads_df, "id") > 1
    )
    assert_matches_sql(squads_df, leagues, budgets_sql.REQUESTED_SQUADS)


def max_rows_per_file(df: DataFrame) -> int:
    """Return the largest row count of any file in a stored table, as a measure of write task size."""
    return max(
        row_count
        for _, row_count in to_sorted_tuples(df.groupBy(input_file_name()).count())
    )


def test_transfer_plans_are_unchanged_with_smaller_partitions(spark, configure):
    positions = [
        made.POSITIONS[position_id - 1]["singular_name"]
        for position_id in made.SQUAD_POSITIONS
    ]
    rows = [
        (league, 100 * league + n, position, 40 + n % 4, [n * 7 % 11, n * 5 % 13])
        for league in range(1, 5)
        for n, position in enumerate(positions * (4 if league == 1 else 2))
    ]
    schema = (
        "league_id long, id long, position string, now_cost long, scores array<long>"
    )
    forecasts_df = spark.createDataFrame(rows, schema)
    expected = to_sorted_tuples(transfers.plan_transfers(forecasts_df, 2))
    configure({TASK_ROWS_SETTING: 25, MAX_GROUP_ROWS_SETTING: 100})
    transfers_df = transfers.plan_transfers(forecasts_df, 2)
    assert (
        max_shuffle_partitions(transfers_df, "league_id") > SESSION_PARTITIONS
        and max_shuffle_partitions(transfers_df, "id") > 1
    )
    assert to_sorted_tuples(transfers_df) == expected and len(expected) == 4 * 2 * 15


def test_percentile_partition_count_scales_with_metric_count(spark, configure, leagues):
    configure({TASK_ROWS_SETTING: 200, MAX_GROUP_ROWS_SETTING: 100})
    percentiles_df = players.position_percentiles(spark, leagues)
    assert (
        max_shuffle_partitions(percentiles_df, "league_id", "position")
        > SESSION_PARTITIONS
    )
    assert_matches_sql(percentiles_df, leagues, players_sql.POSITION_PERCENTILES)
