"""Test sketch-based estimates against exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import query_duckdb
from touchline.jobs.sketches import WeeklySummaries, approx_flagged_players
from touchline.operators.tables_sql import PLAYERS, PULLS
from touchline.plans.players import approx_percentiles

WEEKLY_PULLS = f"""
SELECT *, strftime(date_trunc('week', fetched_at), '%Y-%m-%d') AS week FROM ({PULLS}) WHERE position IS NOT NULL
"""


def assert_valid_percentiles(pdf: pd.DataFrame, metric: str):
    estimates = pdf[f"{metric}_percentile"].astype(float)
    exact = pdf[metric].astype(float).groupby(pdf.position).rank(pct=True)
    np.testing.assert_allclose(estimates, exact, atol=0.005)
    assert estimates.dropna().between(0, 1).all()
    for _, position_pdf in pdf.groupby("position"):
        by_value = position_pdf.groupby(metric)[f"{metric}_percentile"]
        assert (by_value.nunique() == 1).all()
        assert by_value.first().is_monotonic_increasing


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, source):
    players_pdf = query_duckdb(source, PLAYERS)
    joined_pdf = players_pdf.merge(
        approx_percentiles(spark, source).drop("position").toPandas(),
        on=["league_id", "id"],
        validate="1:1",
    )
    assert len(joined_pdf) == len(players_pdf)
    for metric in ("total_points", "form", "ict_index"):
        assert_valid_percentiles(joined_pdf, metric)


def test_estimates_distinct_players_for_any_week_range(spark, source, tmp_path):
    pulls_pdf = query_duckdb(source, WEEKLY_PULLS)
    rows = approx_flagged_players(spark, source, str(tmp_path)).collect()
    assert len(rows) == pulls_pdf.groupby(["week", "position"]).ngroups
    for row in rows:
        cumulative_pdf = pulls_pdf[
            (pulls_pdf.position == row.position)
            & (pulls_pdf.week <= str(row.week_start))
        ]
        week_pdf = cumulative_pdf[cumulative_pdf.week == str(row.week_start)]
        assert row.last_fetched_at == week_pdf.fetched_at.max()
        assert row.players_seen == approx_count(week_pdf.id.nunique())
        assert row.players_flagged == approx_count(
            week_pdf[~week_pdf.available].id.nunique()
        )
        assert row.flagged_so_far == approx_count(
            cumulative_pdf[~cumulative_pdf.available].id.nunique()
        )

    range_estimates = (
        WeeklySummaries(spark, str(tmp_path))
        .between(date(2024, 12, 16), date(2025, 1, 6))
        .collect()
    )
    exact_counts = (
        pulls_pdf[pulls_pdf.week.between("2024-12-16", "2025-01-06")]
        .groupby("position")
        .id.nunique()
    )
    assert {row.position: row.players_seen for row in range_estimates} == {
        position: approx_count(count) for position, count in exact_counts.items()
    }
