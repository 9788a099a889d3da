"""Builders for synthetic feed rows. Each takes the fields relevant to a test and uses defaults for the rest."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schemas import SOURCE_TABLES

START_TIME = datetime(2025, 1, 6)
GOALKEEPER, DEFENDER, MIDFIELDER, FORWARD, COACH = range(1, 6)
SQUAD_POSITIONS = [GOALKEEPER] * 2 + [DEFENDER] * 5 + [MIDFIELDER] * 5 + [FORWARD] * 3
POSITIONS = [
    {"id": position_id, "singular_name": name}
    for position_id, name in enumerate(
        ["Goalkeeper", "Defender", "Midfielder", "Forward", "Coach"], start=1
    )
]


def at(hours: float) -> datetime:
    """Return ``START_TIME`` (a Monday at midnight) offset by the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def kickoff_at(hours: float) -> str:
    return at(hours).strftime("%Y-%m-%dT%H:%M:%SZ")


def team(id: int, **fields) -> dict:
    return {
        "id": id,
        "league_id": 1,
        "name": f"Club {id}",
        "short_name": f"C{id}",
        **fields,
    }


def player(id: int, **fields) -> dict:
    names = {
        "first_name": f"First {id}",
        "second_name": f"Second {id}",
        "web_name": f"Player {id}",
    }
    stats = {
        "news": "",
        "now_cost": 50,
        "total_points": 10,
        "minutes": 900,
        "goals_scored": 1,
        "assists": 1,
    }
    return {
        "id": id,
        "league_id": 1,
        "team": 1,
        "element_type": MIDFIELDER,
        **names,
        **stats,
        **fields,
    }


def match(id: int, home: int = 1, away: int = 2, **fields) -> dict:
    schedule = {"event": 1, "finished": False, "kickoff_time": kickoff_at(24)}
    team_fields = {
        "team_h": home,
        "team_a": away,
        "team_h_difficulty": 2,
        "team_a_difficulty": 4,
    }
    return {"id": id, "league_id": 1, **schedule, **team_fields, **fields}


def finished_match(
    id: int, home: int, away: int, home_score: int, away_score: int, **fields
) -> dict:
    return match(
        id,
        home,
        away,
        finished=True,
        team_h_score=home_score,
        team_a_score=away_score,
        **fields,
    )


def with_pull_timestamps(
    row: dict, fetched: float, landed: float | None = None
) -> dict:
    """Add fetch and ingestion timestamps, given in hours after ``START_TIME``. ``landed`` defaults to ``fetched``."""
    return {
        **row,
        "fetched_at": at(fetched),
        "landed_at": at(fetched if landed is None else landed),
    }


def document(
    doc_id: int,
    body: str | None,
    fetched: float = 0,
    landed: float | None = None,
    league_id: int = 1,
) -> dict:
    return with_pull_timestamps(
        {"doc_id": doc_id, "league_id": league_id, "body": body}, fetched, landed
    )


def snapshot_body(
    players: Sequence[dict], teams: Sequence[dict] = (team(1), team(2))
) -> str:
    return json.dumps({"teams": teams, "elements": players, "element_types": POSITIONS})


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[table_name])),
        path,
    )


def write_source(source_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables as Parquet. ``element_types`` defaults to ``POSITIONS``; other tables default to empty."""
    tables = {"element_types": POSITIONS, **tables}
    for table_name in SOURCE_TABLES:
        write_table(
            source_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(source_dir)
