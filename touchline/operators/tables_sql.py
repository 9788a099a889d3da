"""DuckDB SQL for documents, cleaned players, matches and standings."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from touchline.functions.expressions_sql import (
    parse_decimal,
    parse_kickoff,
    safe_divide,
)
from touchline.schemas import NUMERIC_STRING_COLUMNS


def _validate_documents_sql(
    table: str, array_paths: Sequence[str], invalid_entry_condition: str
) -> str:
    has_arrays = " AND ".join(
        f"json_array_length(document, '{path}') > 0" for path in array_paths
    )
    entries = f"json_extract(document, '{array_paths[0]}[*]')"
    return f"""
    SELECT *, len({entries}) AS entries, CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN NOT coalesce({has_arrays}, false) THEN 'wrong_shape'
        WHEN len([1 FOR entry IN {entries} IF {invalid_entry_condition}]) > 0 THEN 'bad_value'
        ELSE 'valid' END AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document, count(*) AS copies FROM {table} GROUP BY ALL)
    """


def _json_string_sql(field: str) -> str:
    return f"json_extract_string(entry, '$.{field}')"


CHECKED_SNAPSHOTS = _validate_documents_sql(
    "snapshot_docs",
    ["$.elements", "$.element_types", "$.teams"],
    " OR ".join(
        f"({_json_string_sql(name)} <> '' AND {parse_decimal(_json_string_sql(name))} IS NULL)"
        for name in NUMERIC_STRING_COLUMNS
    ),
)
CHECKED_FIXTURE_LISTS = _validate_documents_sql(
    "fixture_docs",
    ["$"],
    f"{_json_string_sql('kickoff_time')} <> '' AND {parse_kickoff(_json_string_sql('kickoff_time'))} IS NULL",
)
VALID_SNAPSHOTS = f"SELECT * FROM ({CHECKED_SNAPSHOTS}) WHERE status = 'valid'"
VALID_FIXTURE_LISTS = f"SELECT * FROM ({CHECKED_FIXTURE_LISTS}) WHERE status = 'valid'"
_LATEST_PER_LEAGUE = "QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, doc_id DESC) = 1"
CURRENT_SNAPSHOTS = f"{VALID_SNAPSHOTS} {_LATEST_PER_LEAGUE}"
CURRENT_FIXTURE_LISTS = f"{VALID_FIXTURE_LISTS} {_LATEST_PER_LEAGUE}"


def unnest_entries_sql(documents: str, path: str, schema: StructType) -> str:
    """Build SQL that unnests the JSON array at ``path`` in the validated ``documents`` into one row per entry."""
    fields = ", ".join(
        f"{_json_string_sql(field.name)}::{field.dataType.simpleString()} AS {field.name}"
        for field in schema
    )
    return f"""
    SELECT doc_id, league_id, fetched_at, ordinal::INT AS ordinal, {fields}
    FROM (SELECT doc_id, league_id, fetched_at, unnest(items) AS entry, unnest(range(len(items))) AS ordinal
          FROM (SELECT *, json_extract(document, '{path}[*]') AS items FROM ({documents})))
    """


def clean_players_sql(
    players: str, teams: str, element_types: str, per_league: bool = False
) -> str:
    """Build SQL that joins players to lookups, parses numbers and derives rates. Set ``per_league`` if ids repeat across leagues."""
    numeric_columns = ", ".join(
        f"{parse_decimal(f'p.{name}')} AS {name}" for name in NUMERIC_STRING_COLUMNS
    )
    league_condition = "AND {}.league_id = p.league_id" if per_league else ""
    return f"""
    SELECT p.* REPLACE ({numeric_columns}), p.web_name AS name, t.name AS team_name, t.short_name AS team_short_name,
        e.singular_name AS position, now_cost / 10 AS actual_cost, minutes / 90 AS games_completed,
        {safe_divide("total_points", "minutes / 90")} AS points_per_90_mins,
        {safe_divide("goals_scored + assists", "minutes / 90")} AS ga_per_90_mins,
        goals_scored + assists AS goal_contributions,
        {safe_divide("total_points", "now_cost / 10")} AS points_per_million,
        '/' || replace(lower(t.name), ' ', '_') || '.svg' AS image_path
    FROM ({players}) p
    LEFT JOIN ({teams}) t ON t.id = p.team {league_condition.format("t")}
    LEFT JOIN ({element_types}) e ON e.id = p.element_type {league_condition.format("e")}
    """


def named_fixtures_sql(matches: str, teams: str, per_league: bool = False) -> str:
    """Build SQL for the fixture table by joining the feed's match rows to team names."""
    league_condition = "AND {}.league_id = m.league_id" if per_league else ""
    return f"""
    SELECT m.league_id, m.id AS match_id, event AS gameweek, finished, {parse_kickoff("kickoff_time")} AS kickoff_time,
        team_a AS away_team_id, team_a_score, team_h AS home_team_id, team_h_score,
        team_h_difficulty, team_a_difficulty, h.name AS home_team, a.name AS away_team
    FROM ({matches}) m
    LEFT JOIN ({teams}) h ON h.id = team_h {league_condition.format("h")}
    LEFT JOIN ({teams}) a ON a.id = team_a {league_condition.format("a")}
    """


def match_sides_sql(fixtures: str) -> str:
    """Build SQL that unpivots each fixture into one row for the home club and one for the away club."""
    return f"""
    WITH listed AS ({fixtures})
    SELECT league_id, match_id, gameweek, finished, kickoff_time, 'Home' AS fixture_home_away,
        home_team_id AS team, away_team_id AS opponent_id, home_team AS team_name, away_team AS opponent,
        team_h_score AS scored, team_a_score AS conceded, team_h_difficulty AS fixture_difficulty_rating
    FROM listed
    UNION ALL
    SELECT league_id, match_id, gameweek, finished, kickoff_time, 'Away',
        away_team_id, home_team_id, away_team, home_team, team_a_score, team_h_score, team_a_difficulty
    FROM listed
    """


def next_fixtures_sql(players: str, fixtures: str) -> str:
    """Build SQL that joins each player to their club's scheduled, unfinished matches and keeps the first five."""
    return f"""
    SELECT league_id, id, name, fixture_home_away, opponent, kickoff_time, gameweek, fixture_difficulty_rating,
        row_number() OVER (
            PARTITION BY league_id, id ORDER BY kickoff_time, match_id, fixture_home_away DESC
        )::INT AS fixture_rank
    FROM ({players}) JOIN ({match_sides_sql(fixtures)}) USING (league_id, team_name)
    WHERE NOT finished AND kickoff_time IS NOT NULL
    QUALIFY fixture_rank <= 5
    """


def standings_sql(fixtures: str) -> str:
    """Build SQL that computes league standings from a fixture table."""
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY league_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team
    )::INT AS place
    FROM (
        SELECT league_id, team, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
            count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
            sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
        FROM ({match_sides_sql(fixtures)})
        WHERE finished AND scored IS NOT NULL AND conceded IS NOT NULL
        GROUP BY league_id, team
    )
    """


PLAYERS = clean_players_sql("FROM players", "FROM teams", "FROM element_types")
FIXTURES = named_fixtures_sql("FROM fixtures", "FROM teams")
LATEST_FIXTURE_PULLS = "FROM fixture_pulls QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"
PULLS = f"""
SELECT p.* REPLACE (
        {parse_decimal("selected_by_percent")} AS selected_by_percent, {parse_decimal("form")} AS form,
        {parse_decimal("points_per_game")} AS points_per_game, {parse_decimal("ict_index")} AS ict_index
    ),
    singular_name AS position, {safe_divide("total_points", "now_cost / 10")} AS points_per_million,
    news IS NOT DISTINCT FROM '' AS available
FROM (SELECT DISTINCT * FROM player_pulls) p LEFT JOIN element_types e ON e.id = p.element_type
"""
