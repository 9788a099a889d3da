"""DuckDB SQL equivalents of the batch job outputs."""

from touchline.functions.expressions_sql import parse_kickoff
from touchline.operators.squads_sql import QUOTAS, metric_squads_sql
from touchline.operators.tables_sql import (
    CHECKED_FIXTURE_LISTS,
    CHECKED_SNAPSHOTS,
    CURRENT_FIXTURE_LISTS,
    CURRENT_SNAPSHOTS,
    FIXTURES,
    LATEST_FIXTURE_PULLS,
    PULLS,
    VALID_FIXTURE_LISTS,
    VALID_SNAPSHOTS,
    clean_players_sql,
    named_fixtures_sql,
    next_fixtures_sql,
    unnest_entries_sql,
)
from touchline.plans.history_sql import HISTORY_WINDOW
from touchline.plans.players_sql import LEAGUE_PERCENTILES
from touchline.rules import SEASON_METRICS, SQUAD_METRICS
from touchline.schemas import (
    CLEAN_PLAYER,
    ELEMENT,
    ELEMENT_TYPE,
    MATCH,
    METRIC_SQUAD,
    PULL_STAT_COLUMNS,
    SQUAD_MEMBER,
    TEAM,
)

_CLUBS = unnest_entries_sql(CURRENT_SNAPSHOTS, "$.teams", TEAM)
_POSITIONS = unnest_entries_sql(CURRENT_SNAPSHOTS, "$.element_types", ELEMENT_TYPE)
_PLAYERS = clean_players_sql(
    unnest_entries_sql(CURRENT_SNAPSHOTS, "$.elements", ELEMENT),
    _CLUBS,
    _POSITIONS,
    per_league=True,
)
_AVAILABLE = f"FROM ({_PLAYERS}) WHERE news = ''"
CURRENT_SQUADS = metric_squads_sql(_AVAILABLE, SQUAD_METRICS)

PLAYER_TABLE = (
    f"SELECT {', '.join(CLEAN_PLAYER.names)}, {LEAGUE_PERCENTILES} FROM ({_PLAYERS})"
)

FIXTURE_TABLE = named_fixtures_sql(
    unnest_entries_sql(CURRENT_FIXTURE_LISTS, "$", MATCH), _CLUBS, per_league=True
)

PLAYER_FIXTURES = next_fixtures_sql(_PLAYERS, FIXTURE_TABLE)

SQUAD_TABLES = f"SELECT {', '.join(METRIC_SQUAD.names)} FROM ({CURRENT_SQUADS})"

TWO_TASK_REFRESH = f"SELECT {', '.join(METRIC_SQUAD.names)} FROM ({metric_squads_sql(_PLAYERS, SEASON_METRICS)})"


def _with_row_index(squads_sql: str) -> str:
    return f"""
    SELECT league_id, metric,
        (row_number() OVER (PARTITION BY league_id, metric ORDER BY line, id) - 1)::INT AS row_index,
        {", ".join(SQUAD_MEMBER.names)}, value, team_short_name, image_path
    FROM ({squads_sql}) JOIN ({QUOTAS}) USING (position)
    """


DISPLAY_SQUADS = _with_row_index(metric_squads_sql(_AVAILABLE, SEASON_METRICS))

SCHEDULED_PUBLISH = f"""
WITH display AS MATERIALIZED ({DISPLAY_SQUADS})
SELECT 'scheduled' AS output, * FROM ({_with_row_index(metric_squads_sql(_PLAYERS, SEASON_METRICS))})
UNION ALL SELECT 'display', * FROM display
UNION ALL SELECT 'featured', * FROM display WHERE metric = 'total_points'
"""

PUBLISH_WAREHOUSE = f"""
SELECT *, count(*) AS stored_rows FROM (
    SELECT 'players' AS table_name, league_id FROM ({_PLAYERS})
    UNION ALL SELECT 'fixtures', league_id FROM ({FIXTURE_TABLE})
    UNION ALL SELECT 'player_fixtures', league_id FROM ({PLAYER_FIXTURES})
    UNION ALL SELECT 'squad_' || metric, league_id FROM ({CURRENT_SQUADS})
) GROUP BY ALL
"""

REFRESH_ALL = f"""
SELECT league_id, s.doc_id AS snapshot_doc_id, f.doc_id AS fixture_doc_id,
    coalesce(sum(stored_rows) FILTER (table_name = 'players'), 0)::BIGINT AS player_rows,
    coalesce(sum(stored_rows) FILTER (table_name = 'fixtures'), 0)::BIGINT AS fixture_rows,
    coalesce(sum(stored_rows) FILTER (table_name = 'player_fixtures'), 0)::BIGINT AS player_fixture_rows,
    coalesce(sum(stored_rows) FILTER (starts_with(table_name, 'squad_')), 0)::BIGINT AS squad_rows
FROM (SELECT league_id FROM snapshot_docs UNION SELECT league_id FROM fixture_docs)
LEFT JOIN ({CURRENT_SNAPSHOTS}) s USING (league_id)
LEFT JOIN ({CURRENT_FIXTURE_LISTS}) f USING (league_id)
LEFT JOIN ({PUBLISH_WAREHOUSE}) USING (league_id)
GROUP BY ALL
"""

VALIDATE_DOCUMENTS = f"""
SELECT feed, doc_id, league_id, fetched_at, copies, status, CASE WHEN status = 'valid' THEN entries END AS records,
    status = 'valid' AND row_number() OVER (
        PARTITION BY feed, league_id, status ORDER BY fetched_at DESC, doc_id DESC
    ) = 1 AS is_current
FROM (
    SELECT 'snapshot' AS feed, * FROM ({CHECKED_SNAPSHOTS}) UNION ALL SELECT 'fixture', * FROM ({CHECKED_FIXTURE_LISTS})
)
"""

INGEST_PLAYERS = unnest_entries_sql(VALID_SNAPSHOTS, "$.elements", ELEMENT)

INGEST_FIXTURES = f"""
SELECT * REPLACE ({parse_kickoff("kickoff_time")} AS kickoff_time) FROM ({unnest_entries_sql(VALID_FIXTURE_LISTS, "$", MATCH)})
"""

DATABASE_PUBLISH = (
    f"SELECT * FROM ({FIXTURES}) WHERE NOT finished AND kickoff_time IS NOT NULL"
)

PLAYER_UPSERT = f"""
SELECT id, league_id, min(fetched_at) OVER (PARTITION BY id) AS first_seen, fetched_at, team, element_type,
    {", ".join(PULL_STAT_COLUMNS)}
FROM ({PULLS}) QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)
"""

FIXTURE_UPSERT = f"""
SELECT f.*, s.fetched_at FROM ({named_fixtures_sql(LATEST_FIXTURE_PULLS, "FROM teams")}) f JOIN ({LATEST_FIXTURE_PULLS}) s ON s.id = match_id
"""

PRICE_HISTORY = f"""
WITH marked AS (
    SELECT *, now_cost IS DISTINCT FROM lag(now_cost) OVER career AS is_new
    FROM ({PULLS}) WHERE now_cost IS NOT NULL {HISTORY_WINDOW}
), periods AS (
    SELECT id, arg_min(league_id, fetched_at) AS league_id, version, now_cost, min(fetched_at) AS valid_from,
        count(*) AS pulls
    FROM (SELECT *, (sum(is_new::INT) OVER career)::INT AS version FROM marked {HISTORY_WINDOW}) GROUP BY id, version, now_cost
)
SELECT id, league_id, version, now_cost, valid_from, lead(valid_from) OVER in_turn AS valid_to,
    now_cost - lag(now_cost) OVER in_turn AS price_change, pulls
FROM periods WINDOW in_turn AS (PARTITION BY id ORDER BY version)
"""
