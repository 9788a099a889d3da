"""DuckDB SQL queries for the expected output of each stream after all input is processed."""

from touchline.jobs.jobs_sql import (
    CURRENT_SQUADS,
    PLAYER_FIXTURES,
    PLAYER_TABLE,
    VALIDATE_DOCUMENTS,
)
from touchline.operators.tables_sql import (
    CURRENT_FIXTURE_LISTS,
    CURRENT_SNAPSHOTS,
    LATEST_FIXTURE_PULLS,
    PLAYERS,
    PULLS,
    VALID_FIXTURE_LISTS,
    VALID_SNAPSHOTS,
    standings_sql,
    named_fixtures_sql,
    next_fixtures_sql,
)

_CURRENT_MATCHES = named_fixtures_sql(LATEST_FIXTURE_PULLS, "FROM teams")

SNAPSHOT_REFRESH = f"""
SELECT league_id, metric, id, doc_id, fetched_at, first_name, second_name, name, team_name, position,
    selected_by_percent, actual_cost, total_points, value
FROM ({CURRENT_SQUADS})
"""

STREAM_FEED_PAIRS = f"""
SELECT f.doc_id AS fixture_doc_id, f.league_id, f.fetched_at, s.doc_id AS snapshot_doc_id,
    s.fetched_at AS snapshot_fetched_at,
    CASE WHEN s.doc_id IS NOT NULL THEN greatest(f.landed_at, s.landed_at) END AS ready_at
FROM ({VALID_FIXTURE_LISTS}) f LEFT JOIN ({VALID_SNAPSHOTS}) s ON s.league_id = f.league_id
    AND s.fetched_at BETWEEN f.fetched_at - INTERVAL 10 MINUTE AND f.fetched_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY f.doc_id ORDER BY abs(epoch_us(s.fetched_at) - epoch_us(f.fetched_at)), s.doc_id DESC
) = 1
"""

STREAM_PLAYER_ARCHIVE = f"""
SELECT league_id, fetched_at::DATE AS fetch_date, count(*) AS archived_rows, count(DISTINCT fetched_at) AS pulls,
    count(DISTINCT id) AS player_count, count(*) FILTER (landed_at > fetched_at + INTERVAL 3 HOUR) AS late_rows,
    max(landed_at) AS last_landed_at
FROM ({PULLS}) GROUP BY ALL
"""

STREAM_PLAYER_ALERTS = f"""
WITH pulls AS MATERIALIZED ({PULLS})
SELECT * FROM (
    SELECT b.id, b.league_id, b.fetched_at, unnest([
            CASE WHEN b.now_cost > a.now_cost THEN 'price_rise' WHEN b.now_cost < a.now_cost THEN 'price_fall' END,
            CASE WHEN a.available <> b.available THEN if(b.available, 'cleared', 'flagged') END,
            CASE WHEN a.team <> b.team THEN 'club_change' END
        ]) AS kind,
        a.fetched_at AS previous_fetched_at, a.now_cost AS previous_cost, b.now_cost, a.team AS previous_team, b.team
    FROM pulls b ASOF JOIN pulls a ON a.id = b.id AND a.fetched_at < b.fetched_at
) WHERE kind IS NOT NULL
"""

STREAM_MARKET_WINDOWS = f"""
SELECT league_id, position, (fetched_at::DATE - back::INT)::TIMESTAMP AS window_start, count(*) AS observations,
    count(*) FILTER (NOT available) AS unavailable, avg(now_cost) / 10 AS mean_cost, max(total_points) AS top_points
FROM ({PULLS}), range(7) t(back) WHERE position IS NOT NULL GROUP BY ALL
"""

STREAM_NEXT_FIXTURES = next_fixtures_sql(PLAYERS, _CURRENT_MATCHES)

STREAM_STANDINGS = standings_sql(_CURRENT_MATCHES)

INBOX_REFRESH = f"""
SELECT league_id, id, name, team_name, s.doc_id AS snapshot_doc_id, f.doc_id AS fixture_doc_id,
    coalesce(opponents, []) AS opponents, coalesce(metrics, []) AS squad_metrics, coalesce(files, 0) AS rejected_files
FROM ({PLAYER_TABLE})
JOIN ({CURRENT_SNAPSHOTS}) s USING (league_id)
LEFT JOIN ({CURRENT_FIXTURE_LISTS}) f USING (league_id)
LEFT JOIN (
    SELECT league_id, id, list(opponent ORDER BY fixture_rank) AS opponents FROM ({PLAYER_FIXTURES}) GROUP BY ALL
) USING (league_id, id)
LEFT JOIN (
    SELECT league_id, id, list(metric ORDER BY metric) AS metrics FROM ({CURRENT_SQUADS}) GROUP BY ALL
) USING (league_id, id)
LEFT JOIN (
    SELECT league_id, count(*) AS files FROM ({VALIDATE_DOCUMENTS}) WHERE status <> 'valid' GROUP BY ALL
) USING (league_id)
"""
