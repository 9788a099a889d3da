"""DuckDB reference queries for the feed reports."""

from touchline.functions.expressions_sql import parse_decimal, parse_kickoff
from touchline.operators.tables_sql import (
    CHECKED_SNAPSHOTS,
    VALID_SNAPSHOTS,
    unnest_entries_sql,
)
from touchline.schemas import ELEMENT, ELEMENT_TYPE, NUMERIC_STRING_COLUMNS, TEAM

INGEST_LOOKUPS = f"""
WITH snapshots AS MATERIALIZED ({VALID_SNAPSHOTS})
SELECT league_id, kind, id, name, short_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT doc_id) AS documents
FROM (
    SELECT 'team' AS kind, * FROM ({unnest_entries_sql("FROM snapshots", "$.teams", TEAM)})
    UNION ALL SELECT 'position', *, NULL FROM ({unnest_entries_sql("FROM snapshots", "$.element_types", ELEMENT_TYPE)})
) GROUP BY ALL
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in ("element_type", "news", "now_cost", "team", "total_points")
)
SNAPSHOT_CHANGES = f"""
WITH snapshots AS MATERIALIZED ({VALID_SNAPSHOTS}),
elements AS MATERIALIZED ({unnest_entries_sql("FROM snapshots", "$.elements", ELEMENT)}),
pairs AS (
    SELECT league_id, doc_id, lag(doc_id) OVER (PARTITION BY league_id ORDER BY fetched_at, doc_id) AS previous_doc_id
    FROM snapshots QUALIFY previous_doc_id IS NOT NULL
), involved AS (
    SELECT DISTINCT pairs.*, e.id FROM pairs JOIN elements e ON e.doc_id IN (pairs.doc_id, previous_doc_id)
)
SELECT i.*, CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS kind,
    if(kind = 'changed', [field FOR field IN [{_CHANGED_FIELD_EXPRS}] IF field IS NOT NULL], []) AS changed_fields
FROM involved i
LEFT JOIN elements a ON a.doc_id = i.previous_doc_id AND a.id = i.id
LEFT JOIN elements b ON b.doc_id = i.doc_id AND b.id = i.id
WHERE kind <> 'changed' OR len(changed_fields) > 0
"""

REFRESH_GAPS = f"""
WITH slotted AS MATERIALIZED (
    SELECT league_id, status, time_bucket(INTERVAL 3 HOUR, fetched_at) AS slot FROM ({CHECKED_SNAPSHOTS})
)
SELECT *, date_diff('hour', gap_start, gap_end) // 3 AS missed_slots, (
    SELECT count(*) FROM slotted s WHERE s.league_id = gaps.league_id AND slot >= gap_start AND slot < gap_end
) AS invalid_docs
FROM (
    SELECT league_id, lag(slot) OVER (PARTITION BY league_id ORDER BY slot) + INTERVAL 3 HOUR AS gap_start,
        slot AS gap_end
    FROM slotted WHERE status = 'valid'
) gaps WHERE gap_start < gap_end
"""

_QUALITY_CHECKS = {
    "unknown_team": "players WHERE team NOT IN (SELECT id FROM teams)",
    "unknown_position": "players WHERE element_type NOT IN (SELECT id FROM element_types)",
    "bad_cost": "players WHERE now_cost IS NULL OR now_cost <= 0",
    "bad_number": "players WHERE "
    + " OR ".join(
        f"{name} <> '' AND {parse_decimal(name)} IS NULL"
        for name in NUMERIC_STRING_COLUMNS
    ),
    "unclear_news": "players WHERE news IS NULL OR regexp_full_match(news, ' +')",
    "unknown_side": "fixtures WHERE team_h NOT IN (SELECT id FROM teams) OR team_a NOT IN (SELECT id FROM teams)",
    "bad_kickoff": f"fixtures WHERE kickoff_time <> '' AND {parse_kickoff('kickoff_time')} IS NULL",
    "missing_score": "fixtures WHERE finished AND (team_h_score IS NULL OR team_a_score IS NULL)",
    "missing_name": "teams WHERE name IS NULL",
    "shared_name": "teams t SEMI JOIN teams o ON o.league_id = t.league_id AND o.name = t.name AND o.id <> t.id",
}
FEED_QUALITY_REPORT = " UNION ALL ".join(
    f"SELECT league_id, '{problem}' AS problem, count(*) AS bad_rows, min(id) AS first_id FROM {from_clause} GROUP BY ALL"
    for problem, from_clause in _QUALITY_CHECKS.items()
)
