"""Brute-force DuckDB SQL reference implementations of the exact reports in :mod:`touchline.llm.queries`.

The queries assume unique, non-null ids and are only suitable for small tables.
"""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT id, id FROM items
    UNION SELECT reach.id, links.theirs FROM reach JOIN links ON links.ours = reach.reached
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
pages AS (
    SELECT doc_id, page, substr(digits, 2 * page + 1, 2 * (100 + 399)) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 100)) AS page FROM texts)
),
strings AS (
    SELECT doc_id, page + step AS place, substr(digits, 2 * step + 1, 800) AS digits
    FROM (SELECT *, unnest(range(least(100, strlen(digits) // 2))) AS step FROM pages)
),
hashed AS (
    SELECT doc_id, place, digits[:2] AS byte, strlen(digits) = 800 AS whole, md5_number(digits) AS digest FROM strings
),
judged AS (SELECT *, whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeated FROM hashed),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS gone FROM judged
),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([part FOR part IN vector IF isfinite(part)]) = len(vector)
        AND len([part FOR part IN vector IF part <> 0]) > 0
),
links AS (
    SELECT a.id AS ours, b.id AS theirs FROM usable a JOIN usable b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE ours = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS.format(text=_LOWER_CASED)} AS words FROM documents),
items AS (
    SELECT id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0
    ]) AS shingles
    FROM texts
),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS (
    SELECT a.id AS ours, b.id AS theirs FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM items JOIN components USING (id)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
),
judged AS (
    SELECT *, len(passage) = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM passages
),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
