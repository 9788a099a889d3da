"""DuckDB SQL equivalents of the column expressions.

Each ``*_sql`` module is a plain SQL reference implementation of the corresponding Spark code.
The queries favor clarity over scalability; the tests compare Spark job results against them.
"""


def parse_decimal(text: str) -> str:
    """Return SQL that parses a string as a double, or null if it is not a plain decimal."""
    return f"(CASE WHEN regexp_full_match({text}, ' *-?[0-9]+(\\.[0-9]+)? *') THEN TRY_CAST({text} AS DOUBLE) END)"


def parse_kickoff(text: str) -> str:
    """Return SQL that parses a kickoff timestamp, or null if it does not round-trip to the same string."""
    timestamp_format = "'%Y-%m-%dT%H:%M:%SZ'"
    parsed = f"try_strptime({text}, {timestamp_format})"
    return f"(CASE WHEN strftime({parsed}, {timestamp_format}) = {text} AND year({parsed}) > 0 THEN {parsed} END)"


def safe_divide(numerator: str, divisor: str) -> str:
    """Return SQL for division where 0/0 is null and any other x/0 is signed infinity."""
    return f"""(CASE WHEN ({divisor}) <> 0 THEN ({numerator}) / ({divisor})
        WHEN ({divisor}) = 0 AND ({numerator}) <> 0 THEN sign({numerator}) * 'infinity'::DOUBLE END)"""


def score(value: str) -> str:
    """Return SQL that converts a value to integer millionths, or null if it is not finite."""
    return f"(CASE WHEN isfinite(({value})::DOUBLE) THEN floor(({value})::DOUBLE * 1000000 + 0.5)::BIGINT END)"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the fractional hours from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000)"


def percentile_rank(metric: str, partition_by: str) -> str:
    """Return SQL for ``<metric>_percentile``: average rank divided by the partition's non-null count."""
    return f"""CASE WHEN {metric} IS NOT NULL AND position IS NOT NULL THEN
        (rank() OVER (PARTITION BY {partition_by} ORDER BY {metric} NULLS LAST)
            + (count(*) OVER (PARTITION BY {partition_by}, {metric}) - 1) / 2)
        / count({metric}) OVER (PARTITION BY {partition_by}) END AS {metric}_percentile"""
