"""Parsing and validation of the numbers and timestamps that the feeds send as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace, when

# A cast alone would also accept strings such as 'NaN', '1e3' and '2025-1-4'.
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_KICKOFF_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def plain_decimal(text: Column) -> Column:
    """Parse a decimal string such as ``-4.5`` as a double, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def kickoff(text: Column) -> Column:
    """A real time written like ``2025-01-04T15:00:00Z`` as a UTC time; null for anything else."""
    return when(text.rlike(_KICKOFF_PATTERN), text.try_cast("timestamp_ntz"))


def is_bad_decimal(text: Column) -> Column:
    """Check whether a string is non-empty but not a plain decimal."""
    return _is_non_empty(text) & ~text.rlike(_DECIMAL_PATTERN)


def is_invalid_kickoff(text: Column) -> Column:
    """Check whether a kickoff string is non-empty but not a valid timestamp."""
    return _is_non_empty(text) & kickoff(text).isNull()


def badge_path(club_name: Column) -> Column:
    """Where a club's badge is served: ``St Mary's`` gives ``/st_mary's.svg``."""
    return concat(lit("/"), replace(lower(club_name), lit(" "), lit("_")), lit(".svg"))


def _is_non_empty(text: Column) -> Column:
    return text.isNotNull() & (text != "")
