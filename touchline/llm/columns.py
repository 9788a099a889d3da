"""Column expressions for text and row keys, and helpers for adding columns without name collisions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_SIGN_BIT = -(2**63)

DeriveColumns = Callable[[Column], dict[str, Column]]


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def text_digest(text: Column) -> Column:
    """Return a 16-byte content hash of the text (truncated SHA-256)."""
    return unhex(substring(sha2(text, 256), 1, 32))


def id_sort_key(row_id: Column | str) -> Column:
    """Return the id as a non-null long, mapping null to the maximum value so that it sorts last."""
    return coalesce(row_id, lit(_MAX_ID)).cast("long")


def row_key(row_id: Column | str, content_hash: Column) -> Column:
    """Build a 16-byte key that sorts by id, with ``content_hash`` as a tiebreaker for duplicate or null ids."""
    key_parts = (id_sort_key(row_id).bitwiseXOR(_SIGN_BIT), content_hash)
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))


def id_from_row_key(key: Column) -> Column:
    """Extract the original id from a ``key`` built by :func:`row_key`."""
    row_id = (
        conv(F.hex(substring(key, 1, 8)), 16, -10).cast("long").bitwiseXOR(_SIGN_BIT)
    )
    return nullif(row_id, lit(_MAX_ID))


def hamming_distance(left: Column, right: Column) -> Column:
    """Compute the Hamming distance between two bitmaps stored as arrays of longs."""
    bit_counts = zip_with(left, right, lambda x, y: bit_count(x.bitwiseXOR(y)))
    return aggregate(bit_counts, lit(0), lambda acc, count: acc + count)


def with_derived_columns(
    df: DataFrame, value: Column, derive: DeriveColumns
) -> DataFrame:
    """Add the columns that ``derive`` builds from ``value``, evaluating ``value`` once per row."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, value)
        .withColumns(derive(col(temp_column)))
        .drop(temp_column)
    )


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, derive: DeriveColumns
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive`` builds from the matching row.

    ``derive`` receives that row as a struct, which is null if there is no match. ``lookup_df`` must
    be unique on its ``key`` column. It should be materialized, so that Spark knows its size and can
    split join keys that are skewed in ``df``.
    """
    key_column = temp_column_name()
    entry_column = temp_column_name()
    entries_df = lookup_df.select(
        col("key").alias(key_column),
        struct(*lookup_df.drop("key").columns).alias(entry_column),
    )
    return (
        df.withColumn(key_column, join_key)
        .join(entries_df, key_column, "left")
        .withColumns(derive(col(entry_column)))
        .drop(key_column, entry_column)
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().int}"
