"""Detect credentials in text, including multi-part credentials, using only built-in Spark functions.

Each pattern match is a *part* with a role: identifier, secret or endpoint. Strong parts are always
reported. A weak part is reported only if a range join finds a complementary part nearby in the
same paragraph: a secret requires an identifier or an endpoint, and either of those requires a secret.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from touchline.llm import spans
from touchline.llm.columns import text_digest, sanitize_text, with_lookup
from touchline.llm.staging import scratch, stored

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule. A leftmost non-overlapping match of ``pattern`` is a part if it also matches ``condition``."""

    name: str
    role: str | None
    is_strong: bool
    pattern: str
    condition: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = r"[A-Za-z0-9+/_.=-]"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"

# Findings with the same start offset are listed in this order.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        is_strong=True,
        pattern=rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        condition=rf"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
    ),
    CredentialPattern(
        "access", IDENTIFIER, is_strong=True, pattern=r"AKIA[A-Z0-9]{16,}"
    ),
    CredentialPattern("hex", SECRET, is_strong=True, pattern=r"[0-9a-f]{24,}"),
    CredentialPattern(
        "opaque",
        SECRET,
        is_strong=False,
        pattern=r"(?<![A-Za-z0-9+/.%_~-])[A-Za-z0-9+][A-Za-z0-9+/]{31,}={0,2}",
        condition=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        is_strong=False,
        pattern=rf"""(?<![A-Za-z])(?i:pwd|pass|passphrase|auth|credentials?){_ASSIGNMENT_PATTERN}[^\s"';,]{{6,}}""",
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        is_strong=False,
        pattern=rf"(?<![A-Za-z])(?i:uid|user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        is_strong=False,
        pattern=rf"(?<![A-Za-z])(?:[a-z][a-z0-9+]{{1,15}}://|(?i:host|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://)){_HOST_PATTERN}",
    ),
)

_SCOPE_BREAK = CredentialPattern(
    "break", None, is_strong=False, pattern=r"\n[\x20\t\r]*\n"
)
_FINDINGS_TYPE = "array<struct<start:long,rank:int,kind:string,end:long,linked:boolean,bytes:struct<start:long,end:long>>>"


def find_credentials(
    docs_df: DataFrame, max_distance: int = 200, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``findings`` array of reported parts, sorted by start offset and then :data:`CREDENTIAL_PATTERNS` order.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, the same span
    in UTF-8 as ``bytes``, and a ``linked`` flag, set if a non-overlapping complementary part is within
    ``max_distance`` code points with no blank line in between. Parts of different kinds may overlap.
    Results depend only on the text, so duplicate rows get the same findings. Null or empty text has none.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    text = sanitize_text(text_column)
    # Every linked pair includes a secret, so texts with no secret and no strong part can be skipped.
    prefilter_pattern = "|".join(
        rule.pattern
        for rule in CREDENTIAL_PATTERNS
        if rule.is_strong or rule.role == SECRET
    )
    candidates_df = (
        docs_df.select(text.alias("text"))
        .where(col("text").rlike(prefilter_pattern))
        .distinct()
    )
    with scratch(docs_df.sparkSession) as materialize:
        parts_df = materialize(_extract_parts(candidates_df))
        flagged_df = parts_df.join(
            _find_linked_parts(parts_df, max_distance), ["key", "rank", "start"], "left"
        )
        reported_df = flagged_df.fillna({"linked": False}).where(
            col("is_strong") | col("linked")
        )
        finding = struct("start", "rank", "kind", "end", "linked", "bytes")
        findings_df = stored(
            reported_df.groupBy("key").agg(
                sort_array(collect_list(finding)).alias("findings")
            )
        )

    def derive_columns(entry: Column) -> dict[str, Column]:
        return {"findings": coalesce(entry["findings"], array().cast(_FINDINGS_TYPE))}

    return with_lookup(docs_df, text_digest(text), findings_df, derive_columns)


def redact_findings(
    text: Column, findings: Column, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each merged span of findings with ``placeholder``. Text with no findings, including null, is unchanged."""
    redacted = spans.replace_spans(
        sanitize_text(text), spans.merge_spans(findings["bytes"]), placeholder
    )
    return when(size(findings) > 0, redacted).otherwise(text)


def _extract_parts(texts_df: DataFrame) -> DataFrame:
    """Return one row per part, with its span and paragraph index (``scope``). The texts must be distinct."""
    matches = concat(
        *(
            _find_matches(col("text"), rule, rank)
            for rank, rule in enumerate((*CREDENTIAL_PATTERNS, _SCOPE_BREAK))
        )
    )
    matches_df = texts_df.select(
        text_digest(col("text")).alias("key"), matches.alias("matches")
    )
    cumulative_window = (
        Window.partitionBy("key", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offsets_df = (
        matches_df.select("key", inline_outer("matches"))
        .repartition("key")
        .withColumns(
            {
                "end": F.sum("stride").over(cumulative_window),
                "end_byte": F.sum("byte_stride").over(cumulative_window),
            }
        )
    )
    start = col("end") - col("length")
    end_byte = col("end_byte")
    paragraph_index = count_if(isnull("role")).over(
        Window.partitionBy("key").orderBy(start)
    )
    spans_df = end_offsets_df.withColumns(
        {
            "start": start,
            "bytes": spans.span(end_byte - col("byte_length"), end_byte),
            "scope": paragraph_index,
        }
    )
    parts_df = spans_df.where(col("qualifies") & isnotnull("role"))
    return parts_df.select(
        "key", "scope", "rank", "kind", "role", "is_strong", "start", "end", "bytes"
    )


def _find_matches(text: Column, rule: CredentialPattern, rank: int) -> Column:
    """Return all matches of one rule.

    Spark does not expose match offsets, so each match records a ``stride``: the distance from the
    end of the previous match to its own end.
    """
    matches = regexp_extract_all(text, lit(rule.pattern), 0)
    unmatched_segments = split(text, rule.pattern)

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(rank).alias("rank"),
                lit(rule.name).alias("kind"),
                lit(rule.role).cast("string").alias("role"),
                lit(rule.is_strong).alias("is_strong"),
                match.rlike(rule.condition).alias("qualifies"),
                index.alias("number"),
                length(match).alias("length"),
                octet_length(match).alias("byte_length"),
                (length(gaps[index]) + length(match)).alias("stride"),
                (octet_length(gaps[index]) + octet_length(match)).alias("byte_stride"),
            ),
        )

    return spans.bind_once(unmatched_segments, build_match_structs)


def _find_linked_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the parts that have a complementary part within ``max_distance`` code points.

    Uses a binned range join with a bin size of ``max_distance``. Each bin holds few parts, so the
    cost stays linear even for a text made up entirely of matches.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / max_distance),
            floor((col("end") + margin) / max_distance),
        )
        return parts_df.withColumn("stretch", explode(bins))

    key_conditions = [
        col(f"ours.{name}") == col(f"theirs.{name}")
        for name in ("key", "scope", "stretch")
    ]
    is_complementary = (col("ours.role") == SECRET) != (col("theirs.role") == SECRET)
    gap = greatest(
        col("theirs.start") - col("ours.end"), col("ours.start") - col("theirs.end")
    )
    left_df = explode_bins(max_distance).alias("ours")
    right_df = explode_bins(0).alias("theirs")
    linked_df = left_df.join(
        right_df,
        [*key_conditions, is_complementary, gap.between(0, max_distance)],
        "left_semi",
    )
    return linked_df.select(
        "key", "rank", "start", lit(True).alias("linked")
    ).distinct()
