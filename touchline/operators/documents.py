"""Parse and validate snapshot and fixture feed responses, and select the latest valid one per league."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    exists,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from touchline.functions.logic import any_of
from touchline.functions.text import is_bad_decimal, is_invalid_kickoff
from touchline.operators.skew import (
    repartition_for_memory,
    join_lookup,
    materialise_join_keys,
    get_latest_rows,
)
from touchline.schemas import (
    DOCUMENT,
    FIXTURE_BODY,
    NUMERIC_STRING_COLUMNS,
    SNAPSHOT_BODY,
    STRING,
    select_fields,
    build_schema,
)
from touchline.session import materialize

VALID = "valid"
VERSION_COLUMNS = ("league_id", "fetched_at", "doc_id")

_CANDIDATE_COLUMNS = ("fetched_at", "doc_id", "body")
_MAX_LATEST_CANDIDATES = 4
_BROADCAST_HEADERS = 200_000
# One document body uses about as much memory as this many table rows.
_ROWS_PER_BODY = 1_000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
# An arbitrary id that no real record has.
_SENTINEL_ID = -7_046_029_254_386_353_131


@dataclass(frozen=True)
class Feed:
    """Schema and validation rules for a feed's responses.

    ``arrays`` extracts the required non-empty arrays from a parsed body, with the records array first.
    ``end_marker`` is a sentinel body in the feed's format whose only record has a reserved id.
    """

    name: str
    body_type: DataType
    arrays: Callable[[Column], list[Column]]
    has_bad_value: Callable[[Column], Column]
    end_marker: str

    def records(self, content: Column) -> Column:
        """Return the array of player or match records in a parsed body."""
        return self.arrays(content)[0]


SNAPSHOT_FEED = Feed(
    name="snapshot",
    body_type=SNAPSHOT_BODY,
    arrays=lambda content: [content[name] for name in SNAPSHOT_BODY.names],
    has_bad_value=lambda element: any_of(
        is_bad_decimal(element[name]) for name in NUMERIC_STRING_COLUMNS
    ),
    end_marker=f'{{"elements":[{{"id":{_SENTINEL_ID}}}]}}',
)
FIXTURE_FEED = Feed(
    name="fixture",
    body_type=FIXTURE_BODY,
    arrays=lambda content: [content],
    has_bad_value=lambda match: is_invalid_kickoff(match["kickoff_time"]),
    end_marker=f'[{{"id":{_SENTINEL_ID}}}]',
)


def check_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Add each document's validation ``status`` and parsed ``content``. The content is only reliable if valid.

    The status is the first match among ``empty``, ``malformed`` (not exactly one JSON value),
    ``wrong_shape`` (an array is missing or empty), ``bad_value`` (a field cannot be parsed, or an id
    is missing or duplicated) and ``valid``.
    """
    # Wrap the parse in a generator so that predicate pushdown does not repeat it in every filter.
    parsed = _repartition_small_input(documents).withColumn(
        "_parsed", explode(F.array(_parsed(col("body"), feed)))
    )
    status, content = _validate_body(col("body"), col("_parsed"), feed)
    return parsed.select(
        *documents.columns, status.alias("status"), content.alias("content")
    )


def get_valid_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid documents, including duplicates, with ``body`` replaced by the parsed ``content``."""
    return (
        check_documents(documents, feed)
        .where(col("status") == VALID)
        .drop("body", "status")
    )


def current_documents(
    documents: DataFrame,
    feed: Feed,
    after: DataFrame | None = None,
    listed: DataFrame | None = None,
    in_place: bool = True,
) -> DataFrame:
    """Return each league's latest valid document by ``fetched_at``, then ``doc_id``, regardless of arrival order.

    Headers are ranked without their bodies, and each league's latest body is parsed without a shuffle.
    If it is invalid or duplicated, the league's latest few are shuffled together and parsed in order
    until one is valid. If none is, the league's full history is checked. With ``in_place=False``, every
    league's candidates are shuffled, which moves more data but saves one scan of the bodies.

    ``after`` holds one row of :data:`VERSION_COLUMNS` per league; documents that are not newer are skipped.
    ``listed`` supplies the :data:`VERSION_COLUMNS` of every row, which saves a scan of ``documents``.
    """

    def filter_new(df: DataFrame) -> DataFrame:
        return df if after is None else filter_newer_than(df, after)

    def find_latest_with_shuffle(headers: DataFrame) -> DataFrame:
        candidate_headers = headers.where(col("_age") <= _MAX_LATEST_CANDIDATES)
        candidates = join_lookup(
            documents, candidate_headers, VERSION_COLUMNS, "left_semi"
        )
        candidates = repartition_for_memory(
            candidates, ["league_id"], candidate_headers.count() * _ROWS_PER_BODY
        )
        valid, failed = _split_valid_and_failed(_first_valid(candidates, feed))
        failed_with_history = join_lookup(
            failed,
            headers.where(col("_age") > _MAX_LATEST_CANDIDATES),
            ["league_id"],
            "left_semi",
        )
        if (
            leagues := materialise_join_keys(failed_with_history, _BROADCAST_HEADERS)
        ) is None:
            return valid
        history = filter_new(
            join_lookup(documents, leagues, ["league_id"], "left_semi")
        )
        return valid.unionByName(
            materialize(
                newest_documents(get_valid_documents(history, feed)).select(
                    valid.columns
                )
            )
        )

    recency_rank = dense_rank().over(
        Window.partitionBy("league_id").orderBy(desc("fetched_at"), desc("doc_id"))
    )
    versions = (documents if listed is None else listed).select(*VERSION_COLUMNS)
    ranked = (
        filter_new(versions)
        .withColumn("_age", recency_rank)
        .where(col("_age") <= _MAX_LATEST_CANDIDATES + 1)
    )
    version_counts = ranked.groupBy(*VERSION_COLUMNS, "_age").agg(
        F.count("*").alias("_copies")
    )
    if (headers := materialise_join_keys(version_counts, _BROADCAST_HEADERS)) is None:
        return _first_valid(documents.limit(0), feed)
    valid, remaining_headers = (
        _try_latest_without_shuffle(documents, headers, feed)
        if in_place
        else (None, headers)
    )
    if valid is None:
        return find_latest_with_shuffle(remaining_headers)
    return (
        valid
        if remaining_headers is None
        else valid.unionByName(find_latest_with_shuffle(remaining_headers))
    )


def newest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest row for each league by ``fetched_at``, then ``doc_id``."""
    return get_latest_rows(documents, ["league_id"], "fetched_at", "doc_id")


def filter_newer_than(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep documents newer than their league's single row in ``versions``. Leagues without a row are not filtered."""
    version = struct("fetched_at", "doc_id")
    joined = join_lookup(
        documents,
        versions.select("league_id", version.alias("_known")),
        ["league_id"],
        "left",
    )
    return joined.where(col("_known").isNull() | (version > col("_known"))).drop(
        "_known"
    )


def index_by_id(entries: Column) -> Column:
    """Convert an array from a parsed body to a map keyed by ``id``."""
    return map_from_arrays(entries["id"], entries)


def _try_latest_without_shuffle(
    documents: DataFrame, headers: DataFrame, feed: Feed
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the latest documents that are valid and not duplicated, and the other leagues' remaining ``headers``.

    Skipped if there are too many leagues to broadcast, since the join would then shuffle every body.
    """
    is_latest = col("_age") == 1
    is_unique = col("_copies") == 1
    candidate_headers = headers.where(is_latest & is_unique)
    if not 0 < (count := candidate_headers.count()) <= _BROADCAST_HEADERS:
        return None, headers
    candidates = join_lookup(
        documents, broadcast(candidate_headers), VERSION_COLUMNS, "left_semi"
    )
    if _is_underpartitioned(documents):
        candidates = repartition_for_memory(
            candidates, ["league_id"], count * _ROWS_PER_BODY, always=True
        )
    leagues = candidates.select(
        "league_id", F.array(struct(*_CANDIDATE_COLUMNS)).alias("_documents")
    )
    valid, failed = _split_valid_and_failed(_parse_first_valid(leagues, feed))
    unresolved_leagues = failed.union(
        headers.where(is_latest & ~is_unique).select("league_id")
    )
    remaining_headers = join_lookup(
        unresolved_leagues, headers.where(~(is_latest & is_unique)), ["league_id"]
    )
    return valid, materialise_join_keys(remaining_headers, _BROADCAST_HEADERS)


def _split_valid_and_failed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid documents and the leagues without one, materialising first to avoid parsing twice."""
    parsed = materialize(parsed)
    return parsed.where(isnotnull("content")), parsed.where(isnull("content")).select(
        "league_id"
    )


def _first_valid(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return each league's latest valid document from a small candidate set, or nulls. Older ones are not parsed."""
    latest_first = sort_array(collect_set(struct(*_CANDIDATE_COLUMNS)), asc=False)
    return _parse_first_valid(
        documents.groupBy("league_id").agg(latest_first.alias("_documents")), feed
    )


def _parse_first_valid(leagues: DataFrame, feed: Feed) -> DataFrame:
    """Return the first valid document in each league's ``_documents`` array, or nulls if there is none."""
    null_document = lit(None).cast(
        build_schema(
            select_fields(DOCUMENT, "fetched_at", "doc_id"), content=feed.body_type
        )
    )

    def keep_first_valid(acc: Column, document: Column) -> Column:
        def to_valid_document(parsed: Column) -> Column:
            status, content = _validate_body(document["body"], parsed, feed)
            return when(
                status == VALID,
                document.dropFields("body").withField("content", content),
            )

        return coalesce(
            acc,
            transform(F.array(_parsed(document["body"], feed)), to_valid_document)[0],
        )

    return leagues.select(
        "league_id",
        inline(F.array(aggregate("_documents", null_document, keep_first_valid))),
    )


def _parsed(body: Column, feed: Feed) -> Column:
    # Spark stops reading after the first JSON value and ignores trailing content. To detect it, parse
    # the body as the first of two array entries; validation requires the second to be the end marker.
    wrapped = concat(lit('{"_values":['), body, lit(f",{feed.end_marker}]}}"))
    return from_json(
        wrapped,
        build_schema(_values=ArrayType(feed.body_type), _unparsed=STRING),
        _STRICT_JSON_OPTIONS,
    )


def _validate_body(body: Column, parsed: Column, feed: Feed) -> tuple[Column, Column]:
    """Return the validation status and parsed content of a body."""
    content = get(parsed["_values"], 0)
    ends_at_marker = get(feed.records(get(parsed["_values"], 1)), 0)["id"].eqNullSafe(
        _SENTINEL_ID
    )
    matches_schema = parsed["_unparsed"].isNull() & ends_at_marker
    status = (
        when(body.isNull() | (body == ""), "empty")
        .when(~matches_schema & ~_is_well_formed_json(body), "malformed")
        .when(
            any_of(
                array.isNull() | (size(array) == 0) for array in feed.arrays(content)
            ),
            "wrong_shape",
        )
        .when(
            ~matches_schema | exists(feed.records(content), feed.has_bad_value),
            "bad_value",
        )
        .when(
            any_of(_has_null_or_duplicate_id(array) for array in feed.arrays(content)),
            "bad_value",
        )
        .otherwise(VALID)
    )
    return status, content


def _repartition_small_input(documents: DataFrame) -> DataFrame:
    """Repartition an input that would leave most cores idle: JSON compresses well but is slow to parse."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents.repartition(cores) if _is_underpartitioned(documents) else documents
    )


def _is_underpartitioned(documents: DataFrame) -> bool:
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return not documents.isStreaming and 2 * documents.rdd.getNumPartitions() <= cores


def _has_null_or_duplicate_id(entries: Column) -> Column:
    return size(array_distinct(array_compact(entries["id"]))) < size(entries)


def _is_well_formed_json(body: Column) -> Column:
    """Check whether a body is well-formed JSON of any type. Only evaluated for bodies that fail the schema check."""
    values = try_parse_json(concat(lit("["), body, lit(f",{_SENTINEL_ID}]")))
    return try_variant_get(values, "$[1]", "bigint").eqNullSafe(_SENTINEL_ID)
