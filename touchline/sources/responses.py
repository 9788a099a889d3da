"""Read and write raw feed responses, stored one per file.

Files are named ``<league_id>/<fetch time>_<doc_id>.json``, e.g. ``7/20250104T150000Z_381.json``,
at any depth under the feed's folder. An underscore may replace the slash, and fractional seconds
are allowed. A response's ``landed_at`` is its file modification time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from touchline.functions.logic import any_of
from touchline.schemas import STRING
from touchline.session import SESSION_DEFAULTS, temporary_setting
from touchline.sources.files import Location

_FILE_PATH_PATTERN = (
    r"/(-?[0-9]+)[/_]([0-9]{8}T[0-9]{6}(?:\.[0-9]{1,6})?)Z_(-?[0-9]+)\.json$"
)
_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files per task.

    By default, Spark launches one listing task per file in a batch and one read task per 32 files.
    """
    with (
        temporary_setting(
            spark, _OPEN_COST_SETTING, SESSION_DEFAULTS[_OPEN_COST_SETTING]
        ),
        temporary_setting(
            spark,
            _LISTING_PARALLELISM_SETTING,
            str(spark.sparkContext.defaultParallelism),
        ),
    ):
        yield


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all responses in a folder as documents. A JSON file with an invalid name fails the job."""
    non_empty_df = _parse_documents(
        spark.read.options(**_LISTING_OPTIONS).text(folder, wholetext=True)
    )
    return non_empty_df.unionByName(list_empty_responses(spark, folder))


def stream_responses(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream a folder's responses as documents, excluding empty files (see :func:`list_empty_responses`).

    Files with invalid names are skipped, since they would fail the stream on every restart.
    """
    reader = spark.readStream.options(
        **_LISTING_OPTIONS, **({"maxFilesPerTrigger": max_files} if max_files else {})
    )
    files_df = reader.text(folder, wholetext=True).select("value", "_metadata")
    return _parse_documents(files_df.where(_is_valid_path(col("_metadata.file_path"))))


def count_responses(spark: SparkSession, folder: str) -> int:
    """Count the response files without opening them."""
    return len(spark.read.options(**_LISTING_OPTIONS).text(folder).inputFiles())


def list_empty_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents for zero-byte files, which Spark lists but never scans. ``landed_at`` is the fetch time."""
    scanned_df = (
        spark.read.format("binaryFile").options(**_LISTING_OPTIONS).load(folder)
    )
    listed_df = spark.createDataFrame(
        pa.table({"path": pa.array(scanned_df.inputFiles(), pa.string())})
    )
    path = col("path")
    all_df, non_empty_df = (
        df.where(_is_valid_path(path)).select(*_parse_header_columns(path))
        for df in (listed_df, scanned_df)
    )
    empty_df = all_df.join(non_empty_df, non_empty_df.columns, "left_anti")
    return empty_df.withColumns({"landed_at": col("fetched_at"), "body": lit("")})


def land_responses(documents_df: DataFrame, folder: Location) -> None:
    """Write each document's raw body to its own file, as a downloader would, skipping existing files.

    Executors write to a temp file and then rename it, so task retries are safe.
    """
    folder.make_folder()
    folder_uri = folder.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for file_name, body in zip(batch["name"].to_pylist(), batch["body"]):
                if fs.get_file_info(f"{root}/{file_name}").type == FileType.NotFound:
                    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                    with fs.open_output_stream(temp_path) as file:
                        file.write(body.as_buffer())
                    fs.move(temp_path, f"{root}/{file_name}")
            yield batch.select(["name"])

    # Cast instead of formatting, which would go through the session time zone, where this time may not exist.
    fetch_time = translate(col("fetched_at").cast(STRING), " -:", "T")
    file_name = format_string("%d_%sZ_%d.json", "league_id", fetch_time, "doc_id")
    files_df = documents_df.select(
        file_name.alias("name"), coalesce("body", lit("")).alias("body")
    )
    files_df.mapInArrow(write_files, "name string").count()


def _parse_documents(files_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    invalid_path_error = raise_error(
        concat(lit("not named <league_id>/<fetch time>_<doc_id>.json: "), path)
    )
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return files_df.select(
        *_parse_header_columns(
            when(_is_valid_path(path), path).otherwise(invalid_path_error)
        ),
        convert_timezone(None, lit("UTC"), modified_at).alias("landed_at"),
        col("value").alias("body"),
    )


def _parse_header_columns(path: Column) -> list[Column]:
    league_id, fetch_time, doc_id = (
        regexp_extract(path, _FILE_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    timestamp_str = regexp_replace(
        fetch_time, "^(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return [
        doc_id.try_cast("long").alias("doc_id"),
        league_id.try_cast("long").alias("league_id"),
        timestamp_str.try_cast("timestamp_ntz").alias("fetched_at"),
    ]


def _is_valid_path(path: Column) -> Column:
    return ~any_of(field.isNull() for field in _parse_header_columns(path))
