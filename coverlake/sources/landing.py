"""Discover and read plain or compressed files in landing folders. Loaded files are not removed.

By default, ``file_name`` is the path relative to the folder and ``landed_at`` is the modification
time in UTC. Together they identify a landing: one arrival of a file. A folder that retains every
landing encodes both as Hive-style partitions instead. A landing may then consist of several part
files, which are read in name order::

    <folder>/incremental/policies_0401.csv.gz
    <folder>/landed_at=2026-04-01 04%3A00%3A00/file_name=policies_0401.csv/part-00000.txt

A name too long for one path segment continues in the next, as ``file_name1=`` and so on.
Files and folders of part files must appear atomically: upload them elsewhere, then move them in.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.runtime import create_local_df
from coverlake.storage.files import FileSystem, file_stream

# A backlog is split into independently committed deliveries of roughly this size. These limits
# bound the broadcast table of file splits and must not change while a load is incomplete.
MAX_DELIVERY_BYTES = 1 << 40
DELIVERY_FILES = 50_000

_SPLIT_KEY = ["file_path", "file_block_start"]
_SPLIT_SCHEMA = (
    "file_path string, file_block_start bigint, "
    "file_name string, landed_at timestamp_ntz, shift bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Placeholder that partitioned writes use for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LandedFile(NamedTuple):
    """Metadata for a landed file or part file. Instances sort in load order."""

    landed_at: datetime
    file_name: str
    uri: str
    size: int

    @property
    def landing(self) -> tuple[str, datetime]:
        """The ``(file_name, landed_at)`` key shared by all part files of a landing."""
        return self.file_name, self.landed_at

    @property
    def path(self) -> str:
        """The decoded file path, without scheme or authority."""
        return uri_to_path(self.uri)


def uri_to_path(uri: str) -> str:
    """Normalize any of Spark's URI representations of a file to the same decoded path."""
    return unquote(urlsplit(uri).path)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream of ``LandedFile`` metadata for new files, without opening them."""
    FileSystem(spark, folder).make_folder(folder)
    reader = file_stream(spark, bounded=False).schema(_BINARY_FILE_SCHEMA)
    return _select_file_metadata(
        reader.load(folder, "binaryFile", recursiveFileLookup=True), folder
    )


def iter_deliveries(listing_df: DataFrame) -> Iterator[list[LandedFile]]:
    """Split a ``watch_folder`` micro-batch into deliveries of complete landings, oldest first."""
    files = sorted(LandedFile(*row) for row in listing_df.collect())
    delivery, delivery_bytes = [], 0
    for _, parts in groupby(files, key=lambda file: file.landing):
        if delivery_bytes >= MAX_DELIVERY_BYTES or len(delivery) >= DELIVERY_FILES:
            yield delivery
            delivery, delivery_bytes = [], 0
        for part in parts:
            delivery.append(part)
            delivery_bytes += part.size
    yield delivery


def to_glob_patterns(files: Sequence[LandedFile]) -> list[str]:
    """Return an escaped glob pattern for each file that matches only that file."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files]


def read_files(
    reader: DataFrameReader, files: Sequence[LandedFile], content: Column
) -> DataFrame:
    """Read ``content`` from ``files``, plus the columns that ``with_source_positions`` needs."""
    position = F.monotonically_increasing_id().alias("position")
    rows = reader.load(to_glob_patterns(files), recursiveFileLookup=True)
    return rows.select(*(f"_metadata.{name}" for name in _SPLIT_KEY), position, content)


def read_text(
    spark: SparkSession, files: Sequence[LandedFile], *, whole: bool
) -> DataFrame:
    """Read each line, or each file if ``whole``, as ``line_text``, replacing invalid UTF-8."""
    valid_text = F.make_valid_utf8("value")
    line_text = valid_text if whole else F.rtrim(valid_text, F.lit("\r"))
    reader = spark.read.format("text").options(wholetext=whole, lineSep="\n")
    return read_files(reader, files, line_text.alias("line_text"))


def with_source_positions(rows: DataFrame, files: Sequence[LandedFile]) -> DataFrame:
    """Add ``file_name``, ``landed_at`` and, if absent, ``line_no`` to cached ``read_files`` rows.

    Large files are read in splits, and each task numbers its rows independently. Counting rows per
    split gives the line offsets. This eagerly reads all files but never sorts or shuffles the rows.
    """
    files_by_path = {file.path: file for file in files}
    splits = rows.groupBy(*_SPLIT_KEY).agg(F.min("position"), F.count("*")).collect()
    rows_before, offsets = Counter(), []
    for uri, block_start, first_position, count in sorted(splits):
        landing = files_by_path[uri_to_path(uri)].landing
        offsets.append(
            (uri, block_start, *landing, rows_before[landing] + 1 - first_position)
        )
        rows_before[landing] += count
    joined_df = rows.join(
        F.broadcast(create_local_df(rows.sparkSession, _SPLIT_SCHEMA, offsets)),
        _SPLIT_KEY,
    )
    if "line_no" not in rows.columns:
        joined_df = joined_df.withColumn("line_no", F.col("position") + F.col("shift"))
    return joined_df.drop(*_SPLIT_KEY, "position", "shift")


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return ``file_name``, ``landed_at`` and ``is_hidden`` for files that Spark skips, or None.

    Spark skips empty files and hidden ones (prefixed ``_`` or ``.``), such as in-progress uploads.
    """
    skipped_files = list(FileSystem(spark, folder).unlisted_files(folder))
    if not skipped_files:
        return None
    return create_local_df(
        spark, "uri string, modified bigint, is_hidden boolean", skipped_files
    ).select(
        _relative_path(spark, folder, F.col("uri")).alias("file_name"),
        _millis_to_timestamp(F.col("modified")).alias("landed_at"),
        "is_hidden",
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``LandedFile`` metadata for each file currently in ``folder``."""
    return _select_file_metadata(
        spark.read.load(folder, "binaryFile", recursiveFileLookup=True), folder
    )


def list_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``landed_at`` and on-disk ``size_bytes`` per landing in ``folder``."""
    files = list_files(spark, folder)
    return files.groupBy("file_name", "landed_at").agg(
        F.sum("size").alias("size_bytes")
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each file name's landing count and its latest landing's time, line count and size."""
    landings_df = lines_df.groupBy(
        "file_name", F.col("landed_at").alias("last_landed_at")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
    )
    latest_landing = F.max(F.struct("last_landed_at", "line_count", "size_bytes"))
    return (
        landings_df.groupBy("file_name")
        .agg(F.count("*").alias("landings"), latest_landing.alias("last"))
        .select("file_name", "landings", "last.*")
    )


def filter_first_landings(rows: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the earliest landing of each file name in ``lines_df``."""
    first_landings_df = lines_df.groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed_at")
    )
    joined_df = lookup_join(rows, first_landings_df, "file_name", "inner")
    return joined_df.filter(F.col("landed_at") == F.col("first_landed_at")).select(
        rows.columns
    )


def _select_file_metadata(files: DataFrame, folder: str) -> DataFrame:
    """Select the ``LandedFile`` fields from a file source with one row per file."""
    uri = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    relative_path = _relative_path(files.sparkSession, folder, uri)

    def extract_partition_value(name: str) -> Column:
        pattern = f"(?<![^/]){name}[0-9]*=(?:{_HIVE_DEFAULT_PARTITION})?([^/]*)/"
        segments = F.regexp_extract_all(relative_path, F.lit(pattern))
        return F.when(F.size(segments) > 0, _percent_decode(F.array_join(segments, "")))

    partition_time = extract_partition_value("landed_at").try_cast("timestamp_ntz")
    return files.select(
        F.coalesce(
            partition_time, _millis_to_timestamp(F.unix_millis(modified_at))
        ).alias("landed_at"),
        F.coalesce(extract_partition_value("file_name"), relative_path).alias(
            "file_name"
        ),
        uri.alias("uri"),
        F.col("length").alias("size"),
    )


def _relative_path(spark: SparkSession, folder: str, uri: Column) -> Column:
    root = FileSystem(spark, folder).absolute(folder).rstrip("/")
    path = _percent_decode(F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", ""))
    return F.substr(path, F.lit(len(root) + 2))


def _millis_to_timestamp(milliseconds: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", milliseconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes. Unlike form decoding, this preserves plus signs."""
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
