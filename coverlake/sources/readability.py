"""Detect truncated or corrupt files by inspecting their content before any rows are loaded.

Files are validated on the executors in a single job. A validator raises if the file is unreadable,
and otherwise returns a schema string that is identical for files with the same columns.
"""

import bz2
import gzip
import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from coverlake.sources import landing
from coverlake.sources.landing import LandedFile

# Spark can't pass a larger file to a task as a single binary value.
MAX_TESTED_BYTES = 2_000_000_000

DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}
_AVRO_MAGIC, _AVRO_SYNC_BYTES = b"Obj\x01", 16

Test = Callable[[str, pa.BufferReader], str]


class ReadabilityResult(NamedTuple):
    """Errors for unreadable files and schema fingerprints for the rest, both keyed by path."""

    errors: dict[str, str]
    layouts: dict[str, str]


def examine(
    spark: SparkSession, files: Sequence[LandedFile], validator: Test
) -> ReadabilityResult:
    """Run ``validator`` on ``files``. Oversized files skip it and each get a unique fingerprint."""

    def validate_file(uri: str, content: pa.Buffer) -> dict:
        try:
            fingerprint = hashlib.sha256(
                validator(uri, pa.BufferReader(content)).encode()
            ).hexdigest()
        except Exception as error:
            return {
                "uri": uri,
                "is_readable": False,
                "text": f"{type(error).__name__}: {error}",
            }
        return {"uri": uri, "is_readable": True, "text": fingerprint}

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = (content.as_buffer() for content in batch["content"])
            uris = batch["file_path"].to_pylist()
            yield pa.RecordBatch.from_pylist(list(map(validate_file, uris, buffers)))

    result = ReadabilityResult(
        {}, {file.path: file.path for file in files if file.size > MAX_TESTED_BYTES}
    )
    if files_to_validate := [file for file in files if file.path not in result.layouts]:
        contents_df = landing.read_files(
            spark.read.format("binaryFile"), files_to_validate, F.col("content")
        )
        validation_df = contents_df.mapInArrow(
            validate_batches, "uri string, is_readable boolean, text string"
        )
        for uri, is_readable, text in validation_df.collect():
            (result.layouts if is_readable else result.errors)[
                landing.uri_to_path(uri)
            ] = text
    return result


def is_compressed(file: LandedFile) -> bool:
    """Return whether ``compressed_text`` applies. Uncompressed text is always readable."""
    return file.uri.lower().endswith(tuple(DECOMPRESSORS))


def compressed_text(uri: str, content: pa.BufferReader) -> str:
    """Validate that the stream decompresses completely and its checksum matches."""
    with DECOMPRESSORS[uri[uri.rindex(".") :].lower()](content) as stream:
        while stream.read(1 << 20):
            pass
    return ""


def parquet_file(_uri: str, content: pa.BufferReader) -> str:
    """Validate that the Parquet footer is readable and return the schema."""
    return str(parquet.read_schema(content).remove_metadata())


def orc_file(_uri: str, content: pa.BufferReader) -> str:
    """Validate that the ORC footer is readable and return the schema."""
    return orc.ORCFile(content).schema.to_string(truncate_metadata=False)


def avro_file(_uri: str, content: pa.BufferReader) -> str:
    """Validate that the Avro file ends with its header's sync marker and return the schema.

    Spark reads truncated Avro files without raising an error.
    """

    def read_long() -> int:
        zigzag, shift = 0, 0
        while (byte := content.read(1)[0]) > 127:
            zigzag = zigzag | (byte & 127) << shift
            shift = shift + 7
        zigzag |= byte << shift
        return (zigzag >> 1) ^ -(zigzag & 1)

    if content.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("This is no Avro container.")
    header = {}
    while entry_count := read_long():
        if entry_count < 0:
            read_long()
        header |= {
            content.read(read_long()): content.read(read_long())
            for _ in range(abs(entry_count))
        }
    sync_marker = content.read(_AVRO_SYNC_BYTES)
    if (
        content.read_at(_AVRO_SYNC_BYTES, content.size() - _AVRO_SYNC_BYTES)
        != sync_marker
    ):
        raise EOFError("The file ends inside a block.")
    return header[b"avro.schema"].decode()
