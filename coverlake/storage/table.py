"""A versioned Parquet table with atomic, idempotent writes.

::

    <table>/v000001/batch-<id>/             rows written by a replace or a subsequent append
    <table>/v000002/batch-<id>/_bucket=7/   rows in hash bucket 7 after an upsert
    <table>/v000002/_layout.json            manifest of bucket folders in this or older versions
    <table>/_applied/batch-<id>             marker holding the older version a batch was written to
    <table>/_staging/                       writes in progress

Every write goes to ``_staging`` and is then renamed into place, so the file system must support
atomic directory renames, as it must for streaming checkpoints. Every write has a batch ID and is
skipped if that ID is already committed, which makes jobs safe to retry after a failure.
Data files are immutable and never deleted, so earlier versions remain readable. Appends may run
concurrently; all other operations require a single writer per table.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlake.operators.merge import MergeRule, merge
from coverlake.runtime import cached, create_empty_df
from coverlake.session import bucket_count
from coverlake.storage.files import FileSystem, file_stream

_BUCKET_COLUMN = "_bucket"
_LAYOUT_FILE = "_layout.json"
_ZSTD_LEVEL_OPTION = "parquet.compression.codec.zstd.level"


class BucketLayout(NamedTuple):
    """Manifest of a table version that is hash-bucketed by ``key``.

    ``folders`` maps each non-empty bucket to its path. For a version created by an upsert,
    ``merged`` maps the batch ID to its input row count.
    """

    key: str
    buckets: int
    schema: dict
    folders: dict[str, str]
    merged: dict[str, int]

    def bucket(self) -> Column:
        """Return each row's bucket ID, which equals its partition ID after ``spread``."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets)).alias(_BUCKET_COLUMN)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket. Joins on the key preserve this."""
        return rows.repartition(self.buckets, self.key)

    def count_by_bucket(self, rows: DataFrame) -> dict[str, int]:
        """Return the row count of each non-empty bucket, keyed by bucket folder name."""
        counts = rows.groupBy(self.bucket()).count().collect()
        return {f"{_BUCKET_COLUMN}={bucket}": count for bucket, count in counts}


class Table:
    """A versioned Parquet table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)
        self._schemas: dict[int, StructType] = {}
        self._last_seen_version = 0

    def version(self) -> int:
        """Return the current version number, which increases with each replace or upsert."""
        version = self._last_seen_version
        if not version:
            version = int(
                (self._files.last_name(f"{self.path}/v*") or "v0").removeprefix("v")
            )
        while self._files.exists(self._folder(version + 1)):
            version += 1
        self._last_seen_version = version
        return version

    def batch_ids(self) -> list[str]:
        """Return the batch IDs of the current version's initial write and subsequent appends."""
        names = self._files.names(f"{self._folder(self.version())}/batch-*")
        return [name.removeprefix("batch-") for name in names]

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        initial_batch_glob = f"{self._folder(0)}/batch-*"
        return bool(
            self._schemas or self.version() or self._files.last_name(initial_batch_glob)
        )

    def has_applied(self, batch_id: str) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return self._version_of(batch_id) is not None

    def folders(self, version: int | None = None) -> list[str]:
        """Return the folders a version references, relative to ``path``. Others may be expired."""
        version = self.version() if version is None else version
        version_folder = _version_name(version)
        layout = self._layout(version)
        bucket_paths = layout.folders.values() if layout else ()
        return [
            version_folder,
            *(
                path
                for path in bucket_paths
                if not path.startswith(f"{version_folder}/")
            ),
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or the final state of an earlier ``version``."""
        version = self.version() if version is None else version
        return self._scan(version, self.folders(version))

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it doesn't exist."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by a committed append or replace."""
        version = self._version_of(batch_id)
        return self._scan(version, [f"{_version_name(version)}/batch-{batch_id}"])

    def rows_affected(self, batch_id: str) -> int:
        """Return the input row count of a committed write."""
        layout = self._layout(self._version_of(batch_id))
        if layout and batch_id in layout.merged:
            return layout.merged[batch_id]
        return self.read_batch(batch_id).count()

    def read_stream(
        self, schema: StructType | str | None = None, *, whole_writes: bool = False
    ) -> DataFrame:
        """Stream the current version's rows, followed by each append as it is committed.

        With a ``schema``, the stream can start before the table's first write. Micro-batches are
        size-limited unless ``whole_writes`` is set, which keeps each write in a single batch.
        """
        version = self.version()
        self._files.make_folder(self._folder(version))
        reader = file_stream(self.spark, bounded=not whole_writes)
        pattern = f"{self.path}/{{{','.join(self.folders(version))}}}"
        typed_reader = reader.schema(schema or self._schema(version))
        return typed_reader.parquet(pattern, recursiveFileLookup=True)

    @staticmethod
    def written_by(batch_ids: list[str]) -> Column:
        """Return a predicate for rows written by ``batch_ids``. Filtering on it prunes files."""
        return F.col("_metadata.file_path").rlike(f"/batch-({'|'.join(batch_ids)})/")

    def replace(
        self, rows: DataFrame, batch_id: str | None = None, key: str | None = None
    ) -> None:
        """Overwrite the table as a new version. Pass ``key`` to bucket it for later upserts."""
        if not (batch_id and self.has_applied(batch_id)):
            self._replace(rows, batch_id or uuid.uuid4().hex, key)

    def append(self, rows: DataFrame, batch_id: str) -> None:
        """Append ``rows``, which must match the table's column names and types."""
        if self.has_applied(batch_id):
            return
        version = self.version()
        staging_path = self._staging_folder()
        if self.exists():
            self._require_same_columns(rows, version)
        _compressed_writer(rows).parquet(staging_path)
        self._files.publish(staging_path, f"{self._folder(version)}/batch-{batch_id}")
        self._schemas.setdefault(version, rows.schema)

    def upsert(
        self,
        rows: DataFrame,
        rule: MergeRule,
        batch_id: str,
        deletes_df: DataFrame | None = None,
        *,
        hashed: bool = False,
    ) -> None:
        """Merge ``rows``, which must be unique by key, into the table.

        Only affected buckets are read and rewritten. Keys in ``deletes_df`` are deleted unless they
        also appear in ``rows``. Set ``hashed`` if ``rows`` is read directly from files that each
        hold one bucket, so that a new table can be populated without a shuffle.
        """
        if self.has_applied(batch_id):
            return
        if not self.exists():
            self._replace(rows, batch_id, rule.key, hashed)
            return
        self._require_same_columns(rows, self.version())
        layout = self._hashed_by(rule.key)
        version = self.version()
        with cached(rows):
            affected_buckets, retained_paths = layout.count_by_bucket(rows), dict(
                layout.folders
            )
            input_counts = {batch_id: sum(affected_buckets.values())}
            if deletes_df is not None:
                deletes_df = deletes_df.select(rule.key).join(
                    rows, rule.key, "left_anti"
                )
                affected_buckets |= layout.count_by_bucket(deletes_df)
            target_df = self._scan(
                version,
                [
                    retained_paths.pop(name)
                    for name in affected_buckets
                    if name in retained_paths
                ],
            )
            if deletes_df is not None:
                target_df = target_df.join(deletes_df, rule.key, "left_anti").select(
                    target_df.columns
                )
            merged_df = merge(layout.spread(target_df), layout.spread(rows), rule)
            base_layout = layout._replace(folders=retained_paths, merged=input_counts)
            self._write_version(merged_df, batch_id, version, base_layout)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_version_name(version)}"

    def _staging_folder(self) -> str:
        return f"{self.path}/_staging/_{uuid.uuid4().hex}"

    def _version_of(self, batch_id: str) -> int | None:
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(
                f"A batch id holds only letters, digits, _ and -, not {batch_id!r}."
            )
        version = self.version()
        marker_path = f"{self.path}/_applied/batch-{batch_id}"
        if self._files.exists(f"{self._folder(version)}/batch-{batch_id}"):
            return version
        return (
            int(self._files.read_text(marker_path))
            if self._files.exists(marker_path)
            else None
        )

    def _layout(self, version: int) -> BucketLayout | None:
        path = f"{self._folder(version)}/{_LAYOUT_FILE}"
        if not self._files.exists(path):
            return None
        return BucketLayout(**json.loads(self._files.read_text(path)))

    def _schema(self, version: int) -> StructType:
        if version not in self._schemas:
            if layout := self._layout(version):
                self._schemas[version] = StructType.fromJson(layout.schema)
            else:
                rows = self.spark.read.parquet(
                    self._folder(version), recursiveFileLookup=True
                )
                self._schemas[version] = rows.schema
        return self._schemas[version]

    def _scan(self, version: int, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema(version)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _require_same_columns(self, rows: DataFrame, version: int) -> None:
        table_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in self._schema(version)
        }
        if mismatches := table_dtypes.symmetric_difference(rows.dtypes):
            raise ValueError(
                f"Rows differ from {self.path} in the columns {sorted(mismatches)}."
            )

    def _hashed_by(self, key: str) -> BucketLayout:
        """Return the current layout, rebucketing first if any rows aren't bucketed by ``key``."""
        layout = self._layout(self.version())
        if layout is None or layout.key != key or len(self.batch_ids()) > 1:
            self._replace(self.read(), uuid.uuid4().hex, key)
            return self._layout(self.version())
        return layout

    def _replace(
        self, rows: DataFrame, batch_id: str, key: str | None, hashed: bool = False
    ) -> None:
        layout = key and BucketLayout(
            key, bucket_count(self.spark), rows.schema.jsonValue(), {}, {}
        )
        output_df = layout.spread(rows) if key and not hashed else rows
        self._write_version(output_df, batch_id, self.version(), layout)

    def _write_version(
        self,
        rows: DataFrame,
        batch_id: str,
        base_version: int,
        base_layout: BucketLayout | None,
    ) -> None:
        """Commit version ``base_version + 1``, failing rather than overwriting a concurrent one."""
        staging_path = self._staging_folder()
        batch_folder = f"batch-{batch_id}"
        if base_layout:
            writer = _compressed_writer(
                rows.select("*", base_layout.bucket())
            ).partitionBy(_BUCKET_COLUMN)
            writer.parquet(f"{staging_path}/{batch_folder}")
            written_buckets = self._files.names(
                f"{staging_path}/{batch_folder}/{_BUCKET_COLUMN}=*"
            )
            bucket_paths = {
                name: f"{_version_name(base_version + 1)}/{batch_folder}/{name}"
                for name in written_buckets
            }
            layout = base_layout._replace(folders=base_layout.folders | bucket_paths)
            self._files.write_text(
                f"{staging_path}/{_LAYOUT_FILE}", json.dumps(layout._asdict())
            )
        else:
            _compressed_writer(rows).parquet(f"{staging_path}/{batch_folder}")
        for applied_batch in self._files.names(f"{self._folder(base_version)}/batch-*"):
            self._files.write_text(
                f"{self.path}/_applied/{applied_batch}", str(base_version)
            )
        self._files.publish(staging_path, self._folder(base_version + 1))
        self._schemas[base_version + 1] = rows.schema


def _compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using fast zstd compression to limit storage, as all versions are kept."""
    return rows.write.option("compression", "zstd").option(_ZSTD_LEVEL_OPTION, 1)


def _version_name(version: int) -> str:
    return f"v{version:06d}"
