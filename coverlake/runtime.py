"""Runtime utilities shared by all jobs: scratch storage, run metadata and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path below ``spark.checkpoint.dir``, the folder that all executors share.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="coverlake-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared scratch directory and read them back.

    This truncates the lineage. The result survives executor loss and has a known size, so Spark
    broadcasts it only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local ``rows``, such as file names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Run:
    """A job execution, with a timestamp for audit columns and an ID for idempotent retries."""

    time: datetime
    id: str

    @classmethod
    def at(cls, time: datetime) -> Run:
        """Create the run scheduled for ``time``, with a deterministic ID."""
        return cls(time, f"run-{time:%Y%m%dT%H%M%S%f}")

    @classmethod
    def now(cls, run_id: str | None = None) -> Run:
        """Create a run that starts at the current UTC time."""
        time = datetime.now(UTC).replace(tzinfo=None)
        return cls(time, run_id) if run_id else cls.at(time)

    @property
    def stamp(self) -> Column:
        """The run timestamp as a literal column."""
        return timestamp(self.time)
