"""Append-only audit log recording each operation with its caller, timestamp and status."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.layers import curated, gold, silver, validated
from coverlake.operators.counting import union_by_name
from coverlake.operators.merge import MergeRule
from coverlake.runtime import Run, timestamp
from coverlake.storage import Table, Warehouse

AUDIT_LOG = "audit_log"
RAW_TABLES = ("raw_policies", "raw_claims", "raw_claim_documents")

# Maps each table in both pipelines to the operation type logged for its writes.
OPERATIONS = {
    **dict.fromkeys(RAW_TABLES, "LOAD"),
    **dict.fromkeys((silver.POLICIES, silver.CLAIMS), "INSERT"),
    **dict.fromkeys((validated.POLICIES, validated.CLAIMS), "MERGE"),
    **dict.fromkeys(
        (entity.table for entity in (*gold.ENTITIES, *curated.ENTITIES)), "MERGE"
    ),
}


@dataclass(frozen=True)
class Caller:
    """The login and role that a job runs as."""

    user_name: str
    role_name: str


NIGHT_LOADER = Caller("NIGHT_LOADER", "LOADER_ROLE")


class AuditedWarehouse(Warehouse):
    """A warehouse that logs each write to a table in ``OPERATIONS`` once, plus every failure.

    Entries are timestamped with ``executed_at``, defaulting to the write time. A load logs the
    table's total row count after the write; other operations log their input row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        caller: Caller = NIGHT_LOADER,
        executed_at: datetime | None = None,
    ):
        super().__init__(spark, root)
        self._caller = caller
        self._executed_at = executed_at
        self._last_id: int | None = None
        self._numbering = Lock()

    def record_loads(self, tables: Mapping[str, DataFrame], batch_id: str) -> None:
        """Append one entry per externally loaded table, with its row count."""
        entries = (
            df.agg(*self._entry("LOAD", name, F.count("*")))
            for name, df in tables.items()
        )
        self.table(AUDIT_LOG).append(union_by_name(*entries), batch_id)

    def _open(self, name: str, path: str) -> Table:
        def record(
            batch_id: str,
            count_rows: Callable[[], int] | None,
            error: str | None = None,
        ) -> None:
            log_table = self.table(AUDIT_LOG)
            entry_id = f"{name}-{batch_id}"
            if not log_table.has_applied(entry_id):
                entry = self._entry(
                    OPERATIONS[name], name, F.lit(count_rows and count_rows()), error
                )
                log_table.append(
                    self.spark.range(1, numPartitions=1).select(entry), entry_id
                )

        if name not in OPERATIONS:
            return super()._open(name, path)
        return _AuditedTable(
            self.spark, path, record, counts_all=OPERATIONS[name] == "LOAD"
        )

    def _entry(
        self,
        operation: str,
        target_table: str,
        row_count: Column,
        error: str | None = None,
    ) -> list[Column]:
        return [
            F.lit(self._next_id()).cast("bigint").alias("log_id"),
            F.lit(operation).alias("operation"),
            F.lit(target_table).alias("target_table"),
            row_count.cast("bigint").alias("rows_affected"),
            F.lit("FAILED" if error else "SUCCESS").alias("status"),
            F.lit(error).cast("string").alias("error_message"),
            F.lit(self._caller.user_name).alias("executed_by"),
            F.lit(self._caller.role_name).alias("executed_role"),
            timestamp(self._executed_at or Run.now().time).alias("executed_at"),
        ]

    def _next_id(self) -> int:
        with self._numbering:
            if self._last_id is None:
                log_table = self.table(AUDIT_LOG)
                max_id = F.zeroifnull(F.max("log_id"))
                self._last_id = (
                    log_table.read().agg(max_id).first()[0] if log_table.exists() else 0
                )
            self._last_id += 1
            return self._last_id


class _AuditedTable(Table):
    """A replayed write is skipped but still audited, so a crash before logging loses no entry."""

    def __init__(
        self, spark: SparkSession, path: str, record: Callable, counts_all: bool
    ):
        super().__init__(spark, path)
        self._record = record
        self._counts_all = counts_all

    def replace(
        self, df: DataFrame, batch_id: str | None = None, key: str | None = None
    ) -> None:
        batch_id = batch_id or uuid.uuid4().hex
        with self._recording(batch_id):
            super().replace(df, batch_id, key)

    def append(self, df: DataFrame, batch_id: str) -> None:
        with self._recording(batch_id):
            super().append(df, batch_id)

    def upsert(
        self,
        df: DataFrame,
        rule: MergeRule,
        batch_id: str,
        withdrawn: DataFrame | None = None,
        *,
        hashed: bool = False,
    ) -> None:
        with self._recording(batch_id):
            super().upsert(df, rule, batch_id, withdrawn, hashed=hashed)

    @contextmanager
    def _recording(self, batch_id: str) -> Iterator[None]:
        def count_rows() -> int:
            return (
                self.read().count()
                if self._counts_all
                else self.rows_affected(batch_id)
            )

        try:
            yield
        except Exception as error:
            self._record(uuid.uuid4().hex, None, f"{type(error).__name__}: {error}")
            raise
        self._record(batch_id, count_rows)


def summarize_log(log_df: DataFrame) -> DataFrame:
    """Summarise run and failure counts, latest status and latest error by operation and table.

    Entries are ordered by ``executed_at`` (nulls first), then by ``log_id``.
    """
    is_failed = F.col("status") == "FAILED"
    entry = F.struct("executed_at", "log_id", "status", "error_message")
    last_entry = F.max(entry)
    last_failure = F.max(F.when(is_failed, entry))
    return log_df.groupBy("operation", "target_table").agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failures"),
        F.zeroifnull(F.sum("rows_affected")).alias("rows_affected"),
        last_entry["executed_at"].alias("last_executed_at"),
        last_entry["status"].alias("last_status"),
        last_failure["executed_at"].alias("last_failed_at"),
        last_failure["error_message"].alias("last_error"),
    )
