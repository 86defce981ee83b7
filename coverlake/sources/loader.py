"""Load files into raw tables once per name, quarantine rejected lines and record load history.

``load_history`` has one row for every landing submitted to a raw table. Its ``outcome`` is

* ``LOADED`` for the first readable landing of a file name,
* ``SENT_AGAIN`` for any later landing, which isn't opened even if its content has changed,
* ``UNREADABLE`` for a truncated, corrupt or schema-incompatible landing; no rows are loaded,
* ``EMPTY`` for a zero-byte file, and ``HIDDEN`` for one whose name starts with ``_`` or ``.``,
* ``ADOPTED`` for a file whose rows were imported from an existing raw table,
* ``ALREADY_LOADED`` for a landing of such an imported file.

An unreadable or empty file is retried when it is redelivered, even to the same path.
Only file metadata is collected to the driver. Lines are read and parsed once, and never shuffled.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.runtime import (
    Run,
    cached,
    run_concurrently,
    create_empty_df,
    create_local_df,
    timestamp,
)
from coverlake.schemas import LINEAGE, LINEAGE_SCHEMA
from coverlake.sources import landing
from coverlake.sources.binary_formats import BinaryFormat
from coverlake.sources.formats import FileFormat, ReadPlan
from coverlake.sources.landing import LandedFile
from coverlake.storage import Table, Warehouse
from coverlake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    batch_counts,
    for_each_batch,
)

HISTORY_TABLE = "load_history"
REJECTED_LINES_TABLE = "load_rejected_lines"

HISTORY_COLUMNS = {
    "target_table": "string",
    "stage": "string",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "outcome": "string",
    "rows_loaded": "bigint",
    "errors_seen": "bigint",
    "first_error_line": "bigint",
    "error_message": "string",
}
HISTORY_SCHEMA = ", ".join(map(" ".join, HISTORY_COLUMNS.items()))
RECENT_ERROR_WINDOW = timedelta(hours=24)

_LANDING_KEY = ["file_name", "landed_at"]
_OUTCOMES_SCHEMA = (
    "file_name string, landed_at timestamp_ntz, outcome string, refusal string"
)
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[^\n]*? reading file (\S+)\.\s[^\n]*"
)

Format = FileFormat | BinaryFormat


def watch_files(
    warehouse: Warehouse,
    folder: str,
    file_format: Format,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that loads new files from ``folder``, skipping those already seen.

    Hidden files and files corrected in place don't trigger a micro-batch. The folder is checked
    for them at startup and with each subsequent load.
    """
    checkpoint = warehouse.checkpoint(f"{file_format.stage}_to_{file_format.table}")
    started_batches, committed_batches = batch_counts(warehouse.spark, checkpoint)
    # Replay an uncommitted batch first: it may have written rows that aren't in the history yet.
    was_interrupted = started_batches > committed_batches

    def load_batch(listing_df: DataFrame, run: Run) -> None:
        for index, files in enumerate(landing.iter_deliveries(listing_df)):
            load_delivery(warehouse, files, file_format, f"{run.id}-{index}")
        if interval or was_interrupted:
            _reload_failed_files(warehouse, folder, file_format)
            _record_skipped_files(warehouse, folder, file_format)

    listing_stream = landing.watch_folder(warehouse.spark, folder)
    if committed_batches and not was_interrupted:
        _reload_failed_files(warehouse, folder, file_format)
    _record_skipped_files(warehouse, folder, file_format)
    return for_each_batch(listing_stream, checkpoint, load_batch, interval)


def load_files(warehouse: Warehouse, folder: str, file_format: Format) -> DataFrame:
    """Load the files currently pending in ``folder`` and return the raw table.

    Until a file has established the table's schema, the result has only the lineage columns.
    """
    raw_table = warehouse.table(file_format.table)
    watch_files(warehouse, folder, file_format, interval=None).awaitTermination()
    if not raw_table.exists():
        load_delivery(warehouse, [], file_format, f"{Run.now().id}-{file_format.stage}")
    return raw_table.read_or_empty(LINEAGE_SCHEMA)


def load_delivery(
    warehouse: Warehouse,
    files: Sequence[LandedFile],
    file_format: Format,
    batch_id: str,
) -> None:
    """Load sorted ``files`` of complete landings. Retries must pass the same files and batch ID.

    The history is written last. If the load fails before then, a retry computes the same outcome
    for each file and skips writes already committed under the batch ID.
    """
    spark = warehouse.spark
    history_table = warehouse.table(HISTORY_TABLE)
    if history_table.has_applied(batch_id):
        return
    raw_table = warehouse.table(file_format.table)
    quarantine_table = warehouse.table(REJECTED_LINES_TABLE)
    delivery = _Delivery(files, _get_prior_history(history_table, files, file_format))
    read_plan = file_format.examine(delivery.of_new_names(), raw_table)

    with delivery.read(read_plan) as source_df:
        if source_df is None:
            counts_df = create_empty_df(spark, HISTORY_SCHEMA).drop("outcome")
        else:
            parsed_df = file_format.finish(source_df)
            counts_df = line_counts(parsed_df)
            run_concurrently(
                spark,
                partial(raw_table.append, raw_rows(parsed_df), batch_id),
                partial(
                    quarantine_table.append,
                    rejected_lines(parsed_df, file_format),
                    batch_id,
                ),
            )
        outcomes_df = create_local_df(
            spark, _OUTCOMES_SCHEMA, delivery.outcomes(read_plan.errors)
        )
        entries_df = outcomes_df.join(counts_df, _LANDING_KEY, "left").withColumns(
            {
                "errors_seen": F.when(
                    F.col("outcome") == "LOADED", F.zeroifnull("errors_seen")
                ),
                "error_message": F.coalesce("refusal", "error_message"),
            }
        )
        history_table.append(to_history_entries(entries_df, file_format), batch_id)


class _Delivery:
    """The landings in ``files`` that are not yet recorded in ``prior_history``."""

    def __init__(self, files: Sequence[LandedFile], prior_history: Sequence[Row]):
        recorded_keys = {
            tuple(entry[:2]) for entry in prior_history if entry.outcome != "ADOPTED"
        }
        duplicate_outcomes = {"LOADED": "SENT_AGAIN", "ADOPTED": "ALREADY_LOADED"}
        self._files = [file for file in files if file.landing not in recorded_keys]
        self._taken = {
            e.file_name: duplicate_outcomes[e.outcome]
            for e in prior_history
            if e.outcome in duplicate_outcomes
        }

    def of_new_names(self) -> list[LandedFile]:
        """Return the load candidates: files whose names have not been loaded or imported yet."""
        return [file for file in self._files if file.file_name not in self._taken]

    def outcomes(self, errors: Mapping[str, str]) -> list[tuple]:
        """Return each landing's name, time, outcome and error, given ``errors`` keyed by path."""
        landing_errors = {
            file.landing: errors[file.path]
            for file in self._files
            if file.path in errors
        }
        duplicate_outcomes = dict(self._taken)
        results = []
        for name, landed_at in dict.fromkeys(file.landing for file in self._files):
            if name in duplicate_outcomes:
                results.append((name, landed_at, duplicate_outcomes[name], None))
            elif (name, landed_at) in landing_errors:
                results.append(
                    (name, landed_at, "UNREADABLE", landing_errors[name, landed_at])
                )
            else:
                results.append((name, landed_at, "LOADED", None))
                duplicate_outcomes[name] = "SENT_AGAIN"
        return results

    @contextmanager
    def read(self, read_plan: ReadPlan) -> Iterator[DataFrame | None]:
        """Yield the parsed rows to load with source positions, or None if the plan has no reader.

        If Spark can't read a file that passed validation, the failure is added to
        ``read_plan.errors`` and the read is retried with the remaining landings.
        """
        while read_plan.read:
            keys_to_load = {
                row[:2] for row in self.outcomes(read_plan.errors) if row[2] == "LOADED"
            }
            files = [file for file in self._files if file.landing in keys_to_load]
            rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
            with cached(
                read_plan.read(files).withColumn("line_text", rejected_text)
            ) as parsed_df:
                try:
                    source_df = landing.with_source_positions(parsed_df, files)
                except (PySparkException, Py4JJavaError) as error:
                    error_match = _FAILED_READ_PATTERN.search(str(error))
                    if (
                        not error_match
                        or landing.uri_to_path(error_match[1]) in read_plan.errors
                    ):
                        raise
                    read_plan.errors[landing.uri_to_path(error_match[1])] = error_match[
                        0
                    ]
                    continue
                yield source_df
                return
        yield None


def import_existing_rows(
    warehouse: Warehouse, df: DataFrame, file_format: Format
) -> None:
    """Idempotently import raw rows loaded elsewhere, so their source files are never reloaded."""
    batch_id = f"adopt-{file_format.table}"
    raw_table = warehouse.table(file_format.table)
    history_table = warehouse.table(HISTORY_TABLE)
    raw_table.append(df, batch_id)
    # Count the written batch, because counting ``df`` would parse every document again.
    by_landing = raw_table.read_batch(batch_id).groupBy(
        F.col("_source_file").alias("file_name"), F.col("_loaded_at").alias("landed_at")
    )
    landings_df = by_landing.agg(
        F.lit("ADOPTED").alias("outcome"), F.count("*").alias("rows_loaded")
    )
    history_table.append(to_history_entries(landings_df, file_format), batch_id)


def raw_rows(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed records and add lineage columns, preferring a record's own lineage values."""
    record = F.col("record")
    fields = parsed_df.schema["record"].dataType.names
    lineage_cols = (
        (
            F.coalesce(record[name], source_col)
            if name in fields
            else F.col(source_col)
        ).alias(name)
        for name, source_col in zip(
            LINEAGE, ("landed_at", "file_name", "line_no"), strict=True
        )
    )
    data_cols = (record[name].alias(name) for name in fields if name not in LINEAGE)
    return parsed_df.filter(record.isNotNull()).select(*data_cols, *lineage_cols)


def rejected_lines(parsed_df: DataFrame, file_format: Format) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull()).withColumns(
        _format_labels(file_format)
    )
    return rejected_df.select(
        *_format_labels(file_format), *_LANDING_KEY, "line_no", "reason", "line_text"
    )


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Aggregate each landing's record count, error count and first error for the load history."""
    first_error = F.min(
        F.when(F.col("reason").isNotNull(), F.struct("line_no", "reason"))
    )
    message = F.concat(
        first_error["reason"], F.lit(" in line "), first_error["line_no"]
    )
    lines_df = parsed_df.select(
        *_LANDING_KEY, "line_no", "reason", F.isnotnull("record").alias("is_record")
    )
    return lines_df.groupBy(*_LANDING_KEY).agg(
        F.count_if("is_record").alias("rows_loaded"),
        F.count("reason").alias("errors_seen"),
        first_error["line_no"].alias("first_error_line"),
        message.alias("error_message"),
    )


def to_history_entries(landings_df: DataFrame, file_format: Format) -> DataFrame:
    """Conform landings to the history schema. Missing columns are null (0 for ``rows_loaded``)."""
    labeled_df = landings_df.withColumns(_format_labels(file_format))
    history_cols = (
        name if name in labeled_df.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in HISTORY_COLUMNS.items()
    )
    return labeled_df.select(*history_cols).withColumn(
        "rows_loaded", F.zeroifnull("rows_loaded")
    )


def landing_outcomes(history_df: DataFrame) -> DataFrame:
    """Return each landing's outcome and the number of rows it added to its raw table."""
    return history_df.filter(F.col("outcome") != "ADOPTED").select(
        "target_table",
        *_LANDING_KEY,
        "outcome",
        F.col("rows_loaded").alias("rows_added"),
    )


def delivery_report(history_df: DataFrame) -> DataFrame:
    """Report each landing's ``status`` and first error, excluding duplicates and imported files."""
    attempts_df = history_df.filter(
        ~F.col("outcome").isin("ADOPTED", "ALREADY_LOADED", "SENT_AGAIN")
    )
    return attempts_df.select(
        "stage", *_LANDING_KEY, "rows_loaded", _load_status(), "error_message"
    )


def load_report(history_df: DataFrame, report_time: datetime) -> DataFrame:
    """Report load results per file. ``needs_attention`` flags errors from the last 24 hours."""
    rows_loaded = F.col("rows_loaded")
    error_count = F.col("errors_seen")
    is_recent = F.col("landed_at") >= timestamp(report_time - RECENT_ERROR_WINDOW)
    return history_df.filter(F.col("outcome").isin("LOADED", "UNREADABLE")).select(
        "stage",
        "file_name",
        F.col("landed_at").alias("loaded_at"),
        (rows_loaded + error_count).alias("rows_parsed"),
        rows_loaded,
        error_count,
        "first_error_line",
        _load_status(),
        (~error_count.eqNullSafe(0) & is_recent).alias("needs_attention"),
    )


def _load_status() -> Column:
    loaded_or_failed = F.when(F.col("errors_seen") == 0, "Loaded").when(
        F.col("rows_loaded") == 0, "Load failed"
    )
    return loaded_or_failed.otherwise("Partially loaded").alias("status")


def _format_labels(file_format: Format) -> dict[str, Column]:
    return {"target_table": F.lit(file_format.table), "stage": F.lit(file_format.stage)}


def _get_prior_history(
    history_table: Table, files: Sequence[LandedFile], file_format: Format
) -> list[Row]:
    """Collect the name, time and outcome of recorded landings whose names appear in ``files``."""
    if not files or not history_table.exists():
        return []
    names_df = create_local_df(
        history_table.spark, "file_name string", [(file.file_name,) for file in files]
    )
    not_skipped = ~F.col("outcome").isin("EMPTY", "HIDDEN")
    history_df = history_table.read().filter(
        (F.col("target_table") == file_format.table) & not_skipped
    )
    matched_df = history_df.join(F.broadcast(names_df), "file_name", "left_semi")
    return matched_df.select(*_LANDING_KEY, "outcome").collect()


def _reload_failed_files(
    warehouse: Warehouse, folder: str, file_format: Format
) -> None:
    """Load newer landings of files whose previous attempts all failed.

    The file stream processes each path only once, so it misses files overwritten in place. Each
    name is loaded as a separate delivery, whose batch ID is stable until its outcome is recorded.
    """
    history_df = warehouse.table(HISTORY_TABLE).read_or_empty(HISTORY_SCHEMA)
    for name, label in _format_labels(file_format).items():
        history_df = history_df.filter(F.col(name) == label)
    all_failed = F.bool_and(F.col("outcome").isin("UNREADABLE", "EMPTY")).alias(
        "has_failed"
    )
    attempts_df = history_df.groupBy("file_name").agg(
        F.max("landed_at").alias("failed_at"), all_failed
    )
    failed_df = attempts_df.filter("has_failed")
    if failed_df.isEmpty():
        return
    candidates_df = landing.list_files(warehouse.spark, folder).join(
        failed_df, "file_name"
    )
    redeliveries = candidates_df.filter("landed_at > failed_at").groupBy(
        "file_name", "failed_at"
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct(*LandedFile._fields)))
    for name, failed_at, files in redeliveries.agg(sorted_parts).collect():
        retry_key = f"{file_format.table}/{file_format.stage}/{name}/{failed_at}"
        batch_id = f"mended-{hashlib.sha256(retry_key.encode()).hexdigest()}"
        load_delivery(
            warehouse, [LandedFile(*file) for file in files], file_format, batch_id
        )


def _record_skipped_files(
    warehouse: Warehouse, folder: str, file_format: Format
) -> None:
    skipped_df = landing.list_skipped_files(warehouse.spark, folder)
    if skipped_df is None:
        return
    history_table = warehouse.table(HISTORY_TABLE)
    is_hidden = F.col("is_hidden")
    hidden_message = F.when(
        is_hidden, "A name that begins with _ or . marks a file as unfinished."
    )
    outcomes_df = skipped_df.withColumns(
        {
            "outcome": F.when(is_hidden, "HIDDEN").otherwise("EMPTY"),
            "error_message": hidden_message.otherwise("The file is empty."),
        }
    )
    join_keys = ["target_table", "stage", *_LANDING_KEY]
    new_entries_df = to_history_entries(outcomes_df, file_format).join(
        history_table.read_or_empty(HISTORY_SCHEMA), join_keys, "left_anti"
    )
    if not new_entries_df.isEmpty():
        history_table.append(new_entries_df, f"{Run.now().id}-{file_format.stage}")
