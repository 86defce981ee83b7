"""The strict pipeline as a single batch job: load, validate, curate, verify and publish."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlake.analytics.live import Portfolio
from coverlake.governance import audit
from coverlake.layers import curated, validated, views
from coverlake.quality import integrity
from coverlake.runtime import Run, run_concurrently
from coverlake.sources.formats import (
    CLAIM_JSON_DOCUMENTS,
    POLICY_CSV_STRICT,
    STRICT_FORMATS,
)
from coverlake.sources.intake import load_waiting_files
from coverlake.storage import Warehouse
from coverlake.streaming.batches import BatchHandler, for_each_batch


def curate_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    existing_dir: str | None = None,
    caller: audit.Caller = audit.NIGHT_LOADER,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest pending files, validate and curate the new rows, and publish the views and KPIs.

    ``existing_dir`` may contain raw tables to start from. ``as_of`` is the KPI reporting date and
    defaults to today. Every step tracks its progress, so the job is safe to rerun or resume.
    Returns the published claims view.
    """
    warehouse = audit.AuditedWarehouse(spark, output_dir, caller)
    run = Run.now()
    load_waiting_files(warehouse, landing_dir, existing_dir, *STRICT_FORMATS)
    _validate(warehouse)
    policies = warehouse.read(validated.POLICIES)
    claims = warehouse.read(validated.CLAIMS)
    curated.upsert_all(warehouse, policies, claims, run, hashed=True)
    run_concurrently(
        spark,
        partial(integrity.verify_curated, warehouse),
        partial(publish, warehouse, as_of or run.time.date()),
    )
    return warehouse.read(views.CLAIMS_FULL)


def publish(warehouse: Warehouse, as_of: date) -> None:
    """Materialise both denormalised views and the eight KPIs for tools that only read files."""
    portfolio = Portfolio.stored_in(warehouse)
    definitions = portfolio.views() | portfolio.kpis(as_of)

    def write_table(name: str) -> None:
        warehouse.table(name).replace(definitions[name]())

    run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in definitions)
    )


def _validate(warehouse: Warehouse) -> None:
    """Validate new policies, then new claims, matching them against all policies loaded so far."""

    def process_claim_batch(documents: DataFrame, run: Run) -> None:
        validated.take_claims(
            warehouse, documents, warehouse.read(validated.POLICIES), run
        )

    _process_new_rows(
        warehouse, POLICY_CSV_STRICT.table, partial(validated.take_policies, warehouse)
    )
    _process_new_rows(warehouse, CLAIM_JSON_DOCUMENTS.table, process_claim_batch)


def _process_new_rows(
    warehouse: Warehouse, raw_table: str, handler: BatchHandler
) -> None:
    stream_df = warehouse.table(raw_table).read_stream()
    checkpoint = warehouse.checkpoint(f"{raw_table}_to_validated")
    for_each_batch(stream_df, checkpoint, handler, interval=None).awaitTermination()
