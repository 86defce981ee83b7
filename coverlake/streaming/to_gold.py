"""The cleansing pipeline as streaming queries: files to raw, raw to silver, silver to gold.

Each stage is a query with its own checkpoint, and its output table is the next stage's source.
An ``interval`` of ``None`` processes the available data and stops. Stop the streams before a full
refresh; on restart, they resume from the refreshed tables without merging those rows again.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.governance.audit import NIGHT_LOADER, AuditedWarehouse, Caller
from coverlake.layers import gold, silver, views
from coverlake.layers.appends import append_unseen
from coverlake.runtime import Run, run_concurrently, create_empty_df
from coverlake.schemas import INPUT_SCHEMAS
from coverlake.sources import loader
from coverlake.sources.formats import (
    CLAIM_JSON_COLUMNS,
    POLICY_CSV_TOLERANT,
    FileFormat,
)
from coverlake.sources.intake import adopt_existing
from coverlake.storage import Warehouse
from coverlake.streaming.batches import (
    DEFAULT_TRIGGER_INTERVAL,
    BatchHandler,
    for_each_batch,
)

_StreamStarter = Callable[..., StreamingQuery]


def watch_files_to_gold(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    existing_dir: str | None = None,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    caller: Caller = NIGHT_LOADER,
) -> list[StreamingQuery]:
    """Stream the ``policies`` and ``claims`` subdirectories of ``landing_dir`` through to gold.

    ``existing_dir`` may contain raw tables to bootstrap from. Policies and claims are processed
    independently. Returns the six queries, which are still running unless ``interval`` is ``None``.
    """
    warehouse = AuditedWarehouse(spark, output_dir, caller)

    def start_pipeline(
        file_format: FileFormat,
        start_silver: _StreamStarter,
        start_gold: _StreamStarter,
    ) -> list[StreamingQuery]:
        adopt_existing(warehouse, existing_dir, file_format)
        source_dir = f"{landing_dir}/{file_format.stage}"
        raw = warehouse.table(file_format.table).read_stream(
            INPUT_SCHEMAS[file_format.table]
        )
        queries = []
        for start_query in (
            partial(loader.watch_files, warehouse, source_dir, file_format),
            partial(start_silver, warehouse, raw),
            partial(start_gold, warehouse),
        ):
            queries.append(start_query(interval))
            if interval is None:
                queries[-1].awaitTermination()
        return queries

    policy_queries, claim_queries = run_concurrently(
        spark,
        partial(
            start_pipeline,
            POLICY_CSV_TOLERANT,
            start_silver_policies,
            start_gold_policy_tables,
        ),
        partial(
            start_pipeline, CLAIM_JSON_COLUMNS, start_silver_claims, start_gold_claims
        ),
    )
    return policy_queries + claim_queries


def start_silver_policies(
    warehouse: Warehouse,
    raw: DataFrame,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that cleans ``raw`` and appends it to silver policies."""
    return _start_silver(
        warehouse, silver.POLICIES, silver.clean_policies(raw), interval
    )


def start_silver_claims(
    warehouse: Warehouse,
    raw: DataFrame,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that cleans ``raw`` and appends it to silver claims.

    Duplicates are not flagged.
    """
    return _start_silver(warehouse, silver.CLAIMS, silver.clean_claims(raw), interval)


def start_gold_policy_tables(
    warehouse: Warehouse, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start upserting customers, addresses, agents and policies from the silver policy table."""

    def upsert_batch(batch_df: DataFrame, run: Run) -> None:
        quarantine = warehouse.table(gold.POLICY_QUARANTINE)
        run_concurrently(
            warehouse.spark,
            partial(gold.upsert_policy_tables, warehouse, batch_df, run),
            partial(
                append_unseen, quarantine, gold.get_rejected_policies(batch_df), run
            ),
        )

    schema_df = silver.clean_policies(
        create_empty_df(warehouse.spark, INPUT_SCHEMAS["raw_policies"])
    )
    entities = gold.CUSTOMERS, gold.ADDRESSES, gold.AGENTS, gold.POLICIES
    targets = [*(entity.table for entity in entities), gold.POLICY_QUARANTINE]
    needs_merge = ~_was_refreshed(warehouse, silver.POLICIES, targets)
    return _consume_silver(
        warehouse, silver.POLICIES, schema_df, needs_merge, upsert_batch, interval
    )


def start_gold_claims(
    warehouse: Warehouse, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start upserting gold claims from silver, always keeping the latest version of each claim."""

    def upsert_batch(batch_df: DataFrame, run: Run) -> None:
        claim_versions = batch_df.withColumn("is_duplicate", F.lit(False))
        quarantine = warehouse.table(gold.CLAIM_QUARANTINE)
        run_concurrently(
            warehouse.spark,
            partial(gold.upsert, warehouse, gold.CLAIMS, claim_versions, run),
            partial(
                append_unseen, quarantine, gold.get_rejected_claims(claim_versions), run
            ),
        )

    schema_df = silver.clean_claims(
        create_empty_df(warehouse.spark, INPUT_SCHEMAS["raw_claims"])
    )
    targets = [gold.CLAIMS.table, gold.CLAIM_QUARANTINE]
    # A full refresh excludes revisions from later loads, so those still need to be merged.
    needs_merge = ~_was_refreshed(warehouse, silver.CLAIMS, targets) | F.col(
        "is_duplicate"
    )
    return _consume_silver(
        warehouse, silver.CLAIMS, schema_df, needs_merge, upsert_batch, interval
    )


def claim_overview(warehouse: Warehouse) -> DataFrame:
    """Return gold claims enriched with policy type, agent, region, and customer email and city."""
    customers, addresses, agents, policies, claims = gold.read_all(warehouse)
    claims_with_policy = views.with_policy(claims, policies, agents)
    return views.with_customer(claims_with_policy, customers, addresses).select(
        "claim_id",
        "policy_number",
        "customer_id",
        "status",
        "total_paid",
        "policy_type",
        "agent_id",
        "agency_region",
        "email",
        "city",
    )


def _start_silver(
    warehouse: Warehouse, name: str, cleaned_stream: DataFrame, interval: str | None
) -> StreamingQuery:
    table = warehouse.table(name)

    def append_batch(batch_df: DataFrame, run: Run) -> None:
        was_refreshed = table.version() > 0
        if was_refreshed:
            append_unseen(table, silver.stamp(batch_df, run), run)
        else:
            table.append(silver.stamp(batch_df, run), run.id)

    return for_each_batch(
        cleaned_stream, warehouse.checkpoint(f"raw_to_{name}"), append_batch, interval
    )


def _was_refreshed(warehouse: Warehouse, name: str, targets: Sequence[str]) -> Column:
    """Return a predicate for rows of silver table ``name`` whose run also wrote all ``targets``."""
    source_table = warehouse.table(name)
    target_tables = [warehouse.table(target) for target in targets]
    run_ids = [
        run_id
        for run_id in source_table.batch_ids()
        if all(table.has_applied(run_id) for table in target_tables)
    ]
    return source_table.written_by(run_ids) if run_ids else F.lit(False)


def _consume_silver(
    warehouse: Warehouse,
    name: str,
    schema_df: DataFrame,
    needs_merge: Column,
    handler: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    """Stream the silver table ``name``, which need not exist yet, using ``schema_df``'s schema."""
    table = warehouse.table(name)
    checkpoint_dir = warehouse.checkpoint(f"{name}_v{table.version()}_to_gold")
    pending_stream = table.read_stream(schema_df.schema).filter(needs_merge)
    return for_each_batch(pending_stream, checkpoint_dir, handler, interval)
