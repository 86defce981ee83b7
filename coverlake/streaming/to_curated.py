"""The strict pipeline as one query: raw policies and claim documents to validated and curated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverlake.governance.audit import NIGHT_LOADER, AuditedWarehouse, Caller
from coverlake.layers import curated, validated, versions, views
from coverlake.layers.entity import Entity
from coverlake.operators.dedup import latest_per_key
from coverlake.runtime import Run, run_concurrently
from coverlake.sources import loader
from coverlake.sources.formats import STRICT_FORMATS
from coverlake.sources.intake import load_waiting_files
from coverlake.storage import Table, Warehouse
from coverlake.streaming.batches import DEFAULT_TRIGGER_INTERVAL, for_each_batch


def watch_files_to_curated(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    existing_dir: str | None = None,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    caller: Caller = NIGHT_LOADER,
) -> list[StreamingQuery]:
    """Stream the subdirectories of ``landing_dir`` into the raw, validated and curated tables.

    ``existing_dir`` may contain raw tables to bootstrap from. Returns the queries, which are
    still running unless ``interval`` is ``None``.
    """
    warehouse = AuditedWarehouse(spark, output_dir, caller)
    load_waiting_files(warehouse, landing_dir, existing_dir, *STRICT_FORMATS)
    raw_streams = (
        warehouse.table(file_format.table).read_stream()
        for file_format in STRICT_FORMATS
    )
    curation_query = start_raw_to_curated(warehouse, *raw_streams, interval=interval)
    if interval is None:
        curation_query.awaitTermination()
        return [curation_query]
    ingestion_queries = (
        loader.watch_files(
            warehouse, f"{landing_dir}/{file_format.stage}", file_format, interval
        )
        for file_format in STRICT_FORMATS
    )
    return [*ingestion_queries, curation_query]


def start_raw_to_curated(
    warehouse: Warehouse,
    raw_policies: DataFrame,
    documents: DataFrame,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that updates the validated and curated tables from two raw streams.

    The streams are unioned so that each micro-batch can write the tables in dependency order.
    """
    combined_stream = raw_policies.withColumn("is_policy", F.lit(True)).unionByName(
        documents.withColumn("is_policy", F.lit(False)), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        new_policies = batch_df.filter("is_policy").select(raw_policies.columns)
        new_documents = batch_df.filter("NOT is_policy").select(documents.columns)
        take_loads(warehouse, new_policies, new_documents, run)

    return for_each_batch(
        combined_stream, warehouse.checkpoint("raw_to_curated"), process_batch, interval
    )


def policy_overview(warehouse: Warehouse) -> DataFrame:
    """Return each curated policy with the count and total incurred amount of its curated claims."""
    policies = warehouse.read(curated.POLICIES.table).select(*curated.POLICIES.columns)
    return views.with_claim_totals(
        policies, warehouse.read(curated.CLAIMS.table), "total_incurred"
    )


def take_loads(
    warehouse: Warehouse, raw_policies: DataFrame, documents: DataFrame, run: Run
) -> None:
    """Validate and curate any batch of rows as if complete loads had arrived in order.

    Each key is validated once per load, and the results are kept as version history. The validated
    tables get the latest result per key. Curated rows affected by the new versions are recomputed
    from the full history.
    """
    spark = warehouse.spark
    policy_versions, claim_versions = map(
        warehouse.table, (versions.POLICIES, versions.CLAIMS)
    )
    with validated.materialize_flattened(documents) as flat_claims:
        policies, claims = validated.validate_policies(
            raw_policies
        ), validated.validate_claims(flat_claims)
        new_policies, new_claims, *_ = run_concurrently(
            spark,
            partial(versions.record, policy_versions, policies, "policy_number", run),
            partial(versions.record, claim_versions, claims, "claim_id", run),
            partial(validated.quarantine_policies, warehouse, raw_policies, run),
            partial(validated.quarantine_claims, warehouse, flat_claims, run),
        )
    policies, claims, _ = run_concurrently(
        spark,
        partial(versions.changed_by, policy_versions, "policy_number", run),
        partial(versions.changed_by, claim_versions, "claim_id", run),
        partial(_validate, warehouse, new_policies, new_claims, run),
    )
    _curate_parties(warehouse, policy_versions, policies, run)
    run_concurrently(
        spark,
        partial(_curate_records, warehouse, curated.POLICIES, policies, run),
        partial(_curate_records, warehouse, curated.CLAIMS, claims, run),
    )


def _validate(
    warehouse: Warehouse, policies: DataFrame, claims: DataFrame, run: Run
) -> None:
    if is_initial_run := versions.has_full_history(
        warehouse.table(versions.POLICIES), run
    ):
        latest_policies = policies.filter(F.isnull(versions.REPLACED_AT))
    else:
        latest_policies = latest_per_key(policies, ["policy_number"])
    latest_policies = latest_policies.drop(versions.REPLACED_AT)
    validated.upsert(
        warehouse, validated.POLICIES, latest_policies, run, hashed=is_initial_run
    )
    # Semi-join on the referenced keys so a small batch scans the stored policies without a shuffle.
    policy_keys = claims.select("policy_number").distinct()
    matched_policies = warehouse.read(validated.POLICIES).join(
        policy_keys, "policy_number", "left_semi"
    )
    validated.upsert_claims(warehouse, claims, matched_policies, run)


def _curate_parties(
    warehouse: Warehouse, history: Table, changed: DataFrame, run: Run
) -> None:
    """Recompute the curated parties referenced by any version of the ``changed`` policies."""
    candidates, all_changed = changed, versions.has_full_history(history, run)
    if not all_changed:
        related_policies = versions.find_policies_sharing_party(
            history.read(), changed, ["customer_id", "agent_id"]
        )
        unchanged_policies = related_policies.join(
            changed, "policy_number", "left_anti"
        )
        unchanged_versions = versions.with_replaced_at(
            history.read(), unchanged_policies, "policy_number"
        )
        candidates = changed.unionByName(unchanged_versions)
    retracted_versions = _get_retracted_versions(changed)

    def curate_party(party: Entity) -> None:
        party_versions = versions.get_latest_versions_per_load(candidates)
        if not all_changed:
            party_versions = party_versions.join(
                changed.select(party.key).distinct(), party.key, "left_semi"
            )
        curated.upsert(warehouse, party, party_versions, run, retracted_versions)

    run_concurrently(
        warehouse.spark, *(partial(curate_party, party) for party in curated.PARTIES)
    )


def _curate_records(
    warehouse: Warehouse, entity: Entity, changed: DataFrame, run: Run
) -> None:
    latest_valid = latest_per_key(
        curated.filter_valid(versions.get_latest_versions_per_load(changed)),
        [entity.key],
    )
    curated.upsert(
        warehouse, entity, latest_valid, run, _get_retracted_versions(changed)
    )


def _get_retracted_versions(changed: DataFrame) -> DataFrame | None:
    """Return already curated versions superseded by later rows of the same load, or ``None``."""
    superseded = versions.get_superseded_in_load(changed)
    return None if superseded.isEmpty() else superseded
