"""An initial load followed by an incremental run, for each table maintained by upserts.

Each job splits the raw tables in ``input_dir`` at the initial run's timestamp, loads the earlier
rows into the target table, merges the incremental run into it, and returns the stored table. The
warehouse is at ``output_dir``, or in a scratch directory if that is omitted. Runs that were
already applied are skipped, so the jobs are idempotent.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake import period
from coverlake.layers import curated, gold, validated
from coverlake.layers.derived import Layers
from coverlake.layers.entity import Entity
from coverlake.operators.counting import union_with_labels
from coverlake.runtime import Run, run_concurrently, materialize
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse


@dataclass(frozen=True)
class RunSchedule:
    """An initial run for rows loaded before its timestamp, and an incremental run for the rest."""

    initial: Run
    incremental: Run

    def old(self, rows: DataFrame) -> DataFrame:
        """Return the rows loaded before the initial run."""
        return rows.filter(F.col("_loaded_at") < self.initial.stamp)

    def new(self, rows: DataFrame) -> DataFrame:
        """Return the rows loaded at or after the initial run's timestamp."""
        return rows.filter(F.col("_loaded_at") >= self.initial.stamp)


DEFAULT_RUNS = RunSchedule(Run.at(period.INITIAL_RUN), Run.at(period.CLOSING_RUN))

# Maps each label in the combined party output to its curated entity and detail column.
PARTY_ENTITIES = {
    "customer": (curated.CUSTOMERS, "email"),
    "address": (curated.ADDRESSES, "street_address"),
    "agent": (curated.AGENTS, "agency_name"),
}


def merge_gold_customers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert customers from the new policy rows. Other customers keep a null ``updated_at``."""
    warehouse = Warehouse(spark, output_dir)
    rows = Layers(spark, input_dir).silver_policies
    return _merge_gold(warehouse, gold.CUSTOMERS, runs, runs.old(rows), runs.new(rows))


def merge_gold_addresses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert each customer's latest address from the full policy history."""
    warehouse = Warehouse(spark, output_dir)
    rows = Layers(spark, input_dir).silver_policies
    return _merge_gold(warehouse, gold.ADDRESSES, runs, runs.old(rows), rows)


def merge_gold_agents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert each agent's latest agency and region from the full policy history."""
    warehouse = Warehouse(spark, output_dir)
    rows = Layers(spark, input_dir).silver_policies
    return _merge_gold(warehouse, gold.AGENTS, runs, runs.old(rows), rows)


def merge_gold_policies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert each policy's latest eligible version from the full policy history."""
    warehouse = Warehouse(spark, output_dir)
    rows = Layers(spark, input_dir).silver_policies
    return _merge_gold(warehouse, gold.POLICIES, runs, runs.old(rows), rows)


def merge_gold_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert the new claim rows. Unlike in the initial run, a later load updates a claim."""
    warehouse = Warehouse(spark, output_dir)
    rows = Layers(spark, input_dir).cleaned_claims
    gold.refresh(warehouse, gold.FIRST_LOAD_CLAIMS, runs.old(rows), runs.initial)
    return _upsert_gold(warehouse, gold.CLAIMS, runs.new(rows), runs.incremental)


def merge_validated_policies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Validate and upsert new policy rows, preserving the original load time and row number."""
    warehouse = Warehouse(spark, output_dir)
    raw_df = read_input(spark, input_dir, "raw_policies")
    validated.take_policies(warehouse, runs.old(raw_df), runs.initial)
    validated.take_policies(warehouse, runs.new(raw_df), runs.incremental)
    stored_df = validated.with_first_lineage(warehouse.read(validated.POLICIES))
    return stored_df.select(*validated.POLICY_COLUMNS, "_validated_at")


def merge_validated_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Validate and upsert new claim documents, matched against the policies as of each run."""
    warehouse = Warehouse(spark, output_dir)
    documents = read_for_parsing(spark, input_dir, "raw_claim_documents")
    policies = read_input(spark, input_dir, "raw_policies")
    validated.take_claims(
        warehouse, runs.old(documents), runs.old(policies), runs.initial
    )
    validated.take_claims(warehouse, runs.new(documents), policies, runs.incremental)
    stored_df = validated.with_first_lineage(warehouse.read(validated.CLAIMS))
    return stored_df.select(*validated.CLAIM_COLUMNS, "_validated_at")


def merge_curated_entities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert curated customers, addresses and agents in that order, and return their union."""
    warehouse = Warehouse(spark, output_dir)
    raw_df = read_input(spark, input_dir, "raw_policies")

    def materialize_valid(rows: DataFrame) -> DataFrame:
        return materialize(curated.filter_valid(validated.policies(rows)))

    snapshots = run_concurrently(
        spark,
        partial(materialize_valid, runs.old(raw_df)),
        partial(materialize_valid, raw_df),
    )
    for run, policies in zip((runs.initial, runs.incremental), snapshots, strict=True):
        for entity in curated.PARTIES:
            curated.upsert(warehouse, entity, policies, run)
    entity_dfs = {
        label: warehouse.read(entity.table).select(
            F.col(entity.key).alias("entity_id"),
            F.col(detail_col).alias("detail"),
            "_source_file",
            "_created_at",
            "_updated_at",
        )
        for label, (entity, detail_col) in PARTY_ENTITIES.items()
    }
    return union_with_labels("entity", entity_dfs)


def merge_curated_policies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert the valid policies. An invalid update leaves the last valid version in place."""
    raw_df = read_input(spark, input_dir, "raw_policies")
    snapshots = validated.policies(runs.old(raw_df)), validated.policies(raw_df)
    return _merge_curated(
        Warehouse(spark, output_dir), curated.POLICIES, runs, *snapshots
    )


def merge_curated_claims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Upsert the valid claims. An invalid update leaves the last valid version in place."""
    flattened_df = validated.flatten(
        read_for_parsing(spark, input_dir, "raw_claim_documents")
    )
    snapshots = validated.claims(runs.old(flattened_df)), validated.claims(flattened_df)
    return _merge_curated(
        Warehouse(spark, output_dir), curated.CLAIMS, runs, *snapshots
    )


def _merge_gold(
    warehouse: Warehouse,
    entity: Entity,
    runs: RunSchedule,
    initial: DataFrame,
    incremental: DataFrame,
) -> DataFrame:
    gold.refresh(warehouse, entity, initial, runs.initial)
    return _upsert_gold(warehouse, entity, incremental, runs.incremental)


def _upsert_gold(
    warehouse: Warehouse, entity: Entity, rows: DataFrame, run: Run
) -> DataFrame:
    gold.upsert(warehouse, entity, rows, run)
    return warehouse.read(entity.table).select(
        *entity.columns, "created_at", "updated_at"
    )


def _merge_curated(
    warehouse: Warehouse,
    entity: Entity,
    runs: RunSchedule,
    initial: DataFrame,
    current: DataFrame,
) -> DataFrame:
    curated.upsert(warehouse, entity, initial, runs.initial)
    curated.upsert(warehouse, entity, current, runs.incremental)
    return warehouse.read(entity.table).select(
        *entity.columns, "_created_at", "_updated_at"
    )
