"""Point-in-time snapshots and change feeds, reconstructed from the immutable raw layer.

Jobs read ``input_dir`` and write to the warehouse at ``output_dir``, or to a temporary directory.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake import period
from coverlake.layers import gold, validated
from coverlake.layers.derived import Layers
from coverlake.operators.counting import union_with_labels, union_by_name
from coverlake.operators.dedup import latest_per_key
from coverlake.operators.merge import MergeRule, diff_snapshots, merge
from coverlake.runtime import run_concurrently, timestamp
from coverlake.schemas import LINEAGE
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse

REPLAY_TIMES = (period.INITIAL_RUN, period.INTERIM_REVIEW, period.CLOSING_RUN)


def snapshot_table_name(as_of: datetime) -> str:
    """Return the table name for the gold policy snapshot at ``as_of``."""
    return f"{gold.POLICIES.table}_as_of_{as_of:%Y%m%d_%H%M%S}"


def replay_gold_policies_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    times: Sequence[datetime] = REPLAY_TIMES,
) -> DataFrame:
    """Build a gold policy snapshot table for each of ``times`` from the rows loaded before it.

    Each snapshot builds on the previous one, so every raw row is cleaned only once.
    """
    warehouse = Warehouse(spark, output_dir)
    pending = Layers(spark, input_dir).silver_policies
    snapshots: list[DataFrame] = []
    for as_of in sorted(set(times)):
        is_loaded = F.col("_loaded_at") < timestamp(as_of)
        policies = gold.POLICIES.rows(pending.filter(is_loaded), *LINEAGE)
        if snapshots:
            policies = latest_per_key(
                union_by_name(snapshots[-1].drop("as_of"), policies),
                [gold.POLICIES.key],
            )
        snapshot = policies.withColumn("as_of", timestamp(as_of))
        snapshots.append(warehouse.store(snapshot_table_name(as_of), snapshot))
        pending = pending.filter(~is_loaded)
    return union_by_name(*snapshots).select("as_of", *gold.POLICIES.columns)


def validated_change_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    since: datetime = period.INITIAL_RUN,
) -> DataFrame:
    """Return net inserts, updates and deletes in both validated tables for loads from ``since`` on.

    The full old and new rows are written to ``<table>_changes``. Lineage columns are not compared,
    so a redelivered record with the same values doesn't count as a change.
    """
    warehouse = Warehouse(spark, output_dir)
    raw_policies = read_input(spark, input_dir, "raw_policies")
    flat_claims = validated.flatten(
        read_for_parsing(spark, input_dir, "raw_claim_documents")
    )
    is_old = F.col("_loaded_at") < timestamp(since)

    def publish_changes(table: str, changes: DataFrame) -> DataFrame:
        return warehouse.store(f"{table}_changes", changes).select(
            "record_key",
            "change_type",
            "changed_columns",
            F.col("old_row.is_valid_record").alias("was_valid"),
            F.col("new_row.is_valid_record").alias("is_valid"),
        )

    policies, claims = run_concurrently(
        spark,
        partial(
            publish_changes, validated.POLICIES, _policy_changes(raw_policies, is_old)
        ),
        partial(
            publish_changes,
            validated.CLAIMS,
            _claim_changes(flat_claims, raw_policies, is_old),
        ),
    )
    return union_with_labels(
        "table_name", {validated.POLICIES: policies, validated.CLAIMS: claims}
    )


def _policy_changes(raw_policies: DataFrame, is_old: Column) -> DataFrame:
    """Compute policy changes. A policy without a new row is unchanged, not deleted."""
    existing = validated.policies(raw_policies.filter(is_old))
    incoming = validated.policies(raw_policies.filter(~is_old))
    return diff_snapshots(existing, incoming, "policy_number", LINEAGE).filter(
        "new_row IS NOT NULL"
    )


def _claim_changes(
    flat_claims: DataFrame, raw_policies: DataFrame, is_old: Column
) -> DataFrame:
    """Compute claim changes. A late-arriving policy changes a claim even without a new document."""
    existing = validated.claims(flat_claims.filter(is_old))
    incoming = validated.claims(flat_claims.filter(~is_old))
    return diff_snapshots(
        validated.match_policies(existing, raw_policies.filter(is_old)),
        validated.match_policies(
            merge(existing, incoming, MergeRule("claim_id")), raw_policies
        ),
        "claim_id",
        LINEAGE,
    )
