"""Version history of validated policies and claims, from which streams build the curated tables.

The curated tables must match the result of upserting each load in chronological order. However,
loads can arrive late or span several batches, and a later batch can supersede a version that was
already curated. The keys affected by a batch are therefore recomputed from their full history, so
the result is independent of batch boundaries.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.counting import union_by_name
from coverlake.operators.dedup import latest_per_key
from coverlake.runtime import Run, materialize
from coverlake.schemas import LOAD_ORDER
from coverlake.session import bucket_count
from coverlake.storage import Table

POLICIES = "validated_policy_versions"
CLAIMS = "validated_claim_versions"

# Load time of the record's next version; null for the current version.
REPLACED_AT = "_replaced_at"

# Approximate number of rows a task can sort without spilling.
_TASK_ROWS = 250_000


def record(table: Table, judged: DataFrame, key: str, run: Run) -> DataFrame:
    """Append the latest validated row per key and load, and return those rows as stored.

    ``REPLACED_AT`` is computed within this batch only, and each file holds one bucket of ``key``.
    """
    if not table.has_applied(run.id):
        versions = _with_next_version_time(
            _deduplicate_per_load(judged, key), key, ["_loaded_at"]
        )
        # Only the first batch relies on the stored REPLACED_AT, so an existing table without
        # that column keeps its schema.
        table.append(
            versions.select(table.read().columns) if table.exists() else versions,
            run.id,
        )
    return table.read_batch(run.id)


def has_full_history(table: Table, run: Run) -> bool:
    """Return whether ``run`` wrote every version and the stored ``REPLACED_AT`` can be used."""
    return table.batch_ids() == [run.id] and REPLACED_AT in table.read().columns


def changed_by(table: Table, key: str, run: Run) -> DataFrame:
    """Return all versions of the keys written by ``run``, each with ``REPLACED_AT``."""
    batch = table.read_batch(run.id)
    return (
        batch
        if has_full_history(table, run)
        else with_replaced_at(table.read(), batch, key)
    )


def with_replaced_at(versions: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return all ``versions`` of the keys in ``batch``, each with ``REPLACED_AT``.

    A batch adds only one version per key and load, so the window partitions stay small.
    """
    return materialize(
        _with_next_version_time(versions.join(batch, key, "left_semi"), key, LOAD_ORDER)
    )


def get_latest_versions_per_load(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record within each load."""
    return versions.filter(~F.col(REPLACED_AT).eqNullSafe(F.col("_loaded_at")))


def get_superseded_in_load(versions: DataFrame) -> DataFrame:
    """Return the valid versions superseded by a later row in the same load."""
    return versions.filter(
        F.col("is_valid_record") & (F.col(REPLACED_AT) == F.col("_loaded_at"))
    )


def find_policies_sharing_party(
    versions: DataFrame, changed: DataFrame, party_keys: Sequence[str]
) -> DataFrame:
    """Return each ``policy_number`` that has a version matching ``changed`` on any party key."""
    related = (
        versions.join(changed.select(key).distinct(), key, "left_semi").select(
            "policy_number"
        )
        for key in party_keys
    )
    return materialize(union_by_name(*related).distinct())


def _with_next_version_time(
    versions: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    next_loaded_at = F.lead("_loaded_at").over(Window.partitionBy(key).orderBy(*order))
    return versions.withColumn(REPLACED_AT, next_loaded_at)


def _deduplicate_per_load(judged: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key and load, with each partition holding rows of a single bucket.

    This takes one shuffle. If a hot key skews its bucket, an extra shuffle deduplicates first.
    """
    num_buckets = bucket_count(judged.sparkSession)
    dedup_keys = [key, "_loaded_at"]
    bucket_sizes = judged.groupBy(F.pmod(F.hash(key), F.lit(num_buckets))).count()
    max_bucket_rows, total_rows = bucket_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    num_partitions = num_buckets * max(1, ceil(total_rows / num_buckets / _TASK_ROWS))
    if max_bucket_rows > total_rows / num_buckets + _TASK_ROWS:
        return latest_per_key(judged, dedup_keys).repartition(num_partitions, key)
    return latest_per_key(judged.repartition(num_partitions, key), dedup_keys)
