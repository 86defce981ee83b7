"""The gold layer: flat silver rows normalised into five typed tables, one row per key.

Stored rows also include the lineage of their source silver row, ``created_at``, and
``updated_at``, which stays null until an upsert matches the row.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import first_matching_label, is_blank, is_present
from coverlake.layers.entity import Entity
from coverlake.operators.dedup import first_per_key, latest_per_key
from coverlake.operators.merge import MergeRule
from coverlake.runtime import Run, run_concurrently
from coverlake.schemas import LINEAGE, LOAD_ORDER
from coverlake.storage import Warehouse

POLICY_QUARANTINE = "gold_policies_quarantine"
CLAIM_QUARANTINE = "gold_claims_quarantine"

_CLAIM_AMOUNTS = ("total_incurred", "total_paid")

# The silver columns that determine whether a claim row is selected for the gold table.
CLAIM_SELECTION_COLUMNS = (
    "claim_id",
    "is_duplicate",
    *_CLAIM_AMOUNTS,
    *(f"{amount_column}_rounded" for amount_column in _CLAIM_AMOUNTS),
    *LINEAGE,
)


def policy_rejection_reason() -> Column:
    """Return the rejection reason for a silver policy row, or null if it is eligible for gold."""
    return first_matching_label(
        {
            "MISSING_POLICY_NUMBER": is_blank(F.col("policy_number")),
            "MISSING_CUSTOMER_ID": is_blank(F.col("customer_id")),
            "MISSING_AGENT_ID": is_blank(F.col("agent_id")),
            "AMOUNT_OVERFLOW": _overflows("annual_premium"),
        }
    )


def claim_rejection_reason() -> Column:
    """Return the rejection reason for a silver claim row, or null if it is eligible for gold."""
    return first_matching_label(
        {
            "MISSING_CLAIM_ID": is_blank(F.col("claim_id")),
            "DUPLICATE": F.col("is_duplicate"),
            "AMOUNT_OVERFLOW": _overflows("total_incurred") | _overflows("total_paid"),
        }
    )


def _overflows(amount_column: str) -> Column:
    return F.col(f"{amount_column}_rounded").isNull() & F.col(amount_column).isNotNull()


def _with_rounded_amounts(df: DataFrame, *amount_columns: str) -> DataFrame:
    return df.withColumns({name: F.col(f"{name}_rounded") for name in amount_columns})


def _get_latest_by_key(key: str, silver: DataFrame) -> DataFrame:
    return latest_per_key(silver.filter(is_present(F.col(key))), [key])


def _select_addresses(silver: DataFrame) -> DataFrame:
    return _get_latest_by_key("customer_id", silver).withColumnRenamed(
        "address", "street_address"
    )


def _select_policies(silver: DataFrame) -> DataFrame:
    eligible = silver.filter(policy_rejection_reason().isNull())
    return latest_per_key(
        _with_rounded_amounts(eligible, "annual_premium"), ["policy_number"]
    )


def _select_claims(silver: DataFrame) -> DataFrame:
    eligible = silver.filter(claim_rejection_reason().isNull())
    return latest_per_key(
        _with_rounded_amounts(eligible, *_CLAIM_AMOUNTS), ["claim_id"]
    )


def _select_first_load_claims(cleaned: DataFrame) -> DataFrame:
    keyed = cleaned.filter(is_present(F.col("claim_id")))
    flagged = keyed.withColumn("is_eligible", claim_rejection_reason().isNull())
    order = [
        "_loaded_at",
        F.desc("is_eligible"),
        F.desc("_row_number"),
        F.desc("_source_file"),
    ]
    deduped = first_per_key(
        _with_rounded_amounts(flagged, *_CLAIM_AMOUNTS), ["claim_id"], order
    )
    return deduped.filter("is_eligible")


CUSTOMERS = Entity(
    "gold_customers",
    (
        "customer_id",
        "first_name",
        "last_name",
        "ssn",
        "marital_status",
        "email",
        "phone",
    ),
    partial(_get_latest_by_key, "customer_id"),
)
ADDRESSES = Entity(
    "gold_addresses",
    ("customer_id", "street_address", "city", "state", "zip"),
    _select_addresses,
)
AGENTS = Entity(
    "gold_agents",
    ("agent_id", "agency_name", "agency_region"),
    partial(_get_latest_by_key, "agent_id"),
)
POLICIES = Entity(
    "gold_policies",
    (
        "policy_number",
        "customer_id",
        "agent_id",
        "policy_type",
        "effective_date",
        "expiration_date",
        "annual_premium",
        "policy_status",
        "renewal_flag",
        "payment_frequency",
    ),
    _select_policies,
)
CLAIMS = Entity(
    "gold_claims",
    (
        "claim_id",
        "policy_number",
        "customer_id",
        "claim_type",
        "incident_date",
        "fnol_datetime",
        "status",
        "report_channel",
        "total_incurred",
        "total_paid",
    ),
    _select_claims,
)
ENTITIES = (CUSTOMERS, ADDRESSES, AGENTS, POLICIES, CLAIMS)

# Builds claims for a full refresh directly from cleaned rows with unmarked duplicates. Equivalent
# to marking duplicates and selecting from the remaining rows, but with one shuffle and no join.
FIRST_LOAD_CLAIMS = replace(CLAIMS, pick=_select_first_load_claims)


def get_rejected_policies(silver: DataFrame) -> DataFrame:
    """Return the full silver policy rows rejected from gold, each with its ``reason``."""
    return _get_rejected_rows(silver, policy_rejection_reason())


def get_rejected_claims(silver: DataFrame) -> DataFrame:
    """Return the full silver claim rows rejected from gold, each with its ``reason``."""
    return _get_rejected_rows(silver, claim_rejection_reason())


def read_all(warehouse: Warehouse) -> list[DataFrame]:
    """Read the customers, addresses, agents, policies and claims tables, in that order."""
    return [warehouse.read(entity.table) for entity in ENTITIES]


def refresh(warehouse: Warehouse, entity: Entity, silver: DataFrame, run: Run) -> None:
    """Rebuild the entity's table from the full set of ``silver`` rows."""
    warehouse.table(entity.table).replace(
        _build_entity_rows(entity, silver, run), run.id, entity.key
    )


def refresh_all(
    warehouse: Warehouse, policies: DataFrame, claims: DataFrame, run: Run
) -> None:
    """Rebuild all five tables from all silver rows. Duplicate claims need not be marked."""
    sources = dict.fromkeys((CUSTOMERS, ADDRESSES, AGENTS, POLICIES), policies)
    sources[FIRST_LOAD_CLAIMS] = claims
    steps = (
        partial(refresh, warehouse, entity, df, run) for entity, df in sources.items()
    )
    run_concurrently(warehouse.spark, *steps)


def upsert(warehouse: Warehouse, entity: Entity, silver: DataFrame, run: Run) -> None:
    """Upsert ``silver`` rows into the entity's table, ignoring any older than the stored row."""
    rule = MergeRule(
        entity.key,
        keep=["created_at"],
        on_match={"updated_at": run.stamp},
        ignore_older=LOAD_ORDER,
    )
    warehouse.table(entity.table).upsert(
        _build_entity_rows(entity, silver, run), rule, run.id
    )


def upsert_policy_tables(warehouse: Warehouse, silver: DataFrame, run: Run) -> None:
    """Upsert silver policy rows into customers, then addresses and agents, then policies.

    This order ensures every stored policy has its customer and agent, even if a run is interrupted.
    """
    for entities in ((CUSTOMERS,), (ADDRESSES, AGENTS), (POLICIES,)):
        steps = (partial(upsert, warehouse, entity, silver, run) for entity in entities)
        run_concurrently(warehouse.spark, *steps)


def _get_rejected_rows(silver: DataFrame, reason: Column) -> DataFrame:
    return (
        silver.drop("cleaned_at")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def _build_entity_rows(entity: Entity, silver: DataFrame, run: Run) -> DataFrame:
    audit_columns = {
        "created_at": run.stamp,
        "updated_at": F.lit(None).cast("timestamp_ntz"),
    }
    return entity.rows(silver, *LINEAGE).withColumns(audit_columns)
