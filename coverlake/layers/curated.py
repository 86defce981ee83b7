"""The curated layer: valid records only, normalised into five tables with derived metrics.

Rows are never deleted, so a record whose new version is invalid keeps its last valid row.
Persisted rows also include lineage columns, ``_created_at`` and ``_updated_at``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions import measures
from coverlake.layers.entity import Entity
from coverlake.layers.versions import REPLACED_AT
from coverlake.operators.dedup import first_per_key
from coverlake.operators.merge import MergeRule
from coverlake.runtime import Run, run_concurrently
from coverlake.schemas import LOAD_ORDER
from coverlake.storage import Warehouse

# Within a load, customer attributes come from the policy with the latest effective date.
CUSTOMER_ORDER = ("_loaded_at", "effective_date", "_row_number", "_source_file")

# Validated policy columns used to select rows and derive metrics; the rest are passed through.
SELECTION_COLUMNS = (
    "policy_number",
    "customer_id",
    "agent_id",
    "address",
    "expiration_date",
    "annual_premium",
    "policy_status",
    "is_valid_record",
    *CUSTOMER_ORDER,
)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the records that passed every validation check."""
    return validated.filter("is_valid_record")


def _get_latest_valid_policy(
    key: str, validated: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest valid policy per ``key``, by ``REPLACED_AT`` (if any) then ``order_by``."""
    version_order = (
        [F.desc_nulls_first(REPLACED_AT)] if REPLACED_AT in validated.columns else []
    )
    return first_per_key(
        filter_valid(validated), [key], [*version_order, *map(F.desc, order_by)]
    )


def _select_customers(validated: DataFrame) -> DataFrame:
    return _get_latest_valid_policy("customer_id", validated, CUSTOMER_ORDER)


def _select_addresses(validated: DataFrame) -> DataFrame:
    with_address = validated.filter(F.col("address").isNotNull())
    return _select_customers(with_address).withColumnRenamed(
        "address", "street_address"
    )


def _select_agents(validated: DataFrame) -> DataFrame:
    return _get_latest_valid_policy(
        "agent_id", validated.filter(F.col("agent_id").isNotNull()), LOAD_ORDER
    )


def _select_policies(validated: DataFrame) -> DataFrame:
    premium = F.col("annual_premium")
    return filter_valid(validated).withColumns(
        {
            "policy_term_days": F.datediff("expiration_date", "effective_date").cast(
                "bigint"
            ),
            "premium_per_month": measures.rounded_quotient(premium, F.lit(12), 12, 2),
            "is_active": F.col("policy_status") == "ACTIVE",
        }
    )


def _select_claims(validated: DataFrame) -> DataFrame:
    incurred = F.col("total_incurred")
    paid = F.col("total_paid")
    response_hours = measures.hours_since_midnight_of(
        F.col("incident_date"), F.col("fnol_datetime")
    )
    return filter_valid(validated).withColumns(
        {
            "claim_response_time_hrs": response_hours.cast("decimal(10,2)"),
            "paid_to_incurred_ratio": measures.rounded_quotient(paid, incurred, 6, 4),
            "is_closed": F.col("status") == "CLOSED",
            "severity_bucket": measures.classify_severity(incurred),
        }
    )


CUSTOMERS = Entity(
    "curated_customers",
    (
        "customer_id",
        "first_name",
        "last_name",
        "ssn",
        "marital_status",
        "email",
        "phone",
        "_source_file",
    ),
    _select_customers,
)
ADDRESSES = Entity(
    "curated_addresses",
    ("customer_id", "street_address", "city", "state", "zip", "_source_file"),
    _select_addresses,
)
AGENTS = Entity(
    "curated_agents",
    ("agent_id", "agency_name", "agency_region", "_source_file"),
    _select_agents,
)
POLICIES = Entity(
    "curated_policies",
    (
        "policy_number",
        "customer_id",
        "agent_id",
        "policy_type",
        "effective_date",
        "expiration_date",
        "annual_premium",
        "payment_frequency",
        "renewal_flag",
        "policy_status",
        "policy_term_days",
        "premium_per_month",
        "is_active",
        "_source_file",
    ),
    _select_policies,
)
CLAIMS = Entity(
    "curated_claims",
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
        "claim_response_time_hrs",
        "paid_to_incurred_ratio",
        "is_closed",
        "severity_bucket",
        "_source_file",
    ),
    _select_claims,
)

# Parent tables, written first because policies and claims reference them.
PARTIES = (CUSTOMERS, ADDRESSES, AGENTS)
ENTITIES = (*PARTIES, POLICIES, CLAIMS)


def read_all(warehouse: Warehouse) -> list[DataFrame]:
    """Read the curated customers, addresses, agents, policies and claims."""
    return [warehouse.read(entity.table) for entity in ENTITIES]


def upsert(
    warehouse: Warehouse,
    entity: Entity,
    validated: DataFrame,
    run: Run,
    withdrawn: DataFrame | None = None,
    *,
    hashed: bool = False,
) -> None:
    """Upsert the rows derived from ``validated`` into the entity's table.

    Source rows always overwrite target rows, even when a customer's latest policy has become
    invalid and an older one is used instead. Keys in ``withdrawn`` with no source row are deleted.
    """
    updates_df = entity.rows(validated, "_loaded_at", "_row_number").withColumns(
        {"_created_at": run.stamp, "_updated_at": run.stamp}
    )
    rule = MergeRule(entity.key, keep=["_created_at"])
    warehouse.table(entity.table).upsert(
        updates_df, rule, run.id, withdrawn, hashed=hashed
    )


def upsert_all(
    warehouse: Warehouse,
    policies: DataFrame,
    claims: DataFrame,
    run: Run,
    *,
    hashed: bool = False,
) -> None:
    """Upsert all curated tables from full validated tables: parties, then policies and claims.

    Set ``hashed`` when the validated tables are read directly from storage, where they are
    already hash-partitioned by the policy and claim keys.
    """
    spark = warehouse.spark
    run_concurrently(
        spark, *(partial(upsert, warehouse, party, policies, run) for party in PARTIES)
    )
    run_concurrently(
        spark,
        partial(upsert, warehouse, POLICIES, policies, run, hashed=hashed),
        partial(upsert, warehouse, CLAIMS, claims, run, hashed=hashed),
    )
