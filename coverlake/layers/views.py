"""Denormalised views that join the business tables.

Join keys must match exactly. Unmatched rows get nulls, and rows are never dropped or duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions import measures
from coverlake.operators.joins import lookup_join

POLICIES_FULL = "policies_full"
CLAIMS_FULL = "claims_full"

POLICIES_FULL_COLUMNS = (
    "policy_number",
    "customer_id",
    "first_name",
    "last_name",
    "customer_full_name",
    "ssn",
    "email",
    "phone",
    "marital_status",
    "address",
    "city",
    "state",
    "zip",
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
    "agent_id",
    "agency_name",
    "agency_region",
)
CLAIMS_FULL_COLUMNS = (
    "claim_id",
    "policy_number",
    "customer_id",
    "first_name",
    "last_name",
    "customer_full_name",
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
    "policy_type",
    "policy_status",
    "agency_name",
    "agency_region",
)


def policies_full(
    policies: DataFrame, customers: DataFrame, addresses: DataFrame, agents: DataFrame
) -> DataFrame:
    """Join each curated policy to its customer, that customer's address, and its agent."""
    joined = with_parties(policies, customers, addresses, agents)
    enriched = _with_full_name(joined).withColumnRenamed("street_address", "address")
    return enriched.select(*POLICIES_FULL_COLUMNS)


def claims_full(
    claims: DataFrame, customers: DataFrame, policies: DataFrame, agents: DataFrame
) -> DataFrame:
    """Join each curated claim to its own customer, its policy, and that policy's agency."""
    joined = _lookup_missing_columns(
        with_policy(claims, policies, agents), customers, "customer_id"
    )
    return _with_full_name(joined).select(*CLAIMS_FULL_COLUMNS)


def with_customer(
    df: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add customer and customer address columns to ``df``."""
    # Both tables have one row per customer, so joining them first shuffles ``df`` only once.
    address_lookup = addresses.select(
        "customer_id", "street_address", "city", "state", "zip"
    )
    return _lookup_missing_columns(
        df, customers.join(address_lookup, "customer_id", "left"), "customer_id"
    )


def with_parties(
    policies: DataFrame, customers: DataFrame, addresses: DataFrame, agents: DataFrame
) -> DataFrame:
    """Add customer, address and agent columns to ``policies``."""
    return with_customer(
        _lookup_missing_columns(policies, agents, "agent_id"), customers, addresses
    )


def with_policy(claims: DataFrame, policies: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the columns of each claim's policy and that policy's agent to ``claims``."""
    return _lookup_missing_columns(
        claims, _lookup_missing_columns(policies, agents, "agent_id"), "policy_number"
    )


def with_claim_totals(
    policies: DataFrame, claims: DataFrame, amount_column: str
) -> DataFrame:
    """Add each policy's ``claim_count`` and sum of claim ``amount_column``, defaulting to zero."""
    totals = claims.groupBy("policy_number").agg(
        F.count("*").alias("claim_count"), F.sum(amount_column).alias(amount_column)
    )
    return policies.join(totals, "policy_number", "left").withColumns(
        {
            "claim_count": F.zeroifnull("claim_count"),
            amount_column: measures.money_or_zero(amount_column),
        }
    )


def _lookup_missing_columns(
    df: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    """Left join the columns of ``lookup`` that ``df`` doesn't already have."""
    return lookup_join(df, lookup.drop(*(set(df.columns) - {join_key})), join_key)


def _with_full_name(df: DataFrame) -> DataFrame:
    full_name = measures.full_name(F.col("first_name"), F.col("last_name"))
    return df.withColumn("customer_full_name", full_name)
