"""Row-level security and column masking for the curated views, by role and sales region.

A *grant* is a row of ``region_role_mapping``: ``role_name`` and ``allowed_region``. Regions
must match exactly, so a row with no region is visible only through an ``ALL`` grant.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.analytics import kpis
from coverlake.analytics.live import TableProviders, Portfolio
from coverlake.functions import masks
from coverlake.layers.views import CLAIMS_FULL, POLICIES_FULL
from coverlake.operators.joins import lookup_join
from coverlake.runtime import materialize

ALL_REGIONS = "ALL"
ADMIN_ROLE = "ADMIN_ROLE"
_MATCHING_KPI = "kpi_policy_claim_matching"

# PII masking rules for non-admin roles.
CONTACT_MASKS = {"ssn": masks.crossed_ssn, "email": masks.hide, "phone": masks.hide}


def grants_of(mapping: DataFrame, role_name: str | None) -> DataFrame:
    """Return the grants for ``role_name``, or for all roles if it is ``None``."""
    return (
        mapping
        if role_name is None
        else mapping.filter(F.col("role_name") == role_name)
    )


def get_roles(mapping: DataFrame, role_name: str | None) -> DataFrame:
    """Return one row for ``role_name``, even if unmapped, or one per mapped role if ``None``."""
    if role_name is None:
        return mapping.select("role_name").distinct()
    return mapping.sparkSession.range(1).select(F.lit(role_name).alias("role_name"))


def apply_row_security(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each row, unmasked, once per ``role_name`` with access to its ``agency_region``.

    Rows are joined to grants on both their own region and ``ALL``. An ``ALL`` grant replaces a
    role's other grants, so no row matches a role twice and the result needs no deduplication.
    """
    region = F.col("allowed_region")
    has_all_regions = F.bool_or(region == ALL_REGIONS).over(
        Window.partitionBy("role_name")
    )
    effective_region = (
        F.when(has_all_regions, ALL_REGIONS).otherwise(region).alias("allowed_region")
    )
    effective_grants = (
        grants.select("role_name", region)
        .distinct()
        .select("role_name", effective_region)
        .distinct()
    )
    join_key = F.explode(F.array_distinct(F.array("agency_region", F.lit(ALL_REGIONS))))
    keyed_df = df.withColumn("allowed_region", join_key)
    return lookup_join(keyed_df, effective_grants, "allowed_region", "inner").select(
        "role_name", *df.columns
    )


def mask_contacts(visible_df: DataFrame) -> DataFrame:
    """Mask any PII columns in the output of ``apply_row_security`` for non-admin roles."""
    is_admin = F.col("role_name") == ADMIN_ROLE
    return visible_df.withColumns(
        {
            name: F.when(is_admin, F.col(name)).otherwise(mask(F.col(name)))
            for name, mask in CONTACT_MASKS.items()
            if name in visible_df.columns
        }
    )


def agent_contact_quality(
    validated_policies: DataFrame, grants: DataFrame
) -> DataFrame:
    """Compute the agent contact KPI per ``role_name``. It counts flags, which are never masked."""
    visible_df = mask_contacts(apply_row_security(validated_policies, grants))
    return kpis.agent_contact_quality(visible_df, per=["role_name"])


def get_tables_by_role(
    portfolio: Portfolio,
    grants: DataFrame,
    roles: DataFrame,
    as_of: date,
    *,
    eager: bool = False
) -> TableProviders:
    """Return both denormalised views and the eight KPIs over each role's visible rows.

    A curated policy inherits its agent's region, and a claim its policy's. Every role in ``roles``
    gets a row in the claim matching KPI, even with no visible claims. If ``eager`` is set, the
    claim-to-region join is materialised up front and reused by all KPIs.
    """
    agent_regions = portfolio.agents.select("agent_id", "agency_region")
    policies = lookup_join(portfolio.policies, agent_regions, "agent_id")
    claims = lookup_join(
        portfolio.claims, policies["policy_number", "agency_region"], "policy_number"
    )
    if eager:
        claims = materialize(claims.select(*kpis.CLAIM_COLUMNS, "agency_region"))
    kpi_providers = replace(
        portfolio,
        policies=apply_row_security(policies, grants),
        claims=apply_row_security(claims, grants),
        judged=apply_row_security(portfolio.judged, grants),
        per=["role_name"],
    ).kpis(as_of)

    def build_matching_kpi() -> DataFrame:
        df = roles.join(kpi_providers[_MATCHING_KPI](), "role_name", "left")
        return df.fillna(0, df.drop("match_share").columns)

    return kpi_providers | {
        _MATCHING_KPI: build_matching_kpi,
        POLICIES_FULL: lambda: mask_contacts(
            apply_row_security(portfolio.policies_full(), grants)
        ),
        CLAIMS_FULL: lambda: apply_row_security(portfolio.claims_full(), grants),
    }
