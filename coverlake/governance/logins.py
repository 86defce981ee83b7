"""Row-level security and column masking for the gold tables, by login.

A *grant* is a row of ``user_role_mapping``: ``user_name``, ``role_type`` and ``mapped_id``.
A MANAGER sees all rows, an AGENT the records linked to their currently assigned policies, and a
CUSTOMER their own records. Roles and IDs must match exactly; any other value grants no access.
Each function returns every visible row once per login.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import masks
from coverlake.functions.text import unchanged
from coverlake.operators.joins import lookup_join
from coverlake.runtime import materialize

# The column that ``mapped_id`` is matched against for each role.
ROLE_ID_COLUMNS = {"AGENT": "agent_id", "CUSTOMER": "customer_id"}

# Use several hash buckets per task; with only one, collisions leave a third of the tasks idle.
_SLICES_PER_TASK = 8

# Masking rules for customer PII, by viewer type.
CONTACT_MASKS = {
    "MANAGER": {"ssn": unchanged, "email": unchanged, "phone": unchanged},
    "AGENT": {
        "ssn": masks.starred_ssn,
        "email": masks.partial_email,
        "phone": masks.partial_phone,
    },
    "OWNER": {"ssn": masks.hide_ssn, "email": unchanged, "phone": unchanged},
    "OTHER_CUSTOMER": {
        "ssn": masks.hide_ssn,
        "email": masks.partial_email,
        "phone": masks.hide_phone,
    },
}


def get_grants(mapping: DataFrame, user_name: str | None) -> DataFrame:
    """Return the grants for ``user_name``, or for all logins if it is ``None``."""
    if user_name is None:
        return mapping
    # Materialise so Spark knows the grants are small and can filter tables without shuffling them.
    return materialize(mapping.filter(F.col("user_name") == user_name))


def visible_policies(policies: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the gold policies visible to each login."""
    return _apply_row_security(policies, "policy_number", grants, policies)


def visible_claims(
    claims: DataFrame, policies: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the gold claims visible to each login, via the policy's agent or claim's customer."""
    policy_agents = policies.select("policy_number", "agent_id")
    return _apply_row_security(
        claims, "claim_id", grants, lookup_join(claims, policy_agents, "policy_number")
    )


def visible_agents(agents: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the gold agents visible to each login. Customers see none, not even their own."""
    return _apply_row_security(agents, "agent_id", grants, agents)


def visible_addresses(
    addresses: DataFrame, policies: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the gold addresses visible to each login."""
    return _apply_row_security(
        addresses,
        "customer_id",
        grants,
        _get_customer_access_paths(addresses, policies),
    )


def visible_customers(
    customers: DataFrame, policies: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return the gold customers visible to each login and role, masked for that role."""
    access_paths = _get_customer_access_paths(customers, policies)
    visible_df = _apply_row_security(
        customers, "customer_id", grants, access_paths, ["user_name", "role_type"]
    )
    role = F.col("role_type")
    return mask_contacts(
        visible_df, F.when(role == "CUSTOMER", "OWNER").otherwise(role)
    )


def mask_contacts(customers: DataFrame, viewer: Column) -> DataFrame:
    """Mask SSN, email and phone by ``viewer`` type. Unknown types get nulls."""

    def mask_column(name: str) -> Column:
        value = F.col(name)
        cases = (
            F.when(viewer == viewer_type, rules[name](value))
            for viewer_type, rules in CONTACT_MASKS.items()
        )
        return F.coalesce(*cases)

    return customers.withColumns(
        {name: mask_column(name) for name in ("ssn", "email", "phone")}
    )


def _get_customer_access_paths(df: DataFrame, policies: DataFrame) -> DataFrame:
    customer_agents = policies.select("customer_id", "agent_id").distinct()
    return df.select("customer_id").join(customer_agents, "customer_id", "left")


def _apply_row_security(
    df: DataFrame,
    key: str,
    grants: DataFrame,
    access_paths: DataFrame,
    principal_columns: Sequence[str] = ("user_name",),
) -> DataFrame:
    """Return each row of ``df`` once per principal authorised to see it.

    ``access_paths`` maps each row key to the IDs that grant access to it. Access is resolved on
    keys alone, and the full rows are joined once. Manager grants are exploded across all hash
    buckets of the key, so they use the same equi-join without causing skew.
    """
    num_buckets = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    all_buckets = F.sequence(F.lit(0), F.lit(num_buckets - 1)).cast("array<string>")
    granted_ids = F.when(F.col("role_type") == "MANAGER", all_buckets).otherwise(
        F.array("mapped_id")
    )
    expanded_grants = grants.select(
        "user_name", "role_type", F.explode(granted_ids).alias("mapped_id")
    )

    id_by_role = {
        role: F.col(name)
        for role, name in ROLE_ID_COLUMNS.items()
        if name in access_paths.columns
    }
    id_by_role["MANAGER"] = F.pmod(F.hash(key), F.lit(num_buckets)).cast("string")
    role_id_pairs = F.explode(
        F.create_map(
            *(col for role in id_by_role for col in (F.lit(role), id_by_role[role]))
        )
    )
    row_acl = access_paths.select(key, role_id_pairs.alias("role_type", "mapped_id"))
    allowed_keys = row_acl.join(expanded_grants, ["role_type", "mapped_id"]).select(
        key, *principal_columns
    )
    return (
        allowed_keys.repartition(key)
        .distinct()
        .join(df, key)
        .select(*principal_columns, *df.columns)
    )
