"""Row count and foreign key checks for business tables, since Parquet does not enforce keys."""

from functools import partial

from pyspark.sql import DataFrame

from coverlake.layers import curated, gold
from coverlake.layers.entity import Entity
from coverlake.operators.counting import count_orphans, count_rows, union_by_name
from coverlake.runtime import run_concurrently
from coverlake.storage import Warehouse

SAMPLE_ROWS = 3


def verify_gold(warehouse: Warehouse) -> DataFrame:
    """Check the stored gold tables and report the results, plus sample customers and claims."""
    tables = {entity.table: warehouse.read(entity.table) for entity in gold.ENTITIES}
    customers, addresses, agents, policies, claims = tables.values()
    checks = union_by_name(
        *(count_rows(df, name.upper()) for name, df in tables.items()),
        count_orphans(policies, customers, "customer_id", "orphan_policies_customer"),
        count_orphans(policies, agents, "agent_id", "orphan_policies_agent"),
        count_orphans(addresses, customers, "customer_id", "orphan_addresses"),
        count_orphans(
            claims, policies, "policy_number", "claims_orphan", "claims_with_policy"
        ),
    )

    def report_sample(entity: Entity) -> None:
        sample_df = tables[entity.table].orderBy(entity.key).limit(SAMPLE_ROWS)
        warehouse.report(f"{entity.table}_sample", sample_df)

    report_df, *_ = run_concurrently(
        warehouse.spark,
        partial(warehouse.report, "gold_integrity_checks", checks),
        partial(report_sample, gold.CUSTOMERS),
        partial(report_sample, gold.CLAIMS),
    )
    return report_df


def verify_curated(warehouse: Warehouse) -> DataFrame:
    """Check the stored curated tables and report the results. Optional foreign keys may be null."""
    tables = {entity.table: warehouse.read(entity.table) for entity in curated.ENTITIES}
    customers, addresses, agents, policies, claims = tables.values()
    policies_with_agent = policies.dropna(subset="agent_id")
    claims_with_customer = claims.dropna(subset="customer_id")
    checks = union_by_name(
        *(count_rows(df, name.removeprefix("curated_")) for name, df in tables.items()),
        count_orphans(
            policies, customers, "customer_id", "orphan_policies (no customer)"
        ),
        count_orphans(
            policies_with_agent, agents, "agent_id", "orphan_policies (no agent)"
        ),
        count_orphans(
            addresses, customers, "customer_id", "orphan_addresses (no customer)"
        ),
        count_orphans(claims, policies, "policy_number", "orphan_claims (no policy)"),
        count_orphans(
            claims_with_customer,
            customers,
            "customer_id",
            "orphan_claims (no customer)",
        ),
    )
    return warehouse.report("curated_integrity_checks", checks)
