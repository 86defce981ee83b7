"""Access-controlled reads over the raw tables and role mappings in ``input_dir``.

Given a ``user_name`` or ``role_name``, a job returns the rows visible to that principal (none if
it is unmapped). Otherwise it returns the rows visible to each principal, for access auditing.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake import period
from coverlake.analytics.live import Portfolio
from coverlake.governance import audit, logins, regions
from coverlake.layers import gold
from coverlake.layers.derived import Layers
from coverlake.plans import both_routes
from coverlake.plans.upserts import DEFAULT_RUNS, RunSchedule
from coverlake.runtime import Run, run_concurrently
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse
from coverlake.streaming.jobs import stream_raw_to_curated


def secured_policies(
    spark: SparkSession, input_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return gold policies by login: managers see all, agents and customers only their own."""
    layers = Layers(spark, input_dir)
    return logins.visible_policies(
        layers.gold(gold.POLICIES), _get_login_grants(layers, user_name)
    )


def secured_claims(
    spark: SparkSession, input_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return gold claims by login: agents see claims on their policies, customers their own."""
    layers = Layers(spark, input_dir)
    claims = layers.gold(gold.CLAIMS)
    policies = layers.gold(gold.POLICIES)
    return logins.visible_claims(claims, policies, _get_login_grants(layers, user_name))


def secured_customers(
    spark: SparkSession, input_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return gold customers by login and role, with SSN, email and phone masked for that role."""
    layers = Layers(spark, input_dir)
    customers = layers.gold(gold.CUSTOMERS)
    policies = layers.gold(gold.POLICIES)
    return logins.visible_customers(
        customers, policies, _get_login_grants(layers, user_name)
    )


def secured_addresses(
    spark: SparkSession, input_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return gold addresses by login: agents see their customers', customers their own."""
    layers = Layers(spark, input_dir)
    addresses = layers.gold(gold.ADDRESSES)
    policies = layers.gold(gold.POLICIES)
    return logins.visible_addresses(
        addresses, policies, _get_login_grants(layers, user_name)
    )


def secured_agents(
    spark: SparkSession, input_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return gold agents by login: agents see only their own row, customers see none."""
    layers = Layers(spark, input_dir)
    return logins.visible_agents(
        layers.gold(gold.AGENTS), _get_login_grants(layers, user_name)
    )


def masked_customer_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each gold customer's SSN, email and phone, masked for each viewer type."""
    viewer_types = F.explode(F.lit(list(logins.CONTACT_MASKS))).alias("viewer")
    customers = Layers(spark, input_dir).gold(gold.CUSTOMERS)
    contacts = customers.select("customer_id", viewer_types, "ssn", "email", "phone")
    return logins.mask_contacts(contacts, F.col("viewer"))


def region_secured_policies(
    spark: SparkSession, input_dir: str, role_name: str | None = None
) -> DataFrame:
    """Return the full policy view by role, filtered by region and masked for non-admin roles."""
    layers = Layers(spark, input_dir)
    policies = layers.policies_full.select(
        "policy_number",
        "customer_id",
        "customer_full_name",
        "ssn",
        "email",
        "phone",
        "policy_type",
        "annual_premium",
        "agent_id",
        "agency_region",
    )
    return regions.mask_contacts(
        regions.apply_row_security(policies, _get_role_grants(layers, role_name))
    )


def region_secured_claims(
    spark: SparkSession, input_dir: str, role_name: str | None = None
) -> DataFrame:
    """Return the full claim view by role, filtered by each claim's agency region."""
    layers = Layers(spark, input_dir)
    claims = layers.claims_full.select(
        "claim_id",
        "policy_number",
        "customer_id",
        "customer_full_name",
        "claim_type",
        "total_incurred",
        "total_paid",
        "severity_bucket",
        "agency_region",
    )
    return regions.apply_row_security(claims, _get_role_grants(layers, role_name))


def governed_agent_contact_quality(
    spark: SparkSession, input_dir: str, role_name: str | None = None
) -> DataFrame:
    """Compute the agent contact KPI per role. Row filters affect the results; masks don't."""
    layers = Layers(spark, input_dir)
    return regions.agent_contact_quality(
        layers.validated_policies, _get_role_grants(layers, role_name)
    )


def live_kpis_by_role(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    role_name: str | None = None,
    as_of: date = period.AS_OF,
) -> DataFrame:
    """Refresh the curated tables, then compute all eight KPIs over each role's visible rows."""
    warehouse = Warehouse(spark, output_dir)
    stream_raw_to_curated(spark, input_dir, warehouse.root)
    grants = _get_role_grants(Layers(spark, input_dir), role_name)
    roles = regions.get_roles(grants, role_name)
    providers = regions.get_tables_by_role(
        Portfolio.stored_in(warehouse), grants, roles, as_of, eager=True
    )
    kpi_names = [name for name in providers if name.startswith("kpi_")]
    kpi_dfs = (
        df.select("role_name", F.lit(name).alias("kpi"), *df.drop("role_name").columns)
        for name, df in zip(
            kpi_names,
            run_concurrently(spark, *map(providers.get, kpi_names)),
            strict=True,
        )
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), kpi_dfs)


def audit_log_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    caller: audit.Caller = audit.NIGHT_LOADER,
    executed_at: datetime = period.CLOSING_RUN,
) -> DataFrame:
    """Append raw table row counts to the warehouse's copy of the audit log and return the log."""
    warehouse = audit.AuditedWarehouse(spark, output_dir, caller, executed_at)
    _initialize_audit_log(warehouse, input_dir)
    tables = {name: read_input(spark, input_dir, name) for name in audit.RAW_TABLES}
    warehouse.record_loads(tables, Run.at(executed_at).id)
    return warehouse.read(audit.AUDIT_LOG)


def audit_loads_and_merges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    caller: audit.Caller = audit.NIGHT_LOADER,
    runs: RunSchedule = DEFAULT_RUNS,
) -> DataFrame:
    """Run initial and incremental loads through both pipelines and return the new audit entries."""
    base_warehouse = Warehouse(spark, output_dir)
    _initialize_audit_log(base_warehouse, input_dir)
    raw_tables = {
        name: read_for_parsing(spark, input_dir, name) for name in audit.RAW_TABLES
    }
    for run, filter_batch in ((runs.initial, runs.old), (runs.incremental, runs.new)):
        warehouse = audit.AuditedWarehouse(spark, base_warehouse.root, caller, run.time)
        batch = {name: filter_batch(df) for name, df in raw_tables.items()}
        both_routes.process_raw_batch(
            warehouse, batch, run, is_initial=run is runs.initial
        )
    existing_entries = read_input(spark, input_dir, audit.AUDIT_LOG)
    return base_warehouse.read(audit.AUDIT_LOG).join(
        existing_entries, "log_id", "left_anti"
    )


def audit_log_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise loads and merges with their failure counts and most recent errors."""
    return audit.summarize_log(read_input(spark, input_dir, audit.AUDIT_LOG))


def _initialize_audit_log(warehouse: Warehouse, input_dir: str) -> None:
    log_table = warehouse.table(audit.AUDIT_LOG)
    if not log_table.exists():
        log_table.append(
            read_input(warehouse.spark, input_dir, audit.AUDIT_LOG), "adopt"
        )


def _get_login_grants(layers: Layers, user_name: str | None) -> DataFrame:
    return logins.get_grants(layers.input("user_role_mapping"), user_name)


def _get_role_grants(layers: Layers, role_name: str | None) -> DataFrame:
    return regions.grants_of(layers.input("region_role_mapping"), role_name)
