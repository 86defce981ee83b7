"""The tolerant pipeline as a single batch job: load, profile, clean, normalise and verify."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlake.governance.audit import NIGHT_LOADER, AuditedWarehouse, Caller
from coverlake.layers import gold, silver, views
from coverlake.quality import integrity, raw_checks, silver_checks
from coverlake.runtime import Run, run_concurrently
from coverlake.sources.formats import TOLERANT_FORMATS
from coverlake.sources.intake import load_waiting_files
from coverlake.storage import Warehouse


def rebuild_gold(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    existing_dir: str | None = None,
    caller: Caller = NIGHT_LOADER,
) -> DataFrame:
    """Ingest pending files, then rebuild silver, gold and their reports from all raw rows.

    ``existing_dir`` may contain raw tables to start from. Each file is loaded only once and all
    other tables are overwritten, so the job is safe to rerun or resume. Returns ``policy_overview``.
    """
    warehouse = AuditedWarehouse(spark, output_dir, caller)
    raw_dfs = load_waiting_files(
        warehouse, landing_dir, existing_dir, *TOLERANT_FORMATS
    )
    run_concurrently(
        spark,
        partial(_build, warehouse, *raw_dfs),
        partial(_report_raw, warehouse, *raw_dfs),
    )
    return policy_overview(warehouse)


def policy_overview(warehouse: Warehouse) -> DataFrame:
    """Return each gold policy with its holder's email and zip, agency region and claim totals."""
    customers, addresses, agents, policies, claims = gold.read_all(warehouse)
    policies_with_totals = views.with_claim_totals(policies, claims, "total_paid")
    return views.with_parties(
        policies_with_totals, customers, addresses, agents
    ).select(
        "policy_number",
        "customer_id",
        "agent_id",
        "annual_premium",
        "email",
        "zip",
        "agency_region",
        "claim_count",
        "total_paid",
    )


def _build(
    warehouse: Warehouse, raw_policies: DataFrame, raw_claims: DataFrame
) -> None:
    run = Run.now()
    policies, claims = run_concurrently(
        warehouse.spark,
        partial(silver.refresh_policies, warehouse, raw_policies, run),
        partial(silver.refresh_claims, warehouse, raw_claims, run),
    )

    def build_and_verify_gold() -> None:
        gold.refresh_all(warehouse, policies, claims, run)
        integrity.verify_gold(warehouse)

    run_concurrently(
        warehouse.spark,
        build_and_verify_gold,
        partial(
            warehouse.store,
            gold.POLICY_QUARANTINE,
            gold.get_rejected_policies(policies),
            run.id,
        ),
        partial(
            warehouse.store,
            gold.CLAIM_QUARANTINE,
            gold.get_rejected_claims(claims),
            run.id,
        ),
        partial(_report_silver, warehouse, policies, claims),
    )


def _report_raw(warehouse: Warehouse, policies: DataFrame, claims: DataFrame) -> None:
    warehouse.report_all(
        {
            "raw_policy_checks": raw_checks.policy_checks(policies),
            "raw_claim_checks": raw_checks.claim_checks(claims, policies),
            "raw_value_counts": raw_checks.value_counts(policies, claims),
            "raw_bad_value_samples": raw_checks.bad_value_samples(policies, claims),
        }
    )


def _report_silver(
    warehouse: Warehouse, policies: DataFrame, claims: DataFrame
) -> None:
    warehouse.report_all(
        {
            "silver_policy_checks": silver_checks.policy_checks(policies),
            "silver_claim_checks": silver_checks.claim_checks(claims, policies),
            "silver_value_counts": silver_checks.value_counts(policies, claims),
            "silver_ssn_samples": silver_checks.ssn_samples(policies),
        }
    )
