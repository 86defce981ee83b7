"""Data quality reports for the raw tables in ``input_dir`` and their downstream layers.

Jobs that accept ``output_dir`` write to the warehouse there, or to a scratch directory by default.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.layers import curated, gold, silver, validated
from coverlake.layers.derived import Layers
from coverlake.operators.counting import union_with_labels, find_duplicate_keys
from coverlake.operators.dedup import deduplicate_with_counts
from coverlake.quality import (
    anomalies,
    duplicates,
    integrity,
    lineage,
    profiling,
    raw_checks,
    silver_checks,
    validation,
)
from coverlake.runtime import Run, run_concurrently, materialize
from coverlake.schemas import CLAIM_FIELDS, POLICY_FIELDS
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse

PROFILED_TABLES = ("raw_policies", "raw_claims", "audit_log")


def raw_policy_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count known quality issues in raw policy rows."""
    return raw_checks.policy_checks(read_input(spark, input_dir, "raw_policies"))


def raw_claim_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count known quality issues in raw claim rows, including overpayments and orphans."""
    read_table = partial(read_input, spark, input_dir)
    return raw_checks.claim_checks(read_table("raw_claims"), read_table("raw_policies"))


def raw_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each distinct raw value of the categorical policy and claim columns."""
    read_table = partial(read_input, spark, input_dir)
    return raw_checks.value_counts(read_table("raw_policies"), read_table("raw_claims"))


def raw_bad_value_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most frequent malformed ZIP codes and SSNs in the raw tables."""
    read_table = partial(read_input, spark, input_dir)
    return raw_checks.bad_value_samples(
        read_table("raw_policies"), read_table("raw_claims")
    )


def column_length_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count raw policy values that exceed their column's declared width."""
    raw_df = read_input(spark, input_dir, "raw_policies")
    return profiling.width_violations(raw_df, raw_checks.POLICY_WIDTHS)


def column_null_profile(
    spark: SparkSession, input_dir: str, tables: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Profile missing values in every column of ``tables``, regardless of schema."""
    profiles = {
        name: profiling.null_profile(read_input(spark, input_dir, name))
        for name in tables
    }
    return union_with_labels("table_name", profiles)


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every business column of the raw tables."""
    profiles = {
        name: profiling.approximate_cardinality(
            read_input(spark, input_dir, name), fields
        )
        for name, fields in (
            ("raw_policies", POLICY_FIELDS),
            ("raw_claims", CLAIM_FIELDS),
        )
    }
    return union_with_labels("table_name", profiles)


def silver_policy_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count quality issues remaining in cleaned policy rows, and report a sample of their SSNs."""
    Warehouse(spark, output_dir).report(
        "silver_ssn_samples", silver_ssn_samples(spark, input_dir)
    )
    return silver_checks.policy_checks(Layers(spark, input_dir).silver_policies)


def silver_ssn_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first three valid and five invalid cleaned SSNs for spot-checking."""
    return silver_checks.ssn_samples(Layers(spark, input_dir).silver_policies)


def silver_claim_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count quality issues and orphans remaining in cleaned claim rows."""
    layers = Layers(spark, input_dir)
    return silver_checks.claim_checks(layers.cleaned_claims, layers.silver_policies)


def silver_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count categorical values and the most frequent invalid ZIP codes after cleaning."""
    layers = Layers(spark, input_dir)
    return silver_checks.value_counts(layers.silver_policies, layers.cleaned_claims)


def gold_integrity_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the gold tables, then check row counts and foreign keys in the stored data."""
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)
    gold.refresh_all(
        warehouse, layers.silver_policies, layers.cleaned_claims, Run.now()
    )
    return integrity.verify_gold(warehouse)


def curated_integrity_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the curated tables, then check row counts and foreign keys in the stored data."""
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)
    policies, claims = run_concurrently(
        spark,
        partial(materialize, curated.filter_valid(layers.validated_policies)),
        partial(materialize, curated.filter_valid(layers.judged_claims)),
    )
    curated.upsert_all(warehouse, policies, claims, Run.now())
    return integrity.verify_curated(warehouse)


def validation_error_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the validation errors that exclude policies and claims from the curated layer."""
    layers = Layers(spark, input_dir)
    summaries = {
        validated.POLICIES: validation.error_summary(layers.validated_policies),
        validated.CLAIMS: validation.error_summary(layers.judged_claims),
    }
    return union_with_labels("table_name", summaries)


def source_file_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count quarantined, replaced, invalid and curated rows per source file."""
    policies = read_input(spark, input_dir, "raw_policies")
    flattened_df = validated.flatten(
        read_for_parsing(spark, input_dir, "raw_claim_documents")
    )
    claims = materialize(flattened_df.drop("raw_data"))
    outcomes = {
        "raw_policies": lineage.count_curated_outcomes(
            policies, validated.missing_policy_key(), validated.policies
        ),
        "raw_claim_documents": lineage.count_curated_outcomes(
            claims, validated.missing_claim_key(), validated.claims
        ),
    }
    return union_with_labels("table_name", outcomes)


def gold_file_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows per source file that were quarantined, replaced or loaded into gold."""
    layers = Layers(spark, input_dir)
    cleaned_claims = materialize(
        layers.cleaned_claims.select(*gold.CLAIM_SELECTION_COLUMNS)
    )
    policies = layers.silver_policies
    claims = silver.mark_duplicates(cleaned_claims)
    outcomes = {
        "raw_policies": lineage.count_gold_outcomes(
            policies, gold.policy_rejection_reason(), gold.POLICIES
        ),
        "raw_claims": lineage.count_gold_outcomes(
            claims, gold.claim_rejection_reason(), gold.CLAIMS
        ),
    }
    return union_with_labels("table_name", outcomes)


def duplicate_claim_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate claim IDs before and after cleaning."""
    layers = Layers(spark, input_dir)
    duplicates_by_layer = {
        "RAW": find_duplicate_keys(layers.input("raw_claims"), "claim_id"),
        "SILVER": find_duplicate_keys(layers.cleaned_claims, "claim_id"),
    }
    return union_with_labels("layer", duplicates_by_layer)


def flag_repeat_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag all but the first occurrence of each claim as duplicates, even within a single load."""
    return duplicates.number_claim_occurrences(Layers(spark, input_dir).cleaned_claims)


def remove_repeated_policy_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate policy rows on all business columns, keeping each distinct version."""
    return deduplicate_with_counts(
        read_input(spark, input_dir, "raw_policies"), POLICY_FIELDS
    )


def duplicate_customer_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group customer IDs that belong to the same person, based on shared SSNs and emails."""
    return duplicates.group_linked_customers(Layers(spark, input_dir).silver_policies)


def claim_amount_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find gold claims whose incurred amount is an outlier for their claim type."""
    claims = Layers(spark, input_dir).gold(gold.CLAIMS)
    amounts = materialize(claims.select("claim_id", "claim_type", "total_incurred"))
    return anomalies.find_outliers(amounts, "claim_type", "total_incurred")


def approx_claim_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the incurred amount per claim type."""
    claims = Layers(spark, input_dir).gold(gold.CLAIMS)
    return anomalies.approximate_quantiles(
        claims, "claim_type", "total_incurred"
    ).select(
        "claim_type",
        "pct",
        F.col("value_count").alias("claim_count"),
        F.col("approx_value").alias("approx_amount"),
    )
