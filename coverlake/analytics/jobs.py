"""KPI, feature and model jobs that run on the raw tables in ``input_dir``.

Jobs that accept ``output_dir`` write to that warehouse, or to a temporary directory if omitted.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlake.analytics import kpis, modelling
from coverlake.layers import curated, gold, silver
from coverlake.layers.derived import Layers
from coverlake.period import AS_OF
from coverlake.runtime import run_concurrently, materialize
from coverlake.sources import landing, loader
from coverlake.sources.formats import CLAIM_JSON_COLUMNS
from coverlake.sources.inputs import read_for_parsing
from coverlake.storage import Warehouse


def kpi_agent_contact_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each agent's customers with an invalid email, phone or zip code."""
    return kpis.agent_contact_quality(Layers(spark, input_dir).validated_policies)


def kpi_policy_validation_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank states by the number of policies with invalid dates or premiums."""
    return kpis.policy_validation_by_state(Layers(spark, input_dir).validated_policies)


def kpi_policy_claim_matching(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count claims by policy match status and write the unmatched claims to the warehouse."""
    layers = Layers(spark, input_dir)
    claims, policies = run_concurrently(
        spark,
        partial(
            materialize,
            layers.curated_claims["claim_id", "policy_number", "total_paid"],
        ),
        partial(
            materialize, layers.validated_policies["policy_number", "is_valid_record"]
        ),
    )
    Warehouse(spark, output_dir).store(
        "unmatched_claims", kpis.find_unmatched_claims(claims, policies)
    )
    return kpis.policy_claim_matching(claims, policies)


def unmatched_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return curated claims with no policy number, an unknown policy or an invalid policy."""
    layers = Layers(spark, input_dir)
    return kpis.find_unmatched_claims(layers.curated_claims, layers.validated_policies)


def kpi_city_premium_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each city's average premium with the state and portfolio averages."""
    return kpis.city_premium_benchmark(
        *_get_policies_and_addresses(Layers(spark, input_dir))
    )


def kpi_top_cities_claim_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the cities in each state by total and average claim payout."""
    layers = Layers(spark, input_dir)
    return kpis.top_cities_claim_severity(
        layers.curated_claims, *_get_policies_and_addresses(layers)
    )


def kpi_cross_sell_penetration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag customers with multiple policy types, such as auto and home, and compute their share."""
    return kpis.cross_sell_penetration(Layers(spark, input_dir).curated_policies)


def kpi_onboarding_attachment(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare time to first claim between new and existing customers."""
    layers = Layers(spark, input_dir)
    return kpis.onboarding_attachment(
        layers.curated_policies, layers.curated_claims, as_of
    )


def kpi_policy_only_claim_only(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify policy numbers by whether they appear in policies, claims or both."""
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)
    presence_df = kpis.policy_only_claim_only(
        layers.curated_policies, layers.curated_claims
    )
    stored_df = warehouse.store("kpi_policy_only_claim_only", presence_df)
    warehouse.report("policy_presence_counts", kpis.count_by_presence(stored_df))
    return stored_df


def customer_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write the customer feature table of policy holdings and claim behaviour."""
    return _build_models(spark, input_dir, output_dir, as_of).store_features()


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cluster customers into five segments by policy holdings and claim behaviour."""
    return _build_models(spark, input_dir, output_dir, as_of).train_segments()


def claim_propensity_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a classifier to predict whether a policy has a claim, and score every policy."""
    return _build_models(spark, input_dir, output_dir, as_of).train_propensity()


def claim_severity_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a claim cost model on first notice of loss (FNOL) features, and score every claim."""
    return _build_models(spark, input_dir, output_dir).train_severity()


def score_waiting_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the cost of claims in the landing files before they are loaded into the gold table.

    Uses the severity model stored in the warehouse, training one first only if none exists.
    """
    models = _build_models(spark, input_dir, output_dir)
    if not models.warehouse.table(modelling.SEVERITY_WEIGHTS).exists():
        models.train_severity()
    lines_df = read_for_parsing(spark, input_dir, "claim_file_lines")
    raw_df = loader.raw_rows(
        landing.filter_first_landings(CLAIM_JSON_COLUMNS.parse(lines_df), lines_df)
    )
    return models.score_claims(
        gold.CLAIMS.rows(silver.clean_claims(materialize(raw_df)))
    )


def _get_policies_and_addresses(layers: Layers) -> list[DataFrame]:
    return layers.curated_together(
        curated.POLICIES, curated.ADDRESSES, fields=("state", "city")
    )


def _build_models(
    spark: SparkSession, input_dir: str, output_dir: str | None, as_of: date = AS_OF
) -> modelling.Models:
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)
    return modelling.Models(
        warehouse, layers.gold, layers.gold_policies_with_parties, as_of
    )
