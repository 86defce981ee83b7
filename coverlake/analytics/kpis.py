"""Transformations for the eight KPIs.

The first two measure data quality, so they read the validated policies; the others read the
curated tables. Claims are pre-aggregated by key, so a fleet policy with a large share of all
claims does not skew the joins. Window functions only run on one row per city or state.

``per`` lists extra grouping columns, and a KPI is computed separately for each group. These
columns must be non-null and present in both the policies and the claims.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions.measures import money_or_zero, ratio, rounded_quotient, total
from coverlake.functions.text import first_matching_label, is_blank, is_present, is_true
from coverlake.operators.dedup import latest_per_key
from coverlake.operators.joins import lookup_join
from coverlake.runtime import materialize

# A customer counts as new for this long after their first policy's effective date.
NEW_CUSTOMER_PERIOD = timedelta(days=365)

# The only claim columns required by the eight KPIs.
CLAIM_COLUMNS = ("policy_number", "customer_id", "fnol_datetime", "total_paid")


def agent_contact_quality(
    validated_policies: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count each agent's customers with an invalid email, phone or zip code.

    Uses each customer's latest policy with that agent.
    """
    agent_policies_df = validated_policies.filter(is_present(F.col("agent_id")))
    invalid_email, invalid_phone, invalid_zip = (
        ~F.col(f"is_valid_{name}") for name in ("email", "phone", "zip")
    )
    return (
        latest_per_key(agent_policies_df, [*per, "agent_id", "customer_id"])
        .groupBy(*per, "agent_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if(invalid_email).alias("invalid_email"),
            F.count_if(invalid_phone).alias("invalid_phone"),
            F.count_if(invalid_zip).alias("invalid_zip"),
            F.count_if(invalid_email | invalid_phone | invalid_zip).alias(
                "invalid_any"
            ),
        )
        .withColumn(
            "invalid_share", ratio(F.col("invalid_any"), F.col("customer_count"))
        )
    )


def policy_validation_by_state(
    validated_policies: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Rank states by the number of policies with invalid or unparseable dates or premiums."""
    invalid_dates = ~is_true(F.col("is_valid_dates"))
    invalid_premium = ~is_true(F.col("is_valid_premium"))
    state_counts_df = validated_policies.groupBy(*per, "state").agg(
        F.count("*").alias("policy_count"),
        F.count_if(invalid_dates).alias("bad_dates"),
        F.count_if(invalid_premium).alias("bad_premium"),
        F.count_if(invalid_dates | invalid_premium).alias("invalid_policies"),
    )
    rank_window = Window.partitionBy(*per).orderBy(F.desc("invalid_policies"))
    return state_counts_df.withColumns(
        {
            "invalid_share": ratio(F.col("invalid_policies"), F.col("policy_count")),
            "state_rank": F.rank().over(rank_window),
        }
    )


def policy_claim_matching(
    claims: DataFrame, validated_policies: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Summarise curated claims by policy match status, in one row per ``per`` group."""
    classified_df = _classify(
        _aggregate_claims_by_policy(claims, per), validated_policies, per
    )
    match_class_col = F.col("match_class")
    claim_count = F.col("claim_count")

    def count_claims(match_class: str) -> Column:
        return F.zeroifnull(F.sum(F.when(match_class_col == match_class, claim_count)))

    return classified_df.groupBy(*per).agg(
        F.zeroifnull(F.sum(claim_count)).alias("claim_count"),
        count_claims("MATCHED").alias("matched_claims"),
        count_claims("INVALID_POLICY").alias("invalid_policy"),
        count_claims("UNKNOWN_POLICY").alias("unknown_policy"),
        count_claims("NO_POLICY_NUMBER").alias("no_policy_number"),
        ratio(count_claims("MATCHED"), F.sum(claim_count)).alias("match_share"),
        total(F.when(match_class_col != "MATCHED", F.col("total_paid"))).alias(
            "unmatched_paid"
        ),
    )


def find_unmatched_claims(
    claims: DataFrame, validated_policies: DataFrame
) -> DataFrame:
    """Return curated claims that have no matching curated policy, with their ``match_class``."""
    projected_df = claims.select("claim_id", "policy_number", "total_paid")
    return _classify(projected_df, validated_policies).filter(
        F.col("match_class") != "MATCHED"
    )


def city_premium_benchmark(
    policies: DataFrame, addresses: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compare each city's average premium per policy with the state and portfolio averages."""
    city_totals_df = materialize(
        _join_policyholder_address(policies, addresses)
        .groupBy(*per, "state", "city")
        .agg(
            F.count("*").alias("policy_count"), F.sum("annual_premium").alias("premium")
        )
    )
    total_premium = F.sum("premium")
    policy_count = F.sum("policy_count")
    state_window = Window.partitionBy(*per, "state")
    averages_df = _with_overall_metric(
        city_totals_df, "overall_avg", ratio(total_premium, policy_count), per
    ).select(
        *per,
        "state",
        "city",
        "policy_count",
        ratio(F.col("premium"), F.col("policy_count")).alias("city_avg"),
        ratio(total_premium.over(state_window), policy_count.over(state_window)).alias(
            "state_avg"
        ),
        "overall_avg",
    )
    return averages_df.withColumns(
        {
            "index_to_state": ratio(F.col("city_avg"), F.col("state_avg")),
            "index_to_overall": ratio(F.col("city_avg"), F.col("overall_avg")),
        }
    )


def top_cities_claim_severity(
    claims: DataFrame,
    policies: DataFrame,
    addresses: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute total and average payout by policyholder city, and rank cities within each state."""
    policy_claims_df = _aggregate_claims_by_policy(claims, per).join(
        policies, [*per, "policy_number"]
    )
    city_payouts_df = (
        _join_policyholder_address(policy_claims_df, addresses)
        .groupBy(*per, "state", "city")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("total_paid").alias("total_paid"),
        )
        .withColumn(
            "avg_paid",
            rounded_quotient(F.col("total_paid"), F.col("claim_count"), 14, 2),
        )
    )
    state_window = Window.partitionBy(*per, "state")
    return city_payouts_df.withColumns(
        {
            "total_rank": F.rank().over(state_window.orderBy(F.desc("total_paid"))),
            "avg_rank": F.rank().over(state_window.orderBy(F.desc("avg_paid"))),
        }
    )


def cross_sell_penetration(policies: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Summarise policy types per customer and add the share of customers with multiple types."""
    policy_type = F.col("policy_type")
    holdings_df = materialize(
        policies.groupBy(*per, "customer_id", policy_type)
        .count()
        .groupBy(*per, "customer_id")
        .agg(
            F.sum("count").alias("policy_count"),
            F.count_if(is_present(policy_type)).alias("type_count"),
            F.bool_or(policy_type.eqNullSafe("AUTO")).alias("has_auto"),
            F.bool_or(policy_type.eqNullSafe("HOME")).alias("has_home"),
        )
    )
    is_cross_sold = F.col("type_count") >= 2
    has_auto_and_home = F.col("has_auto") & F.col("has_home")
    flagged_df = holdings_df.withColumns(
        {"has_auto_and_home": has_auto_and_home, "is_cross_sold": is_cross_sold}
    )
    return _with_overall_metric(
        flagged_df, "portfolio_penetration", F.avg(is_cross_sold.cast("int")), per
    )


def onboarding_attachment(
    policies: DataFrame, claims: DataFrame, as_of: date, per: Sequence[str] = ()
) -> DataFrame:
    """Compute days from first policy to first claim per customer, with cohort-level metrics."""
    key_cols = [*per, "customer_id"]
    onboarding_df = policies.groupBy(key_cols).agg(
        F.min("effective_date").alias("onboarding_date")
    )
    claim_dates_df = claims.select(
        *key_cols, F.to_date("fnol_datetime").alias("day")
    ).distinct()
    onboarding_date = F.col("onboarding_date")
    cohort = F.when(
        onboarding_date >= F.lit(as_of - NEW_CUSTOMER_PERIOD), "NEW"
    ).otherwise("EXISTING")
    customers_df = materialize(
        onboarding_df.join(claim_dates_df, key_cols, "left")
        .groupBy(*key_cols, onboarding_date)
        .agg(
            F.min(F.when(F.col("day") >= onboarding_date, F.col("day"))).alias(
                "first_claim_date"
            )
        )
        .withColumn(
            "days_to_first_claim", F.datediff("first_claim_date", onboarding_date)
        )
        .withColumn("cohort", cohort)
    )
    cohort_metrics_df = customers_df.groupBy(*per, "cohort").agg(
        F.avg("days_to_first_claim").alias("cohort_avg_days"),
        ratio(F.count("first_claim_date"), F.count("*")).alias("cohort_claim_share"),
    )
    return lookup_join(
        customers_df, F.broadcast(cohort_metrics_df), "cohort", within=per
    )


def policy_only_claim_only(
    policies: DataFrame, claims: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Classify policy numbers by whether they appear in policies, claims or both."""
    join_keys = [*per, "policy_number"]
    claim_totals_df = _aggregate_claims_by_policy(
        claims.filter(is_present(F.col("policy_number"))), per
    )
    policy_premiums_df = policies.select(
        *join_keys, "annual_premium", F.lit(True).alias("is_policy")
    )
    presence = first_matching_label(
        {
            "CLAIM_ONLY": F.isnull("is_policy"),
            "POLICY_ONLY": F.isnull("claim_count"),
            "BOTH": F.lit(True),
        }
    )
    return policy_premiums_df.join(claim_totals_df, join_keys, "full").select(
        *join_keys,
        presence.alias("presence"),
        "annual_premium",
        F.zeroifnull("claim_count").alias("claim_count"),
        money_or_zero("total_paid").alias("total_paid"),
    )


def count_by_presence(presence_df: DataFrame) -> DataFrame:
    """Count the rows returned by ``policy_only_claim_only`` for each ``presence`` value."""
    return presence_df.groupBy("presence").agg(F.count("*").alias("policy_numbers"))


def _with_overall_metric(
    df: DataFrame, name: str, agg_expr: Column, per: Sequence[str]
) -> DataFrame:
    """Add ``agg_expr`` as column ``name``, computed over each ``per`` group or all of ``df``."""
    overall_df = df.groupBy(*per).agg(agg_expr.alias(name))
    if not per:
        return df.withColumn(name, overall_df.scalar())
    return df.join(materialize(overall_df), list(per))


def _aggregate_claims_by_policy(claims: DataFrame, per: Sequence[str]) -> DataFrame:
    return claims.groupBy(*per, "policy_number").agg(
        F.count("*").alias("claim_count"), F.sum("total_paid").alias("total_paid")
    )


def _join_policyholder_address(policies: DataFrame, addresses: DataFrame) -> DataFrame:
    return lookup_join(
        policies, addresses.select("customer_id", "state", "city"), "customer_id"
    )


def _classify(
    df: DataFrame, validated_policies: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    policy_validity_df = validated_policies.select(
        *per, "policy_number", is_true(F.col("is_valid_record")).alias("is_curated")
    )
    match_class = first_matching_label(
        {
            "NO_POLICY_NUMBER": is_blank(F.col("policy_number")),
            "MATCHED": F.col("is_curated"),
            "INVALID_POLICY": ~F.col("is_curated"),
            "UNKNOWN_POLICY": F.lit(True),
        }
    )
    return lookup_join(df, policy_validity_df, "policy_number", within=per).select(
        *df.columns, match_class.alias("match_class")
    )
