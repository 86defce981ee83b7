"""Checks for quality issues that remain in the silver layer after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import is_blank, is_padded
from coverlake.layers import silver
from coverlake.operators import counting
from coverlake.schemas import LINEAGE

BAD_ZIP_SAMPLES = 10
VALID_SSN_SAMPLES = 3
INVALID_SSN_SAMPLES = 5


def policy_checks(policies: DataFrame) -> DataFrame:
    """Count quality issues in silver policy rows, returning ``check_name`` and ``cnt``."""
    checks = {
        "TOTAL_ROWS": F.lit(True),
        "NULL_POLICY_NUMBER": is_blank(F.col("policy_number")),
        "NULL_CUSTOMER_ID": is_blank(F.col("customer_id")),
        "SSN_STILL_BAD": ~F.col("is_ssn_valid"),
        "EMAIL_STILL_INVALID": ~F.col("is_email_valid"),
        "EMAIL_STILL_WHITESPACE": is_padded(F.col("email")),
        "PHONE_STILL_MISSING": ~F.col("is_phone_valid"),
        "ZIP_INVALID_COUNT": ~F.col("is_zip_valid"),
        "ZIP_NULL": F.isnull("zip"),
        "EFF_DATE_NULL": F.isnull("effective_date"),
        "EXP_DATE_NULL": F.isnull("expiration_date"),
        "PREMIUM_NULL": F.isnull("annual_premium"),
        "PREMIUM_NEGATIVE": F.col("annual_premium") < 0,
    }
    return counting.count_where(policies, checks)


def claim_checks(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Count quality issues in silver claim rows, returning ``check_name`` and ``cnt``.

    Duplicate rows are included in the counts.
    """
    checks = {
        "TOTAL_ROWS": F.lit(True),
        "NO_POLICY_LINK": ~F.col("has_policy_link"),
        "ZIP_INVALID_COUNT": ~F.col("is_zip_valid"),
        "INCIDENT_DATE_NULL": F.isnull("incident_date"),
        "INCURRED_NULL": F.isnull("total_incurred"),
        "PAID_NULL": F.isnull("total_paid"),
        "PAID_NEGATIVE": F.col("is_paid_negative"),
        "OVERPAID": F.col("is_overpaid"),
    }
    linked_claims = claims.filter("has_policy_link")
    return counting.union_by_name(
        counting.count_where(claims, checks),
        counting.count_orphans(
            linked_claims, policies, "policy_number", "ORPHAN_CLAIMS"
        ),
    )


def value_counts(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Count categorical values and the most frequent invalid ZIP codes after cleaning."""
    state_fields = {"STATE_VALUES_AFTER": F.col("state")}
    policy_fields = {
        "RENEWAL_VALUES": F.col("renewal_flag"),
        "PAY_FREQ_VALUES": F.col("payment_frequency"),
        "STATUS_VALUES": F.col("policy_status"),
    }
    zip_spec = {
        "ZIP_BAD_SAMPLES": (
            F.when(~F.col("is_zip_valid"), F.col("zip")),
            BAD_ZIP_SAMPLES,
        )
    }
    tables = {
        silver.POLICIES: (policies, state_fields | policy_fields),
        silver.CLAIMS: (claims, state_fields),
    }
    counts_by_table = {
        name: counting.value_counts(df, fields).union(
            counting.top_value_counts(df, zip_spec)
        )
        for name, (df, fields) in tables.items()
    }
    return counting.union_with_labels("table_name", counts_by_table)


def ssn_samples(policies: DataFrame) -> DataFrame:
    """Return the first few valid and invalid cleaned SSNs for spot-checking."""

    def get_sample(limit: int, *, valid: bool) -> DataFrame:
        ssns = policies.filter(F.col("is_ssn_valid") == valid).select("ssn", *LINEAGE)
        return ssns.orderBy(*LINEAGE).limit(limit)

    samples = {
        "SSN_SAMPLE_FIXED": get_sample(VALID_SSN_SAMPLES, valid=True),
        "SSN_SAMPLE_BAD": get_sample(INVALID_SSN_SAMPLES, valid=False),
    }
    return counting.union_with_labels("check_name", samples)
