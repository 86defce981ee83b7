"""Checks for known quality issues in raw data, used to decide which cleaning rules are needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import parsing, validators
from coverlake.functions.text import Rule, is_blank, is_padded, is_present, matches
from coverlake.operators import counting

BAD_ZIP_SAMPLES = 20
BAD_SSN_SAMPLES = 10

# The declared width of each raw policy column, in characters.
POLICY_WIDTHS = {
    "policy_number": 50,
    "customer_id": 50,
    "first_name": 100,
    "last_name": 100,
    "ssn": 20,
    "email": 255,
    "phone": 30,
    "address": 500,
    "city": 100,
    "state": 10,
    "zip": 20,
    "policy_type": 50,
    "effective_date": 20,
    "expiration_date": 20,
    "annual_premium": 30,
    "payment_frequency": 30,
    "renewal_flag": 10,
    "policy_status": 30,
    "marital_status": 30,
    "agent_id": 50,
    "agency_name": 200,
    "agency_region": 100,
}


def policy_checks(raw_policies: DataFrame) -> DataFrame:
    """Count quality issues in raw policy rows, returning ``check_name`` and ``cnt``."""
    email = F.col("email")
    premium = F.col("annual_premium")
    start = F.col("effective_date")
    end = F.col("expiration_date")
    row_checks = {
        "TOTAL_ROWS": F.lit(True),
        "NULL_POLICY_NUMBER": is_blank(F.col("policy_number")),
        "NULL_CUSTOMER_ID": is_blank(F.col("customer_id")),
        "SSN_BAD_FORMAT": _is_malformed("ssn", validators.is_ssn),
        "EMAIL_WHITESPACE": is_padded(email),
        "EMAIL_MISSING_OR_INVALID": ~validators.resembles_email(email),
        "PHONE_MISSING": is_blank(F.col("phone")),
        "CITY_WHITESPACE": is_padded(F.col("city")),
        "STATE_WHITESPACE": is_padded(F.col("state")),
        **_zip_checks(),
        **_date_separator_checks("effective_date"),
        **_date_separator_checks("expiration_date"),
        **_amount_checks("PREMIUM", premium),
        "PREMIUM_HAS_COMMA": premium.contains(","),
        "EXPIRY_BEFORE_EFFECTIVE": parsing.lenient_date(end)
        < parsing.lenient_date(start),
    }
    duplicate_keys = counting.find_duplicate_keys(raw_policies, "policy_number")
    return counting.union_by_name(
        counting.count_where(raw_policies, row_checks),
        counting.count_rows(duplicate_keys, "DUPLICATE_POLICY_NUMBER"),
    )


def claim_checks(raw_claims: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Count quality issues in raw claim rows, returning ``check_name`` and ``cnt``.

    Keys are compared without trimming.
    """
    incurred = F.col("total_incurred")
    paid = F.col("total_paid")
    row_checks = {
        "TOTAL_ROWS": F.lit(True),
        "NULL_CLAIM_ID": is_blank(F.col("claim_id")),
        "NULL_POLICY_NUMBER": is_blank(F.col("policy_number")),
        "NULL_CUSTOMER_ID": is_blank(F.col("customer_id")),
        **_zip_checks(),
        **_date_separator_checks("incident_date"),
        **_amount_checks("INCURRED", incurred),
        **_amount_checks("PAID", paid),
        "PAID_EXCEEDS_INCURRED": parsing.lenient_amount(paid)
        > parsing.lenient_amount(incurred),
    }
    linked_claims = raw_claims.filter(is_present(F.col("policy_number")))
    return counting.union_by_name(
        counting.count_where(raw_claims, row_checks),
        counting.count_rows(
            counting.find_duplicate_keys(raw_claims, "claim_id"), "DUPLICATE_CLAIM_ID"
        ),
        counting.count_orphans(
            linked_claims, raw_policies, "policy_number", "ORPHAN_CLAIMS"
        ),
    )


def value_counts(raw_policies: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Count each distinct raw value of the categorical columns. Only ``state`` is trimmed."""
    policy_fields = {
        "RENEWAL_FLAG_VALUES": F.col("renewal_flag"),
        "POLICY_TYPE_VALUES": F.col("policy_type"),
        "POLICY_STATUS_VALUES": F.col("policy_status"),
        "PAYMENT_FREQ_VALUES": F.col("payment_frequency"),
        "MARITAL_STATUS_VALUES": F.col("marital_status"),
        "AGENCY_REGION_VALUES": F.col("agency_region"),
        "STATE_VALUES": F.trim("state"),
    }
    claim_fields = {
        "STATUS_VALUES": F.col("status"),
        "CLAIM_TYPE_VALUES": F.col("claim_type"),
        "CHANNEL_VALUES": F.col("report_channel"),
        "STATE_VALUES": F.trim("state"),
    }
    counts_by_table = {
        "raw_policies": counting.value_counts(raw_policies, policy_fields),
        "raw_claims": counting.value_counts(raw_claims, claim_fields),
    }
    return counting.union_with_labels("table_name", counts_by_table)


def bad_value_samples(raw_policies: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Return the most frequent malformed ZIP codes (trimmed) and SSNs (untrimmed)."""
    bad_zip = F.when(_is_malformed("zip", validators.is_postcode), F.trim("zip"))
    bad_ssn = F.when(_is_malformed("ssn", validators.is_ssn), F.col("ssn"))
    zip_spec = {"BAD_ZIP_SAMPLES": (bad_zip, BAD_ZIP_SAMPLES)}
    ssn_spec = {"BAD_SSN_SAMPLES": (bad_ssn, BAD_SSN_SAMPLES)}
    samples_by_table = {
        "raw_policies": counting.top_value_counts(raw_policies, zip_spec | ssn_spec),
        "raw_claims": counting.top_value_counts(raw_claims, zip_spec),
    }
    return counting.union_with_labels("table_name", samples_by_table)


def _is_malformed(name: str, is_well_formed: Rule) -> Column:
    return is_present(F.col(name)) & ~is_well_formed(F.trim(name))


def _zip_checks() -> dict[str, Column]:
    return {
        "ZIP_MISSING": is_blank(F.col("zip")),
        "ZIP_NON_NUMERIC": _is_malformed(
            "zip", lambda column: matches(column, "[0-9]+")
        ),
    }


def _date_separator_checks(name: str) -> dict[str, Column]:
    return {
        f"{name.upper()}_SLASH": F.col(name).contains("/"),
        f"{name.upper()}_DASH": F.col(name).contains("-"),
    }


def _amount_checks(label: str, amount: Column) -> dict[str, Column]:
    return {
        f"{label}_MISSING": is_blank(amount),
        f"{label}_NEGATIVE": amount.startswith("-"),
    }
