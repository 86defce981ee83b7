"""The silver layer: every raw row is trimmed, repaired, cast and flagged. No rows are dropped.

Cleaning is row-level, so the same functions work for batch and streaming. Amounts are stored
twice: as doubles, which handle any magnitude, and as ``<amount>_rounded``, rounded to cents from
the source string and null if too large for the gold tables.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import parsing, repairs, text, validators
from coverlake.operators.joins import lookup_join
from coverlake.runtime import Run
from coverlake.schemas import CLAIM_FIELDS, LINEAGE, POLICY_FIELDS
from coverlake.storage import Warehouse

POLICIES = "silver_policies"
CLAIMS = "silver_claims"

ROUNDED_AMOUNT = "decimal(12,2)"

POLICY_FLAGS = (
    "is_zip_valid",
    "is_premium_valid",
    "is_email_valid",
    "is_ssn_valid",
    "is_phone_valid",
)
CLAIM_FLAGS = (
    "is_zip_valid",
    "has_policy_link",
    "is_paid_negative",
    "is_overpaid",
    "is_duplicate",
)
POLICY_COLUMNS = (*POLICY_FIELDS, *POLICY_FLAGS, *LINEAGE)
CLAIM_COLUMNS = (*CLAIM_FIELDS, *CLAIM_FLAGS, *LINEAGE)

# Fields without a rule are only trimmed.
POLICY_RULES = {
    "ssn": repairs.hyphenate_ssn,
    "email": repairs.repair_email,
    "phone": text.blank_to_null,
    "state": repairs.expand_state,
    "zip": repairs.repair_postcode,
    "policy_type": text.upper_code,
    "effective_date": parsing.lenient_date,
    "expiration_date": parsing.lenient_date,
    "annual_premium": parsing.lenient_amount,
    "payment_frequency": text.upper_code,
    "renewal_flag": text.upper_code,
    "policy_status": text.upper_code,
    "marital_status": text.proper_case,
}
CLAIM_RULES = {
    "policy_number": text.blank_to_null,
    "customer_id": text.blank_to_null,
    "state": repairs.expand_state,
    "zip": repairs.repair_postcode,
    "claim_type": text.upper_code,
    "incident_date": parsing.lenient_date,
    "fnol_datetime": parsing.wall_clock,
    "status": text.upper_code,
    "report_channel": text.lower_code,
    "total_incurred": parsing.lenient_amount,
    "total_paid": parsing.lenient_amount,
}


def clean_policies(raw: DataFrame) -> DataFrame:
    """Return one cleaned and flagged row per raw policy row.

    ``is_premium_valid`` is false only for a blank or negative premium; non-numeric text
    produces a null ``annual_premium`` with the flag still true.
    """
    fields, flags = _policy_expressions()
    cleaned = raw.select(*fields, *LINEAGE).withColumns(flags)
    return cleaned.select(*POLICY_COLUMNS, "annual_premium_rounded")


def clean_claims(raw: DataFrame) -> DataFrame:
    """Return one cleaned and flagged row per raw claim row, without marking duplicates.

    The payment flags use the signed amount; ``total_paid`` is returned as an absolute value.
    """
    fields, flags = _claim_expressions()
    cleaned = raw.select(*fields, *LINEAGE).withColumns(flags)
    return cleaned.select(
        *CLAIM_COLUMNS, "total_incurred_rounded", "total_paid_rounded"
    )


def mark_duplicates(claims: DataFrame) -> DataFrame:
    """Set ``is_duplicate`` on each row whose ``claim_id`` appeared in an earlier load.

    First load times are aggregated and joined back, as a window would send all rows for an ID
    to a single task.
    """
    reloaded = (
        claims.groupBy("claim_id")
        .agg(
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
        .filter(F.col("first_load") < F.col("last_load"))
    )
    is_later_load = text.is_true(F.col("_loaded_at") > F.col("first_load"))
    flagged = lookup_join(claims, reloaded, "claim_id").withColumn(
        "is_duplicate", is_later_load
    )
    return flagged.select(claims.columns)


def stamp(cleaned: DataFrame, run: Run) -> DataFrame:
    """Add the run timestamp as the ``cleaned_at`` audit column."""
    return cleaned.withColumn("cleaned_at", run.stamp)


def refresh_policies(warehouse: Warehouse, raw: DataFrame, run: Run) -> DataFrame:
    """Clean ``raw``, then overwrite and return the silver policy table."""
    return warehouse.store(POLICIES, stamp(clean_policies(raw), run), run.id)


def refresh_claims(warehouse: Warehouse, raw: DataFrame, run: Run) -> DataFrame:
    """Clean ``raw`` and mark duplicates, then overwrite and return the silver claim table."""
    return warehouse.store(
        CLAIMS, stamp(mark_duplicates(clean_claims(raw)), run), run.id
    )


@cache
def _policy_expressions() -> tuple[list[Column], dict[str, Column]]:
    """Return the expressions applied to raw policy rows and those applied after cleaning."""
    premium = F.col("annual_premium")
    fields = [
        *text.apply_rules(POLICY_FIELDS, POLICY_RULES, F.trim),
        _parse_rounded_amount("annual_premium"),
        text.is_present(premium).alias("has_premium"),
    ]
    flags = {
        "is_zip_valid": validators.is_postcode(F.col("zip")),
        "is_premium_valid": F.col("has_premium") & ~text.is_true(premium < 0),
        "is_email_valid": validators.resembles_email(F.col("email")),
        "is_ssn_valid": validators.is_ssn(F.col("ssn")),
        "is_phone_valid": F.col("phone").isNotNull(),
    }
    return fields, flags


@cache
def _claim_expressions() -> tuple[list[Column], dict[str, Column]]:
    """Return the expressions applied to raw claim rows and those applied after cleaning."""
    paid = F.col("total_paid")
    fields = [
        *text.apply_rules(CLAIM_FIELDS, CLAIM_RULES, F.trim),
        _parse_rounded_amount("total_incurred"),
        _parse_rounded_amount("total_paid"),
    ]
    flags = {
        "is_zip_valid": validators.is_postcode(F.col("zip")),
        "has_policy_link": F.col("policy_number").isNotNull(),
        "is_paid_negative": text.is_true(paid < 0),
        "is_overpaid": text.is_true(paid > F.col("total_incurred")),
        "is_duplicate": F.lit(False),
        "total_paid": F.abs(paid),
        "total_paid_rounded": F.abs("total_paid_rounded"),
    }
    return fields, flags


def _parse_rounded_amount(column: str) -> Column:
    return parsing.lenient_amount(F.col(column), ROUNDED_AMOUNT).alias(
        f"{column}_rounded"
    )
