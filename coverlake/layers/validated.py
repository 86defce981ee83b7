"""The validated layer: each record's latest version, standardised and validated but not repaired.

Checks use three-valued logic: a check with missing input is null and adds no error code, but still
excludes the record from the curated layer. Stored rows also include ``_validated_at`` and the load
time and row number from when their key was first inserted, which are preserved across upserts.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import parsing, text, validators
from coverlake.layers.appends import append_unseen
from coverlake.operators.dedup import latest_per_key
from coverlake.operators.documents import DEFECT_COLUMN, with_json_fields
from coverlake.operators.joins import flag_matches
from coverlake.operators.merge import MergeRule
from coverlake.operators.projection import filter_no_pushdown
from coverlake.runtime import Run, cached, run_concurrently
from coverlake.schemas import CLAIM_FIELDS, LINEAGE, LOAD_ORDER, POLICY_FIELDS
from coverlake.sources.claim_documents import claim_paths
from coverlake.storage import Warehouse

POLICIES = "validated_policies"
CLAIMS = "validated_claims"
POLICY_QUARANTINE = "validated_policies_quarantine"
CLAIM_QUARANTINE = "validated_claims_quarantine"

# Format checks for raw contact data, following United States conventions.
CONTACT_CHECKS = {
    "email": validators.is_valid_email,
    "phone": validators.is_valid_phone,
    "zip": validators.is_valid_zip,
    "ssn": validators.is_valid_ssn,
}

# Maps each policy check to the error code reported when it is false.
POLICY_ERRORS = {
    "is_valid_email": "INVALID_EMAIL",
    "is_valid_phone": "INVALID_PHONE",
    "is_valid_zip": "INVALID_ZIP",
    "is_valid_ssn": "INVALID_SSN",
    "is_valid_dates": "INVALID_DATES",
    "is_valid_premium": "INVALID_PREMIUM",
}
ERROR_SEPARATOR = "|"

_VALIDATION_COLUMNS = ("is_valid_record", "validation_errors")
_CLAIM_FLAGS = ("is_valid_dates", "is_valid_amounts", "has_matching_policy")
POLICY_COLUMNS = (*POLICY_FIELDS, *POLICY_ERRORS, *_VALIDATION_COLUMNS, *LINEAGE)
CLAIM_COLUMNS = (*CLAIM_FIELDS, *_CLAIM_FLAGS, *_VALIDATION_COLUMNS, *LINEAGE)

# Maps lineage columns to the stored columns that preserve their values from a key's first insert.
FIRST_LINEAGE = {"_loaded_at": "_first_loaded_at", "_row_number": "_first_row_number"}

# Policy fields without a rule are trimmed.
POLICY_RULES = {
    "policy_number": text.unchanged,
    "customer_id": text.unchanged,
    "first_name": text.proper_case,
    "last_name": text.proper_case,
    "email": text.lower_code,
    "city": text.proper_case,
    "state": text.upper_code,
    "policy_type": text.upper_code,
    "effective_date": parsing.strict_date,
    "expiration_date": parsing.strict_date,
    "annual_premium": partial(parsing.strict_amount, data_type="decimal(12,2)"),
    "payment_frequency": text.upper_code,
    "renewal_flag": parsing.yes_or_no,
    "policy_status": text.upper_code,
    "marital_status": text.proper_case,
}
# Claim strings are not trimmed, and fields without a rule are left unchanged.
CLAIM_RULES = {
    "state": F.upper,
    "city": F.initcap,
    "claim_type": F.upper,
    "incident_date": parsing.strict_date,
    "fnol_datetime": parsing.wall_clock,
    "status": F.upper,
    "report_channel": F.upper,
    "total_incurred": partial(parsing.strict_amount, data_type="decimal(14,2)"),
    "total_paid": partial(parsing.strict_amount, data_type="decimal(14,2)"),
}


def missing_policy_key() -> Column:
    """Return the reason code for a raw policy row's missing key, or null if both are present."""
    return text.first_matching_label(
        {
            "MISSING_POLICY_NUMBER": text.is_blank(F.col("policy_number")),
            "MISSING_CUSTOMER_ID": text.is_blank(F.col("customer_id")),
        }
    )


def missing_claim_key() -> Column:
    """Return the reason code for a flattened claim's missing key, or null if both are present.

    An empty policy number counts as present.
    """
    return text.first_matching_label(
        {
            "MISSING_CLAIM_ID": text.is_blank(F.col("claim_id")),
            "MISSING_POLICY_NUMBER": F.col("policy_number").isNull(),
        }
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Extract the claim fields from ``raw_data`` (a JSON string or variant) as string columns.

    The loss location comes from ``structured_address``. Malformed JSON yields all-null fields.
    """
    return _with_claim_fields(documents).drop(DEFECT_COLUMN)


def materialize_flattened(documents: DataFrame) -> AbstractContextManager[DataFrame]:
    """Flatten and cache documents for reuse. Only those to be quarantined retain ``raw_data``."""
    quarantine_payload = F.when(
        missing_claim_key().isNotNull(), F.col("raw_data").cast("string")
    )
    return cached(
        _with_claim_fields(documents).withColumn("raw_data", quarantine_payload)
    )


def validate_policies(raw: DataFrame) -> DataFrame:
    """Standardise and validate every raw policy row that has its required keys."""
    fields, checks, result_columns = _policy_expressions()
    keyed = raw.filter(missing_policy_key().isNull())
    validated = (
        keyed.select(*fields, *LINEAGE).withColumns(checks).withColumns(result_columns)
    )
    return validated.select(*POLICY_COLUMNS)


def validate_claims(flat: DataFrame) -> DataFrame:
    """Standardise and validate every flattened claim document that has its required keys."""
    fields, checks = _claim_expressions()
    keyed = filter_no_pushdown(flat, missing_claim_key().isNull())
    return keyed.select(*fields, *LINEAGE).withColumns(checks)


def policies(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Validate policies and return the latest version by policy number and any ``per`` columns.

    Validation runs before the shuffle, so queries that need only its result don't shuffle the
    text columns.
    """
    return latest_per_key(validate_policies(raw), ["policy_number", *per])


def claims(flat: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Validate flattened claims and return the latest version of each, without policy matching."""
    return latest_per_key(validate_claims(flat), ["claim_id", *per])


def match_policies(validated_claims: DataFrame, known_policies: DataFrame) -> DataFrame:
    """Add ``has_matching_policy``. ``known_policies`` may be raw or validated, valid or not."""
    keyed = known_policies.filter(missing_policy_key().isNull())
    matched = flag_matches(
        validated_claims, keyed, "policy_number", "has_matching_policy"
    )
    return matched.select(*CLAIM_COLUMNS)


def quarantine_policies(warehouse: Warehouse, raw: DataFrame, run: Run) -> None:
    """Quarantine the full raw rows that are missing a required key, with the reason."""
    rejected = raw.withColumn("reason", missing_policy_key()).filter(
        "reason IS NOT NULL"
    )
    append_unseen(warehouse.table(POLICY_QUARANTINE), rejected, run)


def quarantine_claims(warehouse: Warehouse, flat: DataFrame, run: Run) -> None:
    """Quarantine documents that are malformed or missing a required key, with the reason.

    ``flat`` must come from ``materialize_flattened``.
    """
    reason = F.coalesce(DEFECT_COLUMN, missing_claim_key())
    flagged = flat.select("raw_data", *LINEAGE, reason.alias("reason"))
    append_unseen(
        warehouse.table(CLAIM_QUARANTINE), flagged.filter("reason IS NOT NULL"), run
    )


def upsert(
    warehouse: Warehouse,
    table: str,
    judged: DataFrame,
    run: Run,
    *,
    hashed: bool = False,
) -> None:
    """Upsert validated records (one per key, valid or not) into ``POLICIES`` or ``CLAIMS``."""
    key = {POLICIES: "policy_number", CLAIMS: "claim_id"}[table]
    first_lineage = {
        first_column: F.col(name) for name, first_column in FIRST_LINEAGE.items()
    }
    updates = judged.withColumns({**first_lineage, "_validated_at": run.stamp})
    rule = MergeRule(key, keep=list(first_lineage), ignore_older=LOAD_ORDER)
    warehouse.table(table).upsert(updates, rule, run.id, hashed=hashed)


def upsert_claims(
    warehouse: Warehouse, judged: DataFrame, known_policies: DataFrame, run: Run
) -> None:
    """Match validated claims to policies and upsert the latest version of each claim.

    Matching runs first, so the shuffle by claim ID also partitions rows into the table's buckets.
    """
    matched = match_policies(judged, known_policies)
    upsert(warehouse, CLAIMS, latest_per_key(matched, ["claim_id"]), run)


def take_policies(warehouse: Warehouse, raw: DataFrame, run: Run) -> None:
    """Validate and upsert raw policy rows, and quarantine those with missing keys."""
    run_concurrently(
        warehouse.spark,
        partial(upsert, warehouse, POLICIES, policies(raw), run),
        partial(quarantine_policies, warehouse, raw, run),
    )


def take_claims(
    warehouse: Warehouse, documents: DataFrame, known_policies: DataFrame, run: Run
) -> None:
    """Validate and upsert claim documents, and quarantine those with missing keys."""
    with materialize_flattened(documents) as flat:
        run_concurrently(
            warehouse.spark,
            partial(
                upsert_claims, warehouse, validate_claims(flat), known_policies, run
            ),
            partial(quarantine_claims, warehouse, flat, run),
        )


def with_first_lineage(stored: DataFrame) -> DataFrame:
    """Replace each row's load time and row number with those from its key's first insert."""
    return stored.withColumns(
        {name: F.col(first_column) for name, first_column in FIRST_LINEAGE.items()}
    )


def _with_claim_fields(documents: DataFrame) -> DataFrame:
    return with_json_fields(documents, "raw_data", claim_paths("structured_address"))


@cache
def _policy_expressions() -> tuple[list[Column], dict[str, Column], dict[str, Column]]:
    """Return the expressions for raw rows, typed rows, and the overall result of the six checks."""
    fields = [
        *text.apply_rules(POLICY_FIELDS, POLICY_RULES, F.trim),
        *(
            check(F.col(name)).alias(f"is_valid_{name}")
            for name, check in CONTACT_CHECKS.items()
        ),
    ]
    checks = {
        "is_valid_dates": F.col("expiration_date") > F.col("effective_date"),
        "is_valid_premium": F.col("annual_premium") > 0,
    }
    errors = {code: ~F.col(check) for check, code in POLICY_ERRORS.items()}
    result_columns = {
        "is_valid_record": reduce(and_, map(F.col, POLICY_ERRORS)),
        "validation_errors": text.concat_matching_labels(errors, ERROR_SEPARATOR),
    }
    return fields, checks, result_columns


@cache
def _claim_expressions() -> tuple[list[Column], dict[str, Column]]:
    """Return the field expressions for flattened documents and the checks for typed rows."""
    incurred = F.col("total_incurred")
    paid = F.col("total_paid")
    has_valid_dates = F.col("incident_date") <= F.col("fnol_datetime").cast("date")
    amount_errors = {
        "PAID_EXCEEDS_INCURRED": paid > incurred,
        "NEGATIVE_INCURRED": incurred < 0,
        "NEGATIVE_PAID": paid < 0,
    }
    has_valid_amounts = reduce(and_, (~error for error in amount_errors.values()))
    errors = {"INVALID_DATES": ~has_valid_dates, **amount_errors}
    checks = {
        "is_valid_dates": has_valid_dates,
        "is_valid_amounts": has_valid_amounts,
        "is_valid_record": has_valid_dates & has_valid_amounts,
        "validation_errors": text.concat_matching_labels(errors, ERROR_SEPARATOR),
    }
    return text.apply_rules(CLAIM_FIELDS, CLAIM_RULES, text.unchanged), checks
