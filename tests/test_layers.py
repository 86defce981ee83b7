"""Tests for the most error-prone rules in the gold and curated pipelines, using small datasets."""

from decimal import Decimal

import pytest

from coverlake.layers import curated, gold, jobs, silver, validated
from coverlake.plans import history, upserts
from tests.rows import claim, document, make_df, load_time, policy, values, write_inputs

OVERFLOW_AMOUNT = "9999999999.995"


def test_ineligible_revision_keeps_previous_policy_but_updates_customer(spark):
    raw_rows = [
        policy(1, annual_premium="1,000.005"),
        policy(2, annual_premium=OVERFLOW_AMOUNT),
        policy(3, agent_id=" ", email=None),
    ]
    cleaned_df = silver.clean_policies(make_df(spark, "raw_policies", raw_rows))
    assert values(gold.POLICIES.rows(cleaned_df), "annual_premium") == [
        Decimal("1000.01")
    ]
    assert values(gold.CUSTOMERS.rows(cleaned_df), "email") == [None]
    assert values(gold.get_rejected_policies(cleaned_df), "reason") == [
        "AMOUNT_OVERFLOW",
        "MISSING_AGENT_ID",
    ]


def test_full_refresh_uses_only_first_load_of_each_claim(spark):
    raw_rows = [
        claim(1, 1, status="first"),
        claim(1, 2, status="second", claim_id=" K1"),
        claim(1, 3, status="too large", total_paid=OVERFLOW_AMOUNT),
        claim(2, 1, status="revised"),
        claim(1, 4, claim_id="K2", total_incurred=OVERFLOW_AMOUNT),
        claim(2, 2, claim_id="K2"),
    ]
    cleaned_df = silver.clean_claims(make_df(spark, "raw_claims", raw_rows))
    flagged_df = silver.mark_duplicates(cleaned_df)
    for claims_df in (
        gold.CLAIMS.rows(flagged_df),
        gold.FIRST_LOAD_CLAIMS.rows(cleaned_df),
    ):
        assert values(claims_df, "claim_id", "status") == [("K1", "SECOND")]


def test_payment_flags_use_signed_amount(spark):
    cleaned_df = silver.clean_claims(
        make_df(spark, "raw_claims", [claim(total_paid="-2,000")])
    )
    assert values(cleaned_df, "total_paid", "is_paid_negative", "is_overpaid") == [
        (2000, True, False)
    ]


def test_unparseable_value_excludes_record_without_error_code(spark):
    raw_rows = [
        policy(policy_number="good"),
        policy(policy_number="undecided", effective_date="2025/01/01"),
        policy(
            policy_number="wrong", effective_date=None, zip="1", annual_premium="0.004"
        ),
    ]
    validated_df = validated.policies(make_df(spark, "raw_policies", raw_rows))
    assert values(
        validated_df, "policy_number", "is_valid_record", "validation_errors"
    ) == [
        ("good", True, ""),
        ("undecided", None, ""),
        ("wrong", False, "INVALID_ZIP|INVALID_PREMIUM"),
    ]
    assert values(curated.POLICIES.rows(validated_df), "policy_number") == ["good"]


def test_curated_claims_include_derived_columns(spark):
    raw_rows = [document(total_incurred=30000, total_paid=20000.0, status="closed")]
    validated_df = validated.claims(
        validated.flatten(make_df(spark, "raw_claim_documents", raw_rows))
    )
    derived_columns = (
        "claim_response_time_hrs",
        "paid_to_incurred_ratio",
        "is_closed",
        "severity_bucket",
    )
    assert values(curated.CLAIMS.rows(validated_df), *derived_columns) == [
        (34, Decimal("0.6667"), True, "HIGH")
    ]


@pytest.fixture
def revised(spark, tmp_path) -> str:
    """Write inputs with one invalidated, one unchanged and one new policy after the initial run."""
    raw_rows = [
        policy(1, 1, policy_number="spoilt"),
        policy(1, 2, policy_number="kept"),
        policy(15, 3, policy_number="spoilt", annual_premium="-1"),
        policy(20, 4, policy_number="new"),
        policy(20, 5, policy_number=" "),
    ]
    return write_inputs(tmp_path / "inputs", {"raw_policies": raw_rows})


def test_invalid_revision_preserves_last_valid_curated_row(spark, revised):
    initial_ts = upserts.DEFAULT_RUNS.initial.time
    incremental_ts = upserts.DEFAULT_RUNS.incremental.time
    merged_df = upserts.merge_curated_policies(spark, revised)
    assert values(
        merged_df, "policy_number", "annual_premium", "_created_at", "_updated_at"
    ) == [
        ("kept", 1200, initial_ts, incremental_ts),
        ("new", 1200, incremental_ts, incremental_ts),
        ("spoilt", 1200, initial_ts, initial_ts),
    ]


def test_upsert_job_is_idempotent(spark, revised, warehouse, stop_before_writing):
    with stop_before_writing(validated.POLICY_QUARANTINE):
        upserts.merge_validated_policies(spark, revised, warehouse.root)
    for _ in range(2):
        merged_df = upserts.merge_validated_policies(spark, revised, warehouse.root)
        columns = "policy_number", "is_valid_record", "_source_file", "_row_number"
        assert values(merged_df, *columns) == [
            ("kept", True, "load_1", 2),
            ("new", True, "load_20", 4),
            ("spoilt", False, "load_15", 1),
        ]
        assert values(warehouse.read(validated.POLICY_QUARANTINE), "_row_number") == [5]
        assert warehouse.table(validated.POLICIES).version() == 2


def test_revalidation_does_not_duplicate_quarantined_rows(spark, revised, warehouse):
    for _ in range(2):
        assert jobs.validated_policies(spark, revised, warehouse.root).count() == 3
    assert values(warehouse.read(validated.POLICY_QUARANTINE), "_row_number") == [5]


def test_replayed_snapshots_are_independently_readable(spark, revised, warehouse):
    timestamps = [load_time(16), load_time(15)]
    history.replay_gold_policies_as_of(spark, revised, warehouse.root, timestamps)
    snapshots = (warehouse.read(history.snapshot_table_name(ts)) for ts in timestamps)
    assert [values(df, "annual_premium") for df in snapshots] == [
        [-1, 1200],
        [1200, 1200],
    ]


def test_change_feed_stores_full_before_and_after_images(spark, revised, warehouse):
    history.validated_change_feed(spark, revised, warehouse.root)
    changes_df = warehouse.read("validated_policies_changes")
    assert values(
        changes_df, "record_key", "old_row.annual_premium", "new_row.annual_premium"
    ) == [
        ("new", None, 1200),
        ("spoilt", 1200, -1),
    ]


def test_unparseable_document_is_quarantined_with_specific_reason(
    spark, tmp_path, warehouse
):
    # These documents are deliberately corrupted.
    deeply_nested_json = (
        '{"claim_id": "K1", "notes": ' + "[" * 200_000 + "]" * 200_000 + "}"
    )
    payloads = {1: deeply_nested_json, 2: '{"claim_id": "K1", "sta', 3: "{}", 4: None}
    raw_rows = [
        document(row=row) | {"raw_data": payload} for row, payload in payloads.items()
    ]
    inputs = write_inputs(tmp_path / "inputs", {"raw_claim_documents": raw_rows})
    assert jobs.validated_claims(spark, inputs, warehouse.root).isEmpty()
    assert values(
        warehouse.read(validated.CLAIM_QUARANTINE), "_row_number", "reason"
    ) == [
        (1, "JSON_TOO_DEEP"),
        (2, "BAD_JSON"),
        (3, "MISSING_CLAIM_ID"),
        (4, "MISSING_CLAIM_ID"),
    ]
