"""Test the KPI and data quality reports on a synthetic portfolio small enough to verify by hand."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from coverlake.jobs import JOBS
from coverlake.runtime import run_concurrently
from tests.rows import claim, document, policy, values, write_inputs

# P1 to P4 are valid. P5 fails the four contact checks, and P6's effective date and premium
# cannot be parsed.
POLICY_ROWS = [
    ("P1", "C1", "A1", {"annual_premium": "999"}),
    ("P1", "C1", "A1", {"annual_premium": "1200"}),
    ("P2", "C1", "A1", {"annual_premium": "600", "policy_type": "home"}),
    (
        "P3",
        "C2",
        "A1",
        {"annual_premium": "300", "city": " Acton", "effective_date": "2025-05-01"},
    ),
    ("P4", "C3", "A2", {"annual_premium": "900", "state": "YY"}),
    (
        "P5",
        "C4",
        "A2",
        {"email": " nobody", "phone": " ", "zip": "2O13O1", "ssn": "900112222"},
    ),
    (
        "P6",
        "C5",
        "A2",
        {"state": "YY", "effective_date": "2026/02/01", "annual_premium": "-1,000"},
    ),
    (" ", None, "A2", {"zip": None, "annual_premium": None}),
]
# K1 to K6 are valid, and all are filed on 2 June 2025. K7 is overpaid and K8 has a negative
# paid amount.
CLAIM_ROWS = [
    ("K1", "P1", "C1", {"total_paid": "250"}),
    ("K1", "P1", "C1", {"total_paid": "250"}),
    ("K2", "P1", "C1", {"total_paid": "100.01"}),
    ("K3", "P3", "C2", {"total_paid": "300"}),
    ("K4", "P5", "C4", {"total_paid": "10"}),
    ("K5", "P9", "C9", {"total_paid": "20"}),
    ("K6", "", None, {"total_paid": "30", "zip": None}),
    ("K7", "P2", "C1", {"total_paid": "2000"}),
    (
        "K8",
        "P2",
        "C1",
        {"total_paid": "-5", "incident_date": "2025/06/01", "zip": "12-34"},
    ),
]

EXPECTED_ROWS = {
    "kpi_agent_contact_quality": [
        ("A1", 2, 0, 0, 0, 0, 0),
        ("A2", 3, 1, 1, 1, 1, 1 / 3),
    ],
    "kpi_policy_validation_by_state": [
        ("YY", 2, 1, 1, 1, 0.5, 1),
        ("ZZ", 4, 0, 0, 0, 0, 2),
    ],
    "kpi_policy_claim_matching": [(6, 3, 1, 1, 1, 0.5, 60)],
    "kpi_city_premium_benchmark": [
        ("YY", "Northby", 1, 900, 900, 750, 1, 1.2),
        ("ZZ", "Acton", 1, 300, 700, 750, 3 / 7, 0.4),
        ("ZZ", "Northby", 2, 900, 700, 750, 9 / 7, 1.2),
    ],
    "kpi_top_cities_claim_severity": [
        ("ZZ", "Acton", 1, 300, 300, 2, 1),
        ("ZZ", "Northby", 2, Decimal("350.01"), Decimal("175.01"), 1, 2),
    ],
    "kpi_cross_sell_penetration": [
        ("C1", 2, 2, True, True, True, True, 1 / 3),
        ("C2", 1, 1, True, False, False, False, 1 / 3),
        ("C3", 1, 1, True, False, False, False, 1 / 3),
    ],
    "kpi_onboarding_attachment": [
        ("C1", date(2025, 1, 1), date(2025, 6, 2), 152, "EXISTING", 152, 0.5),
        ("C2", date(2025, 5, 1), date(2025, 6, 2), 32, "NEW", 32, 1),
        ("C3", date(2025, 1, 1), None, None, "EXISTING", 152, 0.5),
    ],
    "kpi_policy_only_claim_only": [
        ("P1", "BOTH", 1200, 2, Decimal("350.01")),
        ("P2", "POLICY_ONLY", 600, 0, 0),
        ("P3", "BOTH", 300, 1, 300),
        ("P4", "POLICY_ONLY", 900, 0, 0),
        ("P5", "CLAIM_ONLY", None, 1, 10),
        ("P9", "CLAIM_ONLY", None, 1, 20),
    ],
    "validation_error_summary": [
        ("validated_claims", "NEGATIVE_PAID", 1, 1, 1 / 8),
        ("validated_claims", "PAID_EXCEEDS_INCURRED", 1, 1, 1 / 8),
        ("validated_policies", "INVALID_EMAIL", 1, 0, 1 / 6),
        ("validated_policies", "INVALID_PHONE", 1, 0, 1 / 6),
        ("validated_policies", "INVALID_SSN", 1, 0, 1 / 6),
        ("validated_policies", "INVALID_ZIP", 1, 0, 1 / 6),
        ("validated_policies", "UNDECIDED", 1, 1, 1 / 6),
    ],
    "raw_bad_value_samples": [
        ("raw_claims", "BAD_ZIP_SAMPLES", "12-34", 1),
        ("raw_claims", "BAD_ZIP_SAMPLES", "12345", 7),
        ("raw_policies", "BAD_SSN_SAMPLES", "900112222", 1),
        ("raw_policies", "BAD_ZIP_SAMPLES", "12345", 6),
        ("raw_policies", "BAD_ZIP_SAMPLES", "2O13O1", 1),
    ],
}

# Check names for each report, grouped by expected count. Unlisted checks must match no rows.
EXPECTED_COUNTS = {
    "raw_policy_checks": {
        8: "TOTAL_ROWS, EXPIRATION_DATE_DASH",
        7: "EFFECTIVE_DATE_DASH",
        1: "NULL_POLICY_NUMBER, NULL_CUSTOMER_ID, DUPLICATE_POLICY_NUMBER, SSN_BAD_FORMAT, "
        "EMAIL_WHITESPACE, EMAIL_MISSING_OR_INVALID, PHONE_MISSING, CITY_WHITESPACE, ZIP_MISSING, "
        "ZIP_NON_NUMERIC, EFFECTIVE_DATE_SLASH, EXPIRY_BEFORE_EFFECTIVE, PREMIUM_HAS_COMMA, "
        "PREMIUM_MISSING, PREMIUM_NEGATIVE",
    },
    "raw_claim_checks": {
        9: "TOTAL_ROWS",
        8: "INCIDENT_DATE_DASH",
        1: "NULL_POLICY_NUMBER, NULL_CUSTOMER_ID, DUPLICATE_CLAIM_ID, ZIP_MISSING, ORPHAN_CLAIMS, "
        "ZIP_NON_NUMERIC, INCIDENT_DATE_SLASH, PAID_NEGATIVE, PAID_EXCEEDS_INCURRED",
    },
    "silver_policy_checks": {
        8: "TOTAL_ROWS",
        1: "NULL_POLICY_NUMBER, NULL_CUSTOMER_ID, EMAIL_STILL_INVALID, PHONE_STILL_MISSING, "
        "ZIP_INVALID_COUNT, ZIP_NULL, PREMIUM_NULL, PREMIUM_NEGATIVE",
    },
    "silver_claim_checks": {
        9: "TOTAL_ROWS",
        1: "NO_POLICY_LINK, ZIP_INVALID_COUNT, PAID_NEGATIVE, OVERPAID, ORPHAN_CLAIMS",
    },
    "gold_integrity_checks": {
        8: "GOLD_CLAIMS",
        6: "GOLD_POLICIES, claims_with_policy",
        5: "GOLD_CUSTOMERS, GOLD_ADDRESSES",
        2: "GOLD_AGENTS, claims_orphan",
    },
    "curated_integrity_checks": {
        6: "claims",
        4: "policies",
        3: "customers, addresses, orphan_claims (no policy)",
        2: "agents, orphan_claims (no customer)",
    },
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    def build_rows(factory, records: list[tuple], *keys: str) -> list[dict]:
        numbered = enumerate(records, start=1)
        return [
            factory(load, **dict(zip(keys, ids)), **overrides)
            for load, (*ids, overrides) in numbered
        ]

    tables = {
        "raw_policies": build_rows(
            policy, POLICY_ROWS, "policy_number", "customer_id", "agent_id"
        ),
        "raw_claims": build_rows(
            claim, CLAIM_ROWS, "claim_id", "policy_number", "customer_id"
        ),
        "raw_claim_documents": build_rows(
            document, CLAIM_ROWS, "claim_id", "policy_number", "customer_id"
        ),
    }
    input_dir = write_inputs(tmp_path_factory.mktemp("by_hand"), tables)
    names = [*EXPECTED_ROWS, *EXPECTED_COUNTS]

    def run_report(name: str) -> list[tuple]:
        return values(JOBS[name](spark, input_dir))

    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(run_report, name) for name in names)),
        )
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_returns_expected_rows(reports, name):
    assert reports[name] == EXPECTED_ROWS[name]


@pytest.mark.parametrize("name", EXPECTED_COUNTS)
def test_quality_checks_return_expected_counts(reports, name):
    by_count = EXPECTED_COUNTS[name].items()
    expected = {
        check: count for count, checks in by_count for check in checks.split(", ")
    }
    assert {check: count for check, count in reports[name] if count} == expected
