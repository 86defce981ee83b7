"""Tests for access control and masking by user and role. All logins and PII are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from coverlake.analytics import jobs as analytics
from coverlake.analytics.live import Portfolio
from coverlake.governance import catalog
from coverlake.governance import jobs as governance
from coverlake.layers import gold
from coverlake.layers.derived import Layers
from coverlake.period import AS_OF
from coverlake.runtime import Run
from coverlake.storage import Warehouse
from tests.rows import claim, policy, values, write_inputs

UNMASKED_PII = ("900-11-2222", "ada@example.org", "1 555 010 0100")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> str:
    policy_specs = [
        ("P1", "C1", "A1", "East"),
        ("P2", "C2", "A1", "East"),
        ("P2", "C2", "A2", None),
    ]
    tables = {
        "raw_policies": [
            policy(
                load,
                phone=UNMASKED_PII[2],
                policy_number=policy_number,
                customer_id=customer_id,
            )
            | {"agent_id": agent_id, "agency_region": region}
            for load, (policy_number, customer_id, agent_id, region) in enumerate(
                policy_specs, start=1
            )
        ],
        "raw_claims": [
            claim(1, 1, customer_id="C2"),
            claim(1, 2, claim_id="orphan", policy_number=None, customer_id=None),
        ],
        "user_role_mapping": [
            ("BOSS", "MANAGER", None),
            ("SELLER", "AGENT", "A1"),
            ("SELLER", "AGENT", "A1"),
            ("HOLDER", "CUSTOMER", "C2"),
            ("SLOPPY", "manager", None),
            ("SLOPPY", "CUSTOMER", None),
        ],
        "region_role_mapping": [
            ("ADMIN_ROLE", "ALL", None),
            ("ANALYST_ROLE", "ALL", None),
            ("ANALYST_ROLE", "East", None),
            ("EASTERN", "East", None),
        ],
    }
    return write_inputs(tmp_path_factory.mktemp("governed"), tables)


@pytest.fixture(scope="module")
def tables_for(spark, inputs):
    warehouse = Warehouse(spark)
    layers = Layers(spark, inputs)
    gold.refresh_all(warehouse, layers.silver_policies, layers.silver_claims, Run.now())
    mapping_df = layers.input("user_role_mapping")
    return lambda user_name: catalog.get_tables_for_login(
        warehouse, mapping_df, user_name
    )


@pytest.mark.parametrize(
    ("user_name", "keys", "contacts"),
    [
        ("BOSS", "C1 C2, C1 C2, A1 A2, P1 P2, K1 orphan", {UNMASKED_PII}),
        (
            "SELLER",
            "C1, C1, A1, P1, K1",
            {("***-**-2222", "a****@example.org", "1 **** 0100")},
        ),
        ("HOLDER", "C2, C2, , P2, K1", {("***-**-****", *UNMASKED_PII[1:])}),
        ("SLOPPY", ", , , , ", set()),
        ("", ", , , , ", set()),
    ],
)
def test_gold_tables_are_filtered_and_masked_per_user(
    tables_for, user_name, keys, contacts
):
    tables = tables_for(user_name)
    visible_keys = (
        " ".join(values(tables[entity.table](), entity.key)) for entity in gold.ENTITIES
    )
    assert ", ".join(visible_keys) == keys
    assert (
        set(values(tables[gold.CUSTOMERS.table](), "ssn", "email", "phone")) == contacts
    )


@pytest.mark.parametrize(
    ("role_name", "expected"),
    [
        ("ADMIN_ROLE", [("P1", *UNMASKED_PII), ("P2", *UNMASKED_PII)]),
        ("EASTERN", [("P1", "XXX-XX-2222", "****", "****")]),
        ("UNMAPPED", []),
    ],
)
def test_role_access_is_limited_to_mapped_regions(spark, inputs, role_name, expected):
    visible_df = governance.region_secured_policies(spark, inputs, role_name)
    assert values(visible_df, "policy_number", "ssn", "email", "phone") == expected


def test_masking_does_not_change_contact_kpi(spark, input_dir):
    masked_df = governance.governed_agent_contact_quality(spark, input_dir, "WIDE_ROLE")
    assert values(masked_df.drop("role_name")) == values(
        analytics.kpi_agent_contact_quality(spark, input_dir)
    )


def test_role_kpis_respect_row_level_security(spark, input_dir, warehouse):
    kpi_rows = governance.live_kpis_by_role(spark, input_dir, warehouse.root).collect()
    portfolio = Portfolio.stored_in(warehouse)
    east_filter = "agency_region = 'East'"
    policies_df = portfolio.policies.join(
        portfolio.policies_full().filter(east_filter), "policy_number", "semi"
    )
    claims_df = portfolio.claims.join(
        portfolio.claims_full().filter(east_filter), "claim_id", "semi"
    )
    east_portfolio = replace(
        portfolio,
        policies=policies_df,
        claims=claims_df,
        judged=portfolio.judged.filter(east_filter),
    )
    for name, kpi in east_portfolio.kpis(AS_OF).items():
        expected_df = kpi()
        role_rows = [row for row in kpi_rows if row[:2] == ("EASTERN_ROLE", name)]
        actual = [
            tuple(row[column] for column in expected_df.columns) for row in role_rows
        ]
        assert role_rows and sorted(actual, key=repr) == sorted(
            values(expected_df), key=repr
        )
    no_access_rows = [row for row in kpi_rows if row.role_name == "BLIND_ROLE"]
    assert [
        (row.kpi, row.claim_count, row.unmatched_paid, row.match_share)
        for row in no_access_rows
    ] == [("kpi_policy_claim_matching", 0, 0, None)]


def test_run_sql_permits_only_queries_on_allowed_tables(spark, inputs, tmp_path):
    session = catalog.create_reader_session(spark)
    path = f"{inputs}/raw_policies.parquet"
    allowed_tables = {"numbers": lambda: session.range(3)}
    allowed_query = (
        "WITH n AS (FROM numbers) SELECT * FROM n WHERE id IN (VALUES 2 UNION SELECT 7)"
    )
    assert values(catalog.run_sql(session, allowed_tables, allowed_query), "id") == [2]

    spark.read.parquet(path).createOrReplaceGlobalTempView("numbers")
    for statement in (
        f"SELECT ssn FROM parquet.`{path}`",
        "SELECT (SELECT max(ssn) FROM global_temp.numbers) FROM numbers",
        "WITH hidden AS (FROM IDENTIFIER('global_temp.' || 'numbers')) FROM hidden",
        f"CREATE TEMPORARY VIEW raw USING parquet OPTIONS (path '{path}')",
        f"WITH n AS (FROM numbers) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv FROM n",
        "SET spark.sql.runSQLOnFiles = true",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRANSFORM(id) USING 'cat' AS line FROM numbers",
    ):
        with pytest.raises((PermissionError, PySparkException)):
            catalog.run_sql(session, allowed_tables, statement)
    assert not (tmp_path / "out").exists()
