"""End-to-end pipeline tests, run through the CLI on synthetic files."""

import pytest

from coverlake import cli
from coverlake.governance import audit
from coverlake.layers import curated, gold, silver, validated, views
from coverlake.plans.rebuild import policy_overview
from tests.rows import (
    POLICY_HEADER,
    claim,
    claim_json,
    document,
    write_landing_file,
    load_time,
    policy,
    policy_csv,
    values,
    write_inputs,
)


@pytest.fixture
def inputs(spark, tmp_path) -> str:
    tables = {
        "raw_policies": [policy()],
        "raw_claims": [claim()],
        "raw_claim_documents": [document()],
        "user_role_mapping": [("ANNE", "AGENT", "A2")],
        "region_role_mapping": [("WESTERN", "West", None)],
    }
    return write_inputs(tmp_path / "inputs", tables)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    second_policy_keys = {"policy_number": "P2", "customer_id": "C2"}
    policies = [
        POLICY_HEADER,
        policy_csv(**second_policy_keys, agent_id="A2", agency_region="West"),
        '"cut',
    ]
    claims = [
        claim_json(**second_policy_keys, claim_id="K2"),
        claim_json(claim_id="K3"),
        claim_json(claim_id=""),
    ]
    write_landing_file(landing_dir / "policies" / "new.csv", policies, load_time(10))
    write_landing_file(landing_dir / "claims" / "new.json", claims, load_time(10))
    return landing_dir


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses the printed rows into lists of strings."""

    def run_command(*args: object) -> list[list[str]]:
        cli.main([str(arg) for arg in args])
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_rebuild_resumes_after_failure_and_is_queryable(
    run, inputs, landing, warehouse, stop_before_writing
):
    rebuild_args = "rebuild", landing, warehouse.root, "--existing-dir", inputs
    with stop_before_writing(gold.AGENTS.table):
        run(*rebuild_args)
    run(*rebuild_args)

    overview = values(
        policy_overview(warehouse), "policy_number", "claim_count", "total_paid"
    )
    assert overview == [("P1", 2, 500), ("P2", 1, 250)]
    assert values(warehouse.read(gold.CLAIM_QUARANTINE), "reason") == [
        "MISSING_CLAIM_ID"
    ]
    assert (
        dict(values(warehouse.read("gold_integrity_checks")))["claims_with_policy"] == 3
    )

    count_query = "SELECT cnt FROM raw_claim_checks WHERE check_name = 'TOTAL_ROWS'"
    assert run("sql", warehouse.root, count_query) == [["4"]]
    agent_args = "--mapping-dir", inputs, "--user-name", "ANNE"
    join_query = (
        "SELECT claim_id, ssn FROM gold_claims JOIN gold_customers USING (customer_id)"
    )
    assert run("sql", warehouse.root, join_query, *agent_args) == [
        ["K2", "***-**-2222"]
    ]
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run("sql", warehouse.root, "SELECT ssn FROM raw_policies", *agent_args)


def test_curation_resumes_logs_failure_and_loads_incrementally(
    run, inputs, landing, warehouse, stop_before_writing
):
    curate_args = (
        "curate",
        landing,
        warehouse.root,
        "--existing-dir",
        inputs,
        "--user-name",
        "OPS",
    )
    with stop_before_writing(curated.POLICIES.table):
        run(*curate_args)
    write_landing_file(
        landing / "claims" / "later.json", [claim_json(total_paid="-1")], load_time(11)
    )
    run(*curate_args)

    assert values(
        warehouse.read(views.CLAIMS_FULL), "claim_id", "total_paid", "agency_region"
    ) == [
        ("K1", 250, "East"),
        ("K2", 250, "West"),
        ("K3", 250, "East"),
    ]
    assert values(warehouse.read(validated.CLAIMS), "validation_errors") == [
        "",
        "",
        "NEGATIVE_PAID",
    ]
    assert values(warehouse.read(validated.CLAIM_QUARANTINE), "reason") == [
        "MISSING_CLAIM_ID"
    ]
    assert sum(name.startswith("kpi_") for name in warehouse.table_names()) == 8
    audit_df = warehouse.read(audit.AUDIT_LOG).filter("executed_by = 'OPS'")
    assert values(audit_df, "log_id") == list(range(1, audit_df.count() + 1))
    filtered_df = audit_df.filter(
        "operation = 'LOAD' OR target_table = 'curated_policies'"
    )
    assert values(filtered_df, "target_table", "rows_affected", "error_message") == [
        ("curated_policies", None, "OSError: simulated stop"),
        ("curated_policies", 2, None),
        ("raw_claim_documents", 1, None),
        ("raw_claim_documents", 4, None),
        ("raw_claim_documents", 5, None),
        ("raw_policies", 1, None),
        ("raw_policies", 2, None),
    ]

    role_args = "--mapping-dir", inputs, "--role-name", "WESTERN"
    rows = run(
        "sql",
        warehouse.root,
        "SELECT policy_number, ssn FROM policies_full",
        *role_args
    )
    assert rows == [["P2", "XXX-XX-2222"]]


def test_streaming_continues_after_one_off_load(run, landing, warehouse):
    assert {row[0] for row in run("files", landing)} == {
        "claims/new.json",
        "policies/new.csv",
    }
    [entry] = run("load", "policy-csv", landing / "policies", warehouse.root)
    assert entry[4:] == ["LOADED", "1", "1", "3", "BROKEN_QUOTE in line 3"]
    assert ["city", "1", "0", "0", "0.0", "1"] in run(
        "profile", warehouse.root, "raw_policies"
    )
    run("watch", "gold", landing, warehouse.root, "--once")
    assert values(policy_overview(warehouse), "policy_number", "claim_count") == [
        ("P2", 1)
    ]


def test_role_views_and_kpis_stay_current_with_streaming_only(
    run, inputs, landing, warehouse
):
    role_args = "--mapping-dir", inputs, "--role-name", "WESTERN"
    counts_query = """
        SELECT (SELECT count(*) FROM policies_full), (SELECT count(*) FROM claims_full), claim_count
        FROM kpi_policy_claim_matching
    """
    for claim_count in ("1", "2"):
        run("watch", "curated", landing, warehouse.root, "--once")
        assert run("sql", warehouse.root, counts_query, *role_args) == [
            ["1", claim_count, claim_count]
        ]
        write_landing_file(
            landing / "claims" / "b.json",
            [claim_json(claim_id="K9", policy_number="P2")],
        )


def test_watch_propagates_stream_failure_and_stops_all_streams(
    spark, run, landing, warehouse, stop_before_writing
):
    with stop_before_writing("raw_claims"):
        run("watch", "gold", landing, warehouse.root)
    assert not spark.streams.active


def test_streaming_resumes_after_rebuild(run, landing, warehouse):
    watch_args = "watch", "gold", landing, warehouse.root, "--once"
    run(*watch_args)
    write_landing_file(
        landing / "claims" / "b.json", [claim_json(claim_id="K4"), "{}"], load_time(11)
    )
    run("rebuild", landing, warehouse.root)
    write_landing_file(
        landing / "claims" / "c.json", [claim_json(claim_id="K5"), "{}"], load_time(12)
    )
    run(*watch_args)
    assert values(warehouse.read(gold.CLAIMS.table), "claim_id") == [
        "K2",
        "K3",
        "K4",
        "K5",
    ]
    assert (
        warehouse.read(silver.CLAIMS).count()
        == warehouse.read("raw_claims").count()
        == 7
    )
    quarantined = values(warehouse.read(gold.CLAIM_QUARANTINE), "_source_file")
    assert quarantined == ["b.json", "c.json", "new.json"]


def test_streaming_merges_only_changes_not_applied_by_rebuild(run, landing, warehouse):
    revision = [claim_json(claim_id="K3", total_paid="7")]
    write_landing_file(landing / "claims" / "revision.json", revision, load_time(11))
    run("rebuild", landing, warehouse.root)
    run("watch", "gold", landing, warehouse.root, "--once")
    *policy_dfs, claims_df = gold.read_all(warehouse)
    assert all(set(values(df, "updated_at")) == {None} for df in policy_dfs)
    assert values(
        claims_df.filter("updated_at IS NOT NULL"), "claim_id", "total_paid"
    ) == [("K3", 7)]


def test_streaming_backfills_remaining_tables_after_interrupted_rebuild(
    run, landing, warehouse, stop_before_writing
):
    with stop_before_writing(gold.AGENTS.table):
        run("rebuild", landing, warehouse.root)
    run("watch", "gold", landing, warehouse.root, "--once")
    agent_ids = set(values(warehouse.read(gold.POLICIES.table), "agent_id"))
    assert agent_ids and agent_ids <= set(
        values(warehouse.read(gold.AGENTS.table), "agent_id")
    )


def test_jobs_accept_only_supported_options(run, inputs, capsys):
    assert run("run", "secured_agents", inputs, "--user-name", "ANNE") == []
    assert run("run", "gold_agents", inputs) == [["A1", "Test Agency", "East"]]
    with pytest.raises(SystemExit, match="takes no user_name"):
        run("run", "gold_agents", inputs, "--user-name", "ANNE")
    cli.main(["jobs"])
    assert "kpi_cross_sell_penetration" in capsys.readouterr().out
