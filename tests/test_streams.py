"""Test that streaming results are independent of batch size, arrival order and restarts."""

from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from coverlake.layers import curated, gold, silver, validated
from coverlake.layers import jobs as layers
from coverlake.runtime import Run
from coverlake.session import MAX_BATCH_BYTES_CONF_KEY
from coverlake.storage import Warehouse
from coverlake.streaming import jobs as streaming
from coverlake.streaming.to_curated import watch_files_to_curated
from coverlake.streaming.to_gold import claim_overview, watch_files_to_gold
from tests.rows import (
    POLICY_HEADER,
    append_input,
    claim,
    claim_json,
    document,
    make_df,
    write_landing_file,
    load_time,
    policy,
    policy_csv,
    values,
)


def test_streamed_curated_tables_match_batch_loads_regardless_of_batching(
    spark, tmp_path
):
    rng, policies, documents = Random(5), [], []
    for row in range(150):
        load, amount = rng.randint(1, 3), rng.choice([str(row + 1), "-1"])
        ids = {
            key: str(rng.randrange(40))
            for key in ("policy_number", "customer_id", "agent_id")
        }
        effective_date = f"2025-01-0{rng.randint(1, 3)}"
        address = rng.choice([None, str(row)])
        overrides = dict(
            ids, annual_premium=amount, effective_date=effective_date, address=address
        )
        policies.append(policy(load, row, **overrides))
        documents.append(
            document(load, row, claim_id=str(rng.randrange(40)), total_paid=amount)
        )

    batch_warehouse = Warehouse(spark, str(tmp_path / "by load"))
    raw_df = make_df(spark, "raw_policies", policies)
    flat_df = validated.flatten(make_df(spark, "raw_claim_documents", documents))
    for run in (Run.at(load_time(load)) for load in (1, 2, 3)):
        is_loaded = F.col("_loaded_at") <= run.stamp
        validated_dfs = validated.policies(raw_df.filter(is_loaded)), validated.claims(
            flat_df.filter(is_loaded)
        )
        curated.upsert_all(batch_warehouse, *validated_dfs, run)

    for batch_slice in (slice(50, 100), slice(100, 150), slice(50)):
        append_input(tmp_path, "raw_policies", policies[batch_slice])
        append_input(tmp_path, "raw_claim_documents", documents[batch_slice])
    session = spark.newSession()
    stream_warehouse = Warehouse(spark, str(tmp_path / "streamed"))
    session.conf.set(MAX_BATCH_BYTES_CONF_KEY, "1")
    streaming.stream_raw_to_curated(session, str(tmp_path), stream_warehouse.root)
    assert stream_warehouse.table(curated.POLICIES.table).version() == 3
    for entity in curated.ENTITIES:
        actual_df, expected_df = (
            warehouse.read(entity.table)
            for warehouse in (stream_warehouse, batch_warehouse)
        )
        columns = *entity.columns, "_row_number"
        assert values(actual_df, *columns) == values(expected_df, *columns)


def test_upsert_preserves_created_at_and_idle_run_writes_nothing(
    spark, tmp_path, warehouse
):
    def run_stream(*rows: dict) -> list[tuple]:
        if rows:
            append_input(tmp_path, "raw_claims", list(rows))
        streaming.stream_gold_claims(spark, str(tmp_path), warehouse.root)
        return values(
            warehouse.read(gold.CLAIMS.table), "status", "created_at", "updated_at"
        )

    [(_, initial_created_at, updated_at)] = run_stream(claim(1))
    assert updated_at is None
    [(status, created_at, updated_at)] = run_stream(
        claim(2, status="closed"), claim(3, total_paid="1" * 11)
    )
    assert (status, created_at) == (
        "CLOSED",
        initial_created_at,
    ) and updated_at > initial_created_at
    assert values(warehouse.read(gold.CLAIM_QUARANTINE), "reason") == [
        "AMOUNT_OVERFLOW"
    ]
    assert run_stream() == [(status, initial_created_at, updated_at)]
    assert warehouse.table(gold.CLAIMS.table).version() == 2


def test_interrupted_run_does_not_write_policies_without_agents(
    spark, tmp_path, warehouse, stop_before_writing
):
    append_input(tmp_path, "raw_policies", [policy()])
    with stop_before_writing(gold.AGENTS.table):
        streaming.stream_gold_policy_tables(spark, str(tmp_path), warehouse.root)
    assert warehouse.table(gold.CUSTOMERS.table).exists()
    assert not warehouse.table(gold.POLICIES.table).exists()


def test_stream_resumes_after_full_refresh(spark, tmp_path, warehouse):
    append_input(tmp_path, "raw_policies", [policy(2), policy(4)])
    layers.silver_policies(spark, str(tmp_path), warehouse.root)
    append_input(tmp_path, "raw_policies", [policy(1), policy(5)])
    silver_df = streaming.stream_silver_policies(spark, str(tmp_path), warehouse.root)
    assert values(silver_df, "_loaded_at") == [load_time(load) for load in (1, 2, 4, 5)]
    assert len(set(values(warehouse.read(silver.POLICIES), "cleaned_at"))) == 2


@pytest.fixture
def watching(spark, tmp_path, warehouse):
    """Return a helper that streams a claim, its policy, then a claim update through a pipeline."""

    def run_pipeline(start_queries) -> None:
        landing_dir = tmp_path / "landing"
        landing_files = {
            "claims/1.json": [claim_json(), "cut {"],
            "policies/1.csv": [POLICY_HEADER, policy_csv()],
            "claims/2.json": [claim_json(status="Closed")],
        }
        queries = start_queries(
            spark, str(landing_dir), warehouse.root, interval="200 milliseconds"
        )
        try:
            for day, (name, lines) in enumerate(landing_files.items(), start=1):
                write_landing_file(landing_dir / name, lines, load_time(day))
                for query in queries:
                    # The first call may return on a poll that started before the new rows arrived.
                    query.processAllAvailable()
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    return run_pipeline


def test_running_streams_ingest_landing_files_into_gold(watching, warehouse):
    watching(watch_files_to_gold)
    assert values(claim_overview(warehouse), "status", "agency_region", "city") == [
        ("CLOSED", "East", "Northby")
    ]
    assert warehouse.read(silver.CLAIMS).count() == 2


def test_running_streams_ingest_landing_files_into_curated(watching, warehouse):
    watching(watch_files_to_curated)
    assert values(warehouse.read(validated.CLAIMS), "has_matching_policy") == [True]
    assert values(warehouse.read(curated.CLAIMS.table), "is_closed") == [True]
