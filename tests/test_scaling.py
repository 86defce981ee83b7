"""Test that query plans scale on a cluster: minimal shuffles, column pruning and skew handling."""

from collections.abc import Callable
from contextlib import redirect_stdout
from functools import partial
from io import StringIO
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.governance import logins
from coverlake.governance.jobs import live_kpis_by_role
from coverlake.layers import curated, gold, silver, validated, versions
from coverlake.operators.dedup import latest_per_key
from coverlake.operators.joins import lookup_join
from coverlake.operators.merge import MergeRule
from coverlake.quality import profiling, silver_checks
from coverlake.runtime import Run
from coverlake.session import bucket_count, with_job_settings
from coverlake.sources import landing, loader
from coverlake.sources.formats import POLICY_CSV_STRICT
from coverlake.sources.inputs import read_input
from coverlake.storage import Table, Warehouse
from coverlake.streaming.to_curated import take_loads
from tests.rows import (
    POLICY_HEADER,
    document,
    make_df,
    write_landing_file,
    load_time,
    policy,
    policy_csv,
    values,
    write_inputs,
)

PAYLOAD_BYTES = 10_000


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def make_incompressible_payload(seed: int) -> str:
    """Return a random string of ``PAYLOAD_BYTES`` bytes that shuffle compression can't shrink."""
    return Random(seed).randbytes(PAYLOAD_BYTES // 2).hex()


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and untruncated query plans."""
    session = with_job_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "10000")
    return session


@pytest.fixture
def raw_policies(cluster, input_dir) -> DataFrame:
    return read_input(cluster, input_dir, "raw_policies")


def test_cleaning_uses_no_shuffles_or_python_udfs(raw_policies):
    plan = get_query_plan(silver.clean_policies(raw_policies))
    assert "Exchange" not in plan and "Python" not in plan


def test_gold_table_prunes_columns_and_old_versions_before_shuffle(raw_policies):
    post_shuffle, pre_shuffle = get_query_plan(
        gold.AGENTS.rows(silver.clean_policies(raw_policies))
    ).split("Exchange")
    assert "1, Partial" in pre_shuffle and "1, Final" in post_shuffle
    assert "agency_name" in pre_shuffle and "ssn" not in pre_shuffle


def test_load_time_filter_is_pushed_down_to_file_scan(raw_policies):
    recent_df = silver.clean_policies(raw_policies).filter(
        "_loaded_at >= TIMESTAMP_NTZ '2026-03-01'"
    )
    assert "GreaterThanOrEqual(_loaded_at" in get_query_plan(
        gold.POLICIES.rows(recent_df)
    )


def test_upserted_table_is_read_in_single_scan(cluster, tmp_path):
    table = Table(cluster, str(tmp_path))
    for policy_number in ("P1", "P2"):
        df = make_df(cluster, "raw_policies", [policy(policy_number=policy_number)])
        table.upsert(df, MergeRule("policy_number"), policy_number)
    plan = get_query_plan(table.read())
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_upserting_hash_partitioned_rows_into_new_table_avoids_shuffle(
    cluster, tmp_path
):
    source, target = (
        Table(cluster, str(tmp_path / name)) for name in ("source", "copy")
    )
    source.replace(cluster.range(200), key="id")
    populate_target = partial(
        target.upsert, source.read(), MergeRule("id"), "first", hashed=True
    )
    assert measure_shuffle_bytes(cluster, populate_target) == 0
    assert len(target.read().inputFiles()) == bucket_count(cluster)
    target.upsert(cluster.range(199, 201), MergeRule("id"), "second")
    assert values(target.read(), "id") == list(range(201))


def test_claim_validation_shuffles_claims_at_most_twice(cluster):
    rows = [
        document(1, n, claim_id=f"C{n}", status=make_incompressible_payload(n))
        for n in range(100)
    ]
    documents_df = make_df(cluster, "raw_claim_documents", rows)
    policies_df = make_df(cluster, "raw_policies", [policy()])
    warehouse = Warehouse(cluster)
    ingest_claims = partial(
        validated.take_claims, warehouse, documents_df, policies_df, Run.now()
    )
    assert (
        0
        < measure_shuffle_bytes(cluster, ingest_claims)
        < 2.5 * len(rows) * PAYLOAD_BYTES
    )
    assert values(warehouse.read(validated.CLAIMS), "has_matching_policy") == [
        True
    ] * len(rows)


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_version_validity_intervals_use_single_shuffle_without_hot_key_skew(
    cluster, tmp_path, monkeypatch, task_rows
):
    monkeypatch.setattr(versions, "_TASK_ROWS", task_rows)
    rows = [
        policy(1 + n % 2, n, agency_name=make_incompressible_payload(n))
        for n in range(100)
    ]
    raw_df = read_input(
        cluster, write_inputs(tmp_path, {"raw_policies": rows}), "raw_policies"
    )
    table = Table(cluster, str(tmp_path / "versions"))
    run = Run.now()
    actual = []

    def record_versions() -> None:
        versions.record(
            table, validated.validate_policies(raw_df), "policy_number", run
        )
        changed_df = versions.changed_by(table, "policy_number", run)
        actual.extend(values(changed_df, "_row_number", versions.REPLACED_AT))

    assert (
        0
        < measure_shuffle_bytes(cluster, record_versions)
        < 1.5 * min(len(rows), task_rows) * PAYLOAD_BYTES
    )
    assert actual == [(98, load_time(2)), (99, None)]


def test_policy_backlog_is_shuffled_once_by_policy_and_once_by_party(cluster):
    rows = [
        policy(
            1,
            n,
            policy_number=f"P{n}",
            agent_id=f"A{n}",
            agency_name=make_incompressible_payload(n),
        )
        for n in range(100)
    ]
    raw_dfs = make_df(cluster, "raw_policies", rows), make_df(
        cluster, "raw_claim_documents", [document()]
    )
    warehouse = Warehouse(cluster)
    ingest_loads = partial(take_loads, warehouse, *raw_dfs, Run.now())
    assert (
        0
        < measure_shuffle_bytes(cluster, ingest_loads)
        < 2.5 * len(rows) * PAYLOAD_BYTES
    )
    assert warehouse.read(curated.AGENTS.table).count() == len(rows)


def test_quality_checks_share_single_table_scan(raw_policies):
    checks_df = silver_checks.policy_checks(silver.clean_policies(raw_policies))
    for report_df in (checks_df, profiling.null_profile(raw_policies)):
        assert get_query_plan(report_df).count("FileScan") == 1


def test_json_document_is_parsed_once(cluster, input_dir):
    flat_df = validated.flatten(read_input(cluster, input_dir, "raw_claim_documents"))
    assert (
        get_query_plan(curated.CLAIMS.rows(validated.claims(flat_df))).count(
            "parseJson"
        )
        == 1
    )


def test_import_existing_rows_evaluates_input_once(cluster):
    rows_processed = cluster.sparkContext.accumulator(0)
    warehouse = Warehouse(cluster)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    df = make_df(cluster, "raw_policies", [policy()])
    loader.import_existing_rows(
        warehouse, df.mapInArrow(count_rows, df.schema), POLICY_CSV_STRICT
    )
    assert rows_processed.value == 1
    assert values(warehouse.read(loader.HISTORY_TABLE), "outcome", "rows_loaded") == [
        ("ADOPTED", 1)
    ]


def test_landing_file_lines_are_numbered_without_shuffle(cluster, tmp_path):
    write_landing_file(tmp_path / "a.csv", [POLICY_HEADER, policy_csv()])
    files = [
        landing.LandedFile(load_time(1), "a.csv", (tmp_path / "a.csv").as_uri(), 1)
    ]
    lines_df = POLICY_CSV_STRICT.parser(landing.read_text(cluster, files, whole=False))
    plan = get_query_plan(landing.with_source_positions(lines_df, files))
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("BroadcastExchange")
        == 1
    )


def test_large_file_is_split_into_bounded_partitions_on_single_core(cluster, tmp_path):
    cluster.conf.set("spark.sql.files.minPartitionNum", "1")
    write_landing_file(tmp_path / "a.csv", ["x" * 999] * 40_000)
    files = [
        landing.LandedFile(load_time(1), "a.csv", (tmp_path / "a.csv").as_uri(), 1)
    ]
    counts_df = (
        landing.read_text(cluster, files, whole=False)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row[1] for row in counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 20_000


def test_governed_reads_use_equi_joins_when_broadcast_is_disabled(
    cluster, input_dir, raw_policies
):
    policies_df = gold.POLICIES.rows(silver.clean_policies(raw_policies))
    plan = get_query_plan(
        logins.visible_policies(
            policies_df, read_input(cluster, input_dir, "user_role_mapping")
        )
    )
    assert "Broadcast" not in plan and "Cartesian" not in plan
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("annual_premium" in line for line in aggregates)
    assert plan.count("Exchange") <= 5


def test_kpis_by_role_do_not_repeat_claim_region_lookup(cluster, tmp_path):
    tables = {"raw_policies": [policy()], "raw_claim_documents": [document()]}
    plan = get_query_plan(live_kpis_by_role(cluster, write_inputs(tmp_path, tables)))
    assert curated.POLICIES.table in plan and curated.CLAIMS.table not in plan


def test_skewed_join_key_is_split_across_tasks(cluster):
    # This data simulates a multi-gigabyte table, so scale down the partition size thresholds.
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        cluster.conf.set(f"spark.sql.adaptive.{setting}", "8m")
    join_key = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("key")
    )
    payload = F.sha2(F.hex("id"), 512).alias("load")
    skewed_df = cluster.range(900_000, numPartitions=16).select(join_key, payload)
    lookup_df = latest_per_key(
        cluster.range(1000).select(join_key, "id"), ["key"], ["id"]
    )
    joined_df = lookup_join(skewed_df, lookup_df, "key").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy("task").agg(F.count("load")).collect()
    ]
    assert sum(partition_sizes) == 900_000 and max(partition_sizes) < 150_000
