"""Test that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from coverlake.operators.merge import MergeRule
from coverlake.runtime import materialize, new_scratch_path
from coverlake.session import JOB_SETTINGS, bucket_count, with_job_settings
from coverlake.storage import Table
from coverlake.storage.files import FileSystem
from coverlake.streaming.batches import for_each_batch
from tests.rows import make_df, values

SCHEMA = "k string, v bigint"
MERGE_BY_KEY = MergeRule("k")


def test_writes_are_idempotent(spark, warehouse):
    table = warehouse.table("t")
    for value in (1, 99):
        table.append(make_df(spark, SCHEMA, [("a", value)]), "first")
        table.append(make_df(spark, SCHEMA, [("b", value)]), "second")
        table.upsert(make_df(spark, SCHEMA, [("b", value + 1)]), MERGE_BY_KEY, "third")
        assert values(table.read()) == [("a", 1), ("b", 2)]


def test_reads_have_snapshot_isolation(spark, warehouse):
    snapshot_df = warehouse.store("t", make_df(spark, SCHEMA, [("a", 1)]))
    warehouse.store("t", make_df(spark, SCHEMA, [("b", 2)]))
    assert (
        values(snapshot_df)
        == values(warehouse.table("t").read(version=1))
        == [("a", 1)]
    )
    assert values(warehouse.read("t")) == [("b", 2)]


def test_failed_write_is_not_committed(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(1), "first")
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, "second")
    assert values(table.read(), "id") == [0]
    assert not table.has_applied("second")


def test_interrupted_upsert_preserves_existing_rows_and_can_be_retried(
    spark, warehouse, stop_before_writing
):
    warehouse.store("t", make_df(spark, SCHEMA, [("a", 1)]))
    table = warehouse.table("t")
    updates_df = make_df(spark, SCHEMA, [("a", 2), ("b", 2)])
    with stop_before_writing("t"):
        table.upsert(updates_df, MERGE_BY_KEY, "run")
    assert values(table.read()) == [("a", 1)]
    table.upsert(updates_df, MERGE_BY_KEY, "run")
    assert values(table.read()) == [("a", 2), ("b", 2)]


def test_upserts_of_any_size_keep_every_version_readable(spark, warehouse):
    def make_updates(start: int, end: int, run: int):
        key = F.sha1(F.col("id").cast("string")).alias("k")
        audit_columns = F.lit(run).alias("first_run"), F.lit(run).alias("last_run")
        return spark.range(start, end, numPartitions=1).select(key, *audit_columns)

    table, snapshots = warehouse.table("t"), [{}]
    ranges = [(0, 0), (0, 20_000), (19_995, 20_005), (7, 7), (0, 5_000), (4_999, 5_001)]
    for run, (start, end) in enumerate(ranges):
        table.upsert(
            make_updates(start, end, run),
            MergeRule("k", keep=["first_run"]),
            f"run{run}",
        )
        previous = snapshots[-1]
        snapshots.append(
            previous | {n: (previous.get(n, [run])[0], run) for n in range(start, end)}
        )
    reopened = Table(spark, table.path)
    for run, (start, end) in enumerate(ranges):
        actual = values(reopened.read(version=run + 1), "first_run", "last_run")
        assert actual == sorted(snapshots[run + 1].values())
        assert reopened.rows_affected(f"run{run}") == end - start


def test_single_key_upsert_rewrites_one_bucket_and_stream_matches_batch_read(
    spark, warehouse
):
    table = warehouse.table("t")
    table.replace(make_df(spark, SCHEMA, [(str(n), 0) for n in range(200)]), key="k")
    before = set(table.read().inputFiles())
    table.upsert(make_df(spark, SCHEMA, [("7", 1)]), MERGE_BY_KEY, "run")
    after = set(table.read().inputFiles())
    assert (
        len(before) == bucket_count(spark)
        and len(after - before) == len(before - after) == 1
    )

    streamed = []
    for_each_batch(
        table.read_stream(),
        warehouse.checkpoint("reader"),
        lambda batch_df, _run: streamed.extend(values(batch_df)),
        interval=None,
    ).awaitTermination()
    assert (
        streamed
        == values(table.read())
        == sorted((str(n), int(n == 7)) for n in range(200))
    )


def test_deleted_keys_are_removed_unless_also_upserted(spark, warehouse):
    table = warehouse.table("t")
    table.replace(make_df(spark, SCHEMA, [(key, 0) for key in "abc"]), key="k")
    deletes_df = make_df(spark, "k string", ["a", "b", "z"])
    table.upsert(make_df(spark, SCHEMA, [("b", 1)]), MERGE_BY_KEY, "run", deletes_df)
    assert values(table.read()) == [("b", 1), ("c", 0)]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.store("t", make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="differ"):
        warehouse.table("t").append(
            make_df(spark, "k string, v string", [("a", "1")]), "second"
        )


def test_conflicting_commit_of_same_version_is_rejected(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).publish(
            f"{tmp_path}/mine", f"{tmp_path}/theirs"
        )


def test_table_name_cannot_cause_path_traversal(spark, warehouse):
    warehouse.store("../out side*", spark.range(1))
    assert warehouse.table_names() == ["../out side*"]
    assert [path.name for path in Path(warehouse.root).parent.iterdir()] == [
        "warehouse"
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_job_settings_do_not_override_explicit_session_config(spark):
    explicit_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    unset_key = [*JOB_SETTINGS][-1]
    session = spark.newSession()
    session.conf.set(explicit_key, "7")
    with_job_settings(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "7",
        JOB_SETTINGS[unset_key],
    )
