"""Tests for jump consistent hashing and slot assignment within shards."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from coverlake.llm import jobs
from coverlake.llm.sharding import (
    assign_shards,
    jump_hash,
    get_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import collect_multiset, documents


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    shard_counts = (1, 24, 2**31 - 1)
    for key, *actual in keys.select(
        "key", *(jump_hash(keys.key, n) for n in shard_counts)
    ).collect():
        assert actual == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    reassigned = collect_multiset(
        get_reassigned_rows(spark.range(50_000).toDF("doc_id"), 24, 25), "shard"
    )
    assert reassigned.keys() == {(24,)} and 1800 < reassigned[24,] < 2200


def test_document_shards_job_on_sample_data(spark, sample_dir, sample_rows):
    rows = jobs.document_shards(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for i, text, *_ in sample_rows
    )
    assert {row.shard for row in rows} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in rows)
    assert_contiguous_slots(rows)


def test_edge_case_rows_round_trip_through_shard_files(spark, mixed_rows, tmp_path):
    rows = mixed_rows + [(7, "a hot row", "en", "web")] * 150
    sharded_df = assign_shards(documents(spark, rows, clashing=True), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(stored_df, "doc_id", "text", "lang", "source") == Counter(
        rows
    )
    assert_contiguous_slots(stored_df.collect())
    first_file_rows = spark.read.parquet(
        str(tmp_path / "shards/shard=0/part=0")
    ).collect()
    assert [row.slot for row in first_file_rows] == list(range(len(first_file_rows)))

    reordered_df = assign_shards(
        documents(spark, rows[::-1], clashing=True).repartition(3), 3
    )
    assert collect_multiset(reordered_df, "text", "shard", "slot") == collect_multiset(
        stored_df, "text", "shard", "slot"
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 24).isEmpty()
