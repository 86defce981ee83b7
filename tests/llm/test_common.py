"""Tests for the shared text operator helpers against brute-force references."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coverlake.llm.common import spans
from coverlake.llm.common.batches import Words, chunk_by_size, rebatch_by_group
from coverlake.llm.common.links import spanning_forest_edges
from coverlake.llm.common.rows import repeat_rows
from coverlake.llm.common.running import with_exclusive_running_total
from tests.llm.corpus import min_id_per_component, split_words

property_test = settings(deadline=None, database=None, derandomize=True)


@property_test
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0abé", max_size=12)))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [decoded[a:b] for a, b in pairwise(words.offsets)] == [
        split_words(text) for text in texts
    ]


@property_test
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunks_cover_all_items_and_split_at_size_limit(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@property_test
@given(st.lists(st.integers(-3, 6), min_size=1), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_group(batches, ["key"])
        for start, stop in pairwise(offsets)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


@property_test
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24))))
def test_spanning_forest_preserves_connected_components(edges):
    forest = list(zip(*spanning_forest_edges(*np.array(edges, int).reshape(-1, 2).T)))
    component_ids = min_id_per_component(25, edges, range(25))
    assert min_id_per_component(25, forest, range(25)) == component_ids
    assert len(forest) == 25 - len(set(component_ids))


def test_running_totals_carry_across_buckets_and_keep_null_groups(spark):
    df = spark.range(200).withColumn("team", F.nullif(F.col("id") % 3, F.lit(0)))
    totals_df = with_exclusive_running_total(
        df,
        "before",
        F.col("id"),
        group="team",
        stretch=F.expr("id div 17"),
        order=["id"],
    )
    assert {row.id: row.before for row in totals_df.collect()} == {
        i: sum(range(i % 3, i, 3)) for i in range(200)
    }


def test_repeat_rows_numbers_copies_across_chunks(spark):
    repeated_df = repeat_rows(spark.range(25_001, 25_002), "id", "number")
    assert sorted(row.number for row in repeated_df.collect()) == list(range(25_001))


def test_merged_spans_cover_the_same_positions(spark):
    rng = random.Random(0)
    cases = [
        [
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(25), k=i % 8)
        ]
        for i in range(200)
    ]
    df = spark.createDataFrame(zip(cases), "given array<struct<start:int,stop:int>>")
    merged_col = spans.merged(F.col("given"))
    uncovered_col = spans.items_outside_spans(
        F.sequence(F.lit(0), F.lit(29)), merged_col
    )
    actual_df = df.select(
        "given", merged_col, spans.total_span_length(merged_col), uncovered_col
    )
    for input_spans, merged_spans, total_length, uncovered in actual_df.collect():
        positions = {position for span in input_spans for position in range(*span)}
        assert [
            position for span in merged_spans for position in range(*span)
        ] == sorted(positions)
        assert all(left.stop < right.start for left, right in pairwise(merged_spans))
        assert (total_length, uncovered) == (
            len(positions),
            sorted(set(range(30)) - positions),
        )
