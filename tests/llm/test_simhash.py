"""Tests for SimHash grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from coverlake.llm import jobs
from coverlake.llm.simhash import SimHash
from tests.llm.corpus import (
    collect_multiset,
    documents,
    min_id_per_component,
    lower,
    random_text,
    split_words,
)
from tests.test_scaling import get_query_plan


def reference_fingerprint(text: str | None) -> int:
    tokens = split_words(lower(text))
    shingles = [
        tokens[i : i + 3] for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def pairs_within_distance(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_id_per_component(len(rows), pairs_within_distance(fingerprints), ids),
        )
    )


def test_simhash_groups_job_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (i, f"{bits:016x}", group) for i, bits, group in expected_groups(sample_rows)
    ]
    assert collect_multiset(jobs.simhash_groups(spark, sample_dir)) == Counter(expected)


def test_groups_and_deduplicates_edge_cases_and_dense_cluster(spark, mixed_rows):
    rows = mixed_rows + [
        (20_000 + i, f"{random_text(7, 300)} {random_text(i, 4)}") for i in range(150)
    ]
    docs = documents(spark, rows, clashing=True)
    simhash = SimHash(page_size=4)
    expected = expected_groups(rows)
    actual = [
        (i, bits % 2**64, group) for i, bits, group in simhash.groups(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)

    deduplicated_df = simhash.drop_duplicates(docs)
    root_indices = min_id_per_component(
        len(rows), pairs_within_distance([row[1] for row in expected]), range(len(rows))
    )
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (expected[root][2],) for root in set(root_indices)
    )


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (7, 3), (0, 1)])
def test_links_match_pairs_within_max_hamming_distance(spark, distance, segments):
    rng, fingerprints = random.Random(distance), set()
    for num_flips in list(range(distance + 3)) * 30:
        value = rng.getrandbits(64)
        flipped = value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        fingerprints |= {value - 2**63, flipped - 2**63}
    fingerprints = sorted(fingerprints)
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    links = SimHash(max_distance=distance, segments=segments).links(nodes).collect()
    assert {frozenset(link) for link in links} == {
        frozenset((fingerprints[a], fingerprints[b]))
        for a, b in pairs_within_distance(fingerprints, distance)
    }


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 3)])
def test_skewed_bucket_candidates_include_all_near_duplicates(
    spark, distance, segments
):
    rng = random.Random(segments)
    base_hash = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 4)) for _ in range(900))
    fingerprints = sorted(
        {(base_hash ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips}
    )
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    simhash = SimHash(max_distance=distance, segments=segments, page_size=4)
    pages = simhash.candidates(nodes).toArrow().to_pylist()
    candidate_pairs = {
        frozenset((page["node"], match)) for page in pages for match in page["matches"]
    }
    assert candidate_pairs >= {
        frozenset((fingerprints[a], fingerprints[b]))
        for a, b in pairs_within_distance(fingerprints, distance)
    }


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    count = 4096
    same_segment_df = spark.range(count).selectExpr(
        "shiftleft(xxhash64(id), 32) AS node"
    )
    candidates_df = SimHash(page_size=1).candidates(same_segment_df)
    assert candidates_df.selectExpr("sum(size(matches))").first()[0] < count**2 / 10


def test_candidate_joins_avoid_broadcast_on_small_input(spark):
    nodes = spark.range(1000).selectExpr("xxhash64(id) AS node")
    joins = [
        line
        for line in get_query_plan(SimHash().candidates(nodes)).splitlines()
        if "Inner" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def test_joins_documents_to_groups_without_broadcast(spark, sample_rows):
    assert "Broadcast" not in get_query_plan(
        SimHash().groups(documents(spark, sample_rows[:20]))
    )


def test_empty_input(spark):
    assert SimHash().groups(documents(spark, [])).isEmpty()
