"""Tests for source mixing: per-source targets, scheduling and block packing."""

from collections import Counter
from itertools import cycle

import pytest

from coverlake.llm import jobs
from coverlake.llm.mixing import allocate_capped_shares, mix_sources
from tests.llm.corpus import collect_multiset, documents, split_words


def expected_source_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle((3, 1, 2)))), {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {name: weights[name] for name in names if name not in capped}
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_source_targets(sizes)
    assert Counter((row.doc_id, row.size, row.source_size) for row in usage) == Counter(
        (i, len(split_words(text)), sizes[source]) for i, text, _, source in rows
    )
    for row in usage:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_shares(100, [3, 1, 2, 0], [10, 100, 40, 50]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_capped_shares(100, [1, 1], [10, 20]) == [10, 20]


def test_source_mix_job_on_sample_data(spark, sample_dir, sample_rows):
    assert_meets_targets(jobs.source_mix(spark, sample_dir).collect(), sample_rows)


def test_mix_with_edge_cases_is_independent_of_row_order(spark, mixed_rows):
    docs = documents(spark, mixed_rows, clashing=True)
    mix = jobs.training_mix(docs)
    usage = mix.usage().collect()
    assert_meets_targets(usage, mixed_rows)
    reordered_mix = jobs.training_mix(
        documents(spark, mixed_rows[::-1], clashing=True).repartition(3)
    )
    assert collect_multiset(reordered_mix.usage()) == Counter(map(tuple, usage))

    expected_copies = Counter()
    for row in usage:
        expected_copies[row.doc_id,] += -(-row.taken // max(row.size, 1))
    assert mix.documents().columns == docs.columns
    assert collect_multiset(mix.documents(), "doc_id") == +expected_copies


def test_blocks_have_fixed_size_and_every_prefix_matches_weights(spark):
    rows = [
        (i, " ".join(f"{i}.{j}" for j in range(i % 37)), "en", "aabcd"[i % 5])
        for i in range(400)
    ]
    weights = {"a": 5, "b": 2, "c": 1}
    mix = mix_sources(documents(spark, rows), weights, block_words=10)
    blocks = mix.blocks().orderBy("slot").collect()
    block_counts = Counter()
    for count, block in enumerate(blocks, start=1):
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[name] - count * weights.get(name, 0) / 8) < 4
            for name in "abcd"
        )

    for name in weights:
        block_words = [
            split_words(block.text) for block in blocks if block.source == name
        ]
        stream = sum(block_words, [])
        source_words = [
            word for row in rows if row[3] == name for word in split_words(row[1])
        ]
        first_epoch = stream[: len(source_words)]
        second_epoch = stream[len(source_words) :]
        assert {len(words) for words in block_words[:-1]} == {10} and set(
            stream
        ) <= set(source_words)
        assert len(set(first_epoch)) == len(first_epoch) and len(
            set(second_epoch)
        ) == len(second_epoch)
        assert (
            first_epoch != source_words[: len(first_epoch)]
            and second_epoch[:50] != first_epoch[:50]
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_zero_usage(spark, rows):
    mix = jobs.training_mix(documents(spark, rows))
    assert collect_multiset(mix.usage(), "doc_id", "target", "taken") == Counter(
        (i, 0, 0) for i, _ in rows
    )
