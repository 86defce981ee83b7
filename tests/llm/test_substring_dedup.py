"""Tests for the FM-index and substring deduplication against brute-force window counts."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverlake.llm import jobs
from coverlake.llm.common.batches import sizes_to_offsets
from coverlake.llm.fm_index import FmIndex, WaveletTree
from coverlake.llm.substring_dedup import SubstringDedup
from tests.llm.corpus import collect_multiset, documents, random_text, split_words


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    doc_words = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [" ".join(w[i : i + window_size]) for i in range(len(w) - window_size + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for row, words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append((row[0], len(words), len(removed), kept_text))
    return results


def assert_removes_duplicates(spark, dedup: SubstringDedup, rows: list[tuple]) -> None:
    deduplicated_df = dedup.remove_repeats(documents(spark, rows, clashing=True))
    actual = collect_multiset(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert actual == Counter(reference_substring_dedup(rows, dedup.window_words))


def test_wavelet_tree_ranks_skewed_symbols():
    rng = np.random.default_rng(0)
    _, symbols = np.unique(rng.zipf(1.3, 3000), return_inverse=True)
    query_symbols = rng.choice(symbols, 500)
    positions = rng.integers(0, 3001, (1, 500))
    assert WaveletTree(symbols).sorted_rank(query_symbols, positions)[0].tolist() == [
        np.sum(symbols < symbol) + np.sum(symbols[:position] == symbol)
        for symbol, position in zip(query_symbols, positions[0])
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abc", min_size=1, max_size=20), min_size=1, max_size=6),
    st.integers(1, 3),
)
def test_matching_statistics(texts, min_occurrences):
    queries = [*texts, "".join(texts)[::-1]]
    _, codes = np.unique(list("".join(queries)), return_inverse=True)
    offsets = sizes_to_offsets([len(text) for text in queries])
    index = FmIndex(codes[: offsets[-2]], offsets[:-1])
    counts = Counter(t[i:j] for t in texts for j in range(len(t) + 1) for i in range(j))
    actual = index.matching_statistics(
        codes, offsets, np.full(len(queries), min_occurrences)
    )
    assert actual.tolist() == [
        sum(counts[text[i:j]] >= min_occurrences for j in range(i + 1, len(text) + 1))
        for text in queries
        for i in range(len(text))
    ]


def test_repeated_passages_job_on_sample_data(spark, sample_dir, sample_rows):
    assert collect_multiset(jobs.repeated_passages(spark, sample_dir)) == Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in reference_substring_dedup(sample_rows, 35)
    )


def test_edge_cases_and_duplicates_at_length_threshold(spark, mixed_rows):
    boundary_rows = [
        (20_001, f"a {random_text(21, 35)} b"),
        (20_002, random_text(21, 35).replace(" ", " \n\t")),
        (20_003, f"c {random_text(22, 34)} d"),
        (20_004, f"e {random_text(22, 34)} f"),
        (20_005, f"{random_text(23, 40)} between {random_text(23, 36)}"),
        (20_006, random_text(21, 35).upper()),
        (20_007, "once " * 35),
        (20_008, "twice " * 36),
        (20_009, "x y z " * 13),
    ]
    assert_removes_duplicates(
        spark, SubstringDedup(shard_words=5000), mixed_rows + boundary_rows
    )


def test_splits_skewed_anchors_without_missing_duplicates(spark):
    rows = [
        (
            i,
            f"{random_text(i, 12, 3)} {random_text(0, 7)} {random_text(i + 500, 12, 3)}",
        )
        for i in range(200)
    ]
    assert_removes_duplicates(
        spark, SubstringDedup(12, anchor_words=3, shard_words=40), rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, random_text(1, 50))]])
def test_input_without_duplicates(spark, rows):
    assert_removes_duplicates(spark, SubstringDedup(), rows)
