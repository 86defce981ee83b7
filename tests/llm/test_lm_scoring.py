"""Tests for lattice likelihoods against brute-force enumeration of all segmentations."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverlake.llm import jobs
from coverlake.llm.common.batches import to_byte_buffer
from coverlake.llm.lattice import Lattice, Vocabulary
from coverlake.llm.lm_scoring import score_documents
from tests.llm.corpus import documents, lower, edge_case_documents, split_words

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b"ab": -1.2,
    b" a": -0.5,
    b"aba": -3.0,
    b"b ": -0.1,
}
PIECES = list({bytes([byte]): 0 for byte in range(256)} | SCORES)
VOCABULARY = Vocabulary.of(SCORES)


def segmentations(token: bytes) -> Iterator[list[int]]:
    if not token:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if token.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(token[len(piece) :])
            )


def tokenize(text: str | None) -> list[bytes]:
    return [f" {word}".encode() for word in split_words(lower(text))] + [b"\n"]


def expected_baseline_stats(text: str | None, counts: Counter, total: int) -> tuple:
    tokens = tokenize(text)
    baseline = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, baseline


def test_marginals_and_expected_counts_sum_over_all_segmentations():
    tokens = [b" abab", b" ababaabab", b" b", b"\n", " aéab".encode()]
    frequencies = np.array([3, 1, 2, 5, 1])
    marginals, counts = [], np.zeros(len(PIECES))
    for token, frequency in zip(tokens, frequencies):
        paths = list(segmentations(token))
        path_probs = np.exp(
            [VOCABULARY.log_probabilities[path].sum() for path in paths]
        )
        marginals.append(np.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(counts, path, frequency * prob / path_probs.sum())
    lattice = Lattice(VOCABULARY, *to_byte_buffer(pa.array(tokens)))
    assert lattice.log_marginals() == pytest.approx(marginals)
    assert lattice.expected_counts(frequencies) == pytest.approx(counts)


def test_long_sections_preserve_exact_marginals(monkeypatch):
    token_buffer = to_byte_buffer(
        pa.array([b" " + b"ab" * 400, b" ab", b" bb" + b"ab" * 9 + b"bababa"])
    )
    expected = Lattice(VOCABULARY, *token_buffer).log_marginals()
    monkeypatch.setattr("coverlake.llm.lattice.LONGEST_SECTION", 4)
    assert Lattice(VOCABULARY, *token_buffer).log_marginals() == pytest.approx(
        expected, rel=1e-12
    )


def test_document_likelihoods_job_on_sample_data(spark, sample_dir, sample_rows):
    texts = {row[0]: row[1] for row in sample_rows}
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(
        token for i in texts.keys() - held_out_ids for token in tokenize(texts[i])
    )
    rows = jobs.document_likelihoods(spark, sample_dir).collect()
    total = counts.total()
    assert sorted(row[:2] for row in rows) == sorted(
        (i, i in held_out_ids) for i in texts
    )
    for row in rows:
        assert row[2:6] == pytest.approx(
            expected_baseline_stats(texts[row.doc_id], counts, total)
        )

    def mean_token_score(is_junk: bool) -> float:
        eval_rows = [
            r for r in rows if r.held_out and ("%%%" in texts[r.doc_id]) == is_junk
        ]
        return sum(row.score for row in eval_rows) / sum(
            row.n_tokens for row in eval_rows
        )

    assert mean_token_score(is_junk=True) + 1 < mean_token_score(is_junk=False) < 0


def test_edge_case_scores_match_single_local_em_pass(spark):
    rows = [*edge_case_documents(), (1, "ABAB ab\tb"), (2, "aba aba"), (-3, "ab ab ba")]
    docs = documents(spark, rows, clashing=True)
    actual = score_documents(
        docs, VOCABULARY, F.col("doc_id") > 0, em_passes=1
    ).collect()

    counts = Counter(
        token for row in rows if (row[0] or 0) > 0 for token in tokenize(row[1])
    )
    lattice = Lattice(VOCABULARY, *to_byte_buffer(pa.array(counts.keys())))
    fitted_vocab = VOCABULARY.reweighted(
        lattice.expected_counts(np.array(list(counts.values())))
    )
    expected = []
    for doc_id, text, *_ in rows:
        score = (
            Lattice(fitted_vocab, *to_byte_buffer(pa.array(tokenize(text))))
            .log_marginals()
            .sum()
        )
        baseline_stats = expected_baseline_stats(text, counts, counts.total())
        expected.append(
            (doc_id, (doc_id or 0) > 0, *baseline_stats, score / math.log(10))
        )
    assert sorted(map(tuple, actual), key=str) == list(
        map(pytest.approx, sorted(expected, key=str))
    )


def test_empty_training_set_leaves_vocabulary_unchanged(spark):
    row = score_documents(
        documents(spark, [(1, "ab")]), VOCABULARY, F.lit(False)
    ).first()
    initial_score = (
        Lattice(VOCABULARY, *to_byte_buffer(pa.array(tokenize("ab"))))
        .log_marginals()
        .sum()
    )
    assert tuple(row) == pytest.approx(
        (1, False, 2, 0, 0, 0.0, initial_score / math.log(10))
    )


def test_empty_input(spark):
    assert score_documents(documents(spark, []), VOCABULARY, F.lit(True)).isEmpty()
