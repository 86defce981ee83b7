"""Tests for the quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverlake.llm import jobs, nbsvm
from coverlake.llm.quality import QualityModel, extract_ngram_features
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_log_count_ratios_match_naive_bayes():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    labels = np.array([1, 1, 0], bool)
    expected = np.log([(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5), 1])
    assert nbsvm.log_count_ratios(rows, labels, 4) == pytest.approx(expected)


def test_separable_rows_lie_on_or_outside_margin():
    rng = np.random.default_rng(0)
    labels = rng.random(200) < 0.7
    rows = [np.append(int(label), 2 + rng.permutation(50)[:5]) for label in labels]
    model = nbsvm.fit(rows, labels, 52, cost=100)
    margins = model.margins(np.concatenate(rows), np.full(200, 6)) * np.where(
        labels, 1, -1
    )
    assert margins.min() == pytest.approx(1, abs=0.1)


def test_features_are_independent_of_batching():
    texts = ["same same", "same word", None, "", "Word!!", "a b c d"]
    unbatched = [
        extract_ngram_features(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
    features, sizes = extract_ngram_features(pa.array(texts))
    assert [
        part.tolist() for part in np.split(features, np.cumsum(sizes)[:-1])
    ] == unbatched


def test_held_out_accuracy_for_both_classes(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"]))
    rows = jobs.document_quality(spark, str(data_dir / "sf0.1")).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.93), (1, 0.99)):
        eval_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) > min_recall


def test_scores_edge_cases_and_detects_junk_with_unseen_words(spark):
    # Synthetic texts; half are made low quality with uppercase and exclamation marks.
    def make_text(i: int) -> str:
        return (
            random_text(i, 30)
            if i % 2
            else random_text(i, 30).upper().replace(" ", "!! ")
        )

    rows = [(i, make_text(i)) for i in range(100, 160)] + edge_case_documents()
    edge_case_labels = [
        (101, 1),
        (102, 1),
        (None, 0),
        (9001, None),
        (9002, 0),
        (9005, 7),
        (404, 1),
    ]
    labels = spark.createDataFrame(
        [(i, i % 2) for i in range(100, 150)] + edge_case_labels, LABEL_SCHEMA
    )
    docs = documents(spark, rows, clashing=True)
    model = QualityModel.fit(docs, with_conflicting_columns(labels), max_documents=40)
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    eval_rows = [row for row in scored if row.doc_id in range(150, 160)]
    assert all(round(row.score) == row.doc_id % 2 for row in eval_rows)


@pytest.mark.parametrize(
    ("labels", "side"), [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0)], -1)]
)
def test_fits_with_empty_or_single_class_labels(spark, labels, side):
    docs = documents(spark, [(1, "some words"), (2, "more words"), (3, None)])
    model = QualityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert {np.sign(row.score - 0.5) for row in model.score(docs).collect()} == {side}
    assert model.score(documents(spark, [])).isEmpty()
