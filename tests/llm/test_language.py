"""Tests for language identification on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

from coverlake.llm import byte_cnn, jobs
from coverlake.llm.language import LanguageModel
from tests.llm.corpus import collect_multiset, documents, edge_case_documents


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (6, byte_cnn.WINDOW_BYTES))
    classes = np.arange(6) % 3
    untrained = byte_cnn.train(windows, classes, filters_per_width=2, steps=0, seed=0)
    network = byte_cnn.ByteCnn(*(weights.astype(float) for weights in untrained))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(6), classes]).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        delta = rng.normal(0, 1e-4, gradient.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx(
            (gradient * delta).sum(), rel=0.02, abs=1e-7
        )


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    languages = {row[0]: row[2] for row in sample_rows}
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


@pytest.fixture(scope="module")
def model(spark, mixed_rows) -> LanguageModel:
    return LanguageModel.fit(documents(spark, mixed_rows, clashing=True))


def test_model_is_independent_of_ids_sources_and_row_order(spark, mixed_rows, model):
    modified_rows = [
        (0, text, lang, "other") for _, text, lang, _ in reversed(mixed_rows)
    ]
    refitted_model = LanguageModel.fit(documents(spark, modified_rows))
    assert all(map(np.array_equal, refitted_model.network, model.network))


def test_prediction_uses_full_text(spark, sample_rows, model):
    english, german = (
        " ".join(r[1] for r in sample_rows if r[2] == lang) for lang in ("en", "de")
    )
    row = model.identify(
        documents(spark, [(1, english[:200_000] + german * 8)])
    ).first()
    assert row.lang_pred == "de" and 0.8 < row.score < 0.97


def test_identifies_and_filters_edge_case_documents(spark, model):
    docs = documents(spark, edge_case_documents(), clashing=True)
    with_letters = Counter(
        r[:2] for r in edge_case_documents() if any(map(str.isalpha, r[1] or ""))
    )
    rows = model.identify(docs).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        if row[:2] in with_letters:
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        collect_multiset(model.keep_identified(docs, 0), "doc_id", "text")
        == with_letters
    )
    assert model.keep_identified(docs, 0.9).count() == sum(
        row.score >= 0.9 for row in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "no label", None, "web"), (2, "123", "en", "web")]]
)
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs = documents(spark, rows)
    predictions_df = LanguageModel.fit(docs).identify(docs)
    assert collect_multiset(predictions_df, "lang_pred", "score") == Counter(
        [("und", 0)] * len(rows)
    )
