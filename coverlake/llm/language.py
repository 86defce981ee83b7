"""Language identification with a byte-level convolutional neural network.

The network is trained on windows from a bounded sample of labelled documents, then broadcast.
Inference processes each full text as a batch of overlapping windows within its partition, so no
shuffle is needed. Predictions depend only on the ``text`` column.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm import byte_cnn
from coverlake.llm.byte_cnn import PADDING, STRIDE, WINDOW_BYTES, ByteCnn
from coverlake.llm.common.batches import (
    to_byte_buffer,
    expand_counts,
    make_batched_text_udf,
)
from coverlake.llm.common.rows import pack_rows, hash_uniform, unpack_rows
from coverlake.llm.common.spans import let

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Training windows per sampled text: the minimum for a full sample, the maximum for a small one.
FEWEST_WINDOWS, MOST_WINDOWS = 8, 64

_INFERENCE_BATCH_SIZE = 1 << 15
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MAY_BE_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        max_documents: int = 10_000,
        filters_per_width: int = 16,
        steps_per_language: int = 150,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of at most ``max_documents`` rows.

        Sampling is stratified with an equal quota per language and is determined by text hashes.
        Rows with no label or no letters are ignored; if none remain, the model has no languages.
        """
        sample = _sample_training_windows(labelled_docs, max_documents, seed)
        if not len(sample):
            return cls((), None)
        languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, offsets = to_byte_buffer(sample["windows"].combine_chunks().flatten())
        windows = _windows(data, offsets[:-1], offsets[1:])
        steps = steps_per_language * len(languages)
        classes = classes.repeat(len(windows) // len(sample))
        network = byte_cnn.train(windows, classes, filters_per_width, steps, seed)
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, replacing existing columns with those names.

        The score is the predicted language's mean probability across the text's windows, weighted
        by letter count. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model has no languages. Ties are broken alphabetically. Duplicate rows get
        identical results, and empty input yields empty output.
        """
        packed = pack_rows(docs, found=self._prediction(docs))
        return unpack_rows(
            packed, lang_pred=F.col("found.lang"), score=F.col("found.score")
        )

    def keep_identified(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that contain a letter and score at least ``min_score``.

        Rows are returned unchanged. The score check is skipped if the model has no languages.
        """
        docs_with_letters = docs.filter(_has_letter())
        if not self.languages:
            return docs_with_letters
        return docs_with_letters.filter(self._prediction(docs)["score"] >= min_score)

    def _prediction(self, docs: DataFrame) -> Column:
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        languages = self.languages
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            tuple(self.network)
        )

        def predict(texts: pa.Array) -> pa.Array:
            probs = _predict_language_shares(ByteCnn(*broadcast_weights.value), texts)
            top_langs = pa.array(languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [top_langs, probs.max(axis=1)], ["lang", "score"]
            )

        prediction = make_batched_text_udf(predict, "lang string, score double")("text")
        return F.when(_has_letter(), prediction).otherwise(unknown)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_windows(
    labelled_docs: DataFrame, max_documents: int, seed: int
) -> pa.Table:
    """Return ``lang`` and randomly placed ``windows`` for sampled rows, in deterministic order."""
    docs = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        "lang is not null"
    )
    counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    rates = [max_documents / len(counts) / count for count in counts.values()]
    rate = F.map_from_arrays(F.lit(list(counts)).cast("array<string>"), F.lit(rates))[
        F.col("lang")
    ]
    windows_per_doc = FEWEST_WINDOWS * max_documents // max(sum(counts.values()), 1)
    window_ids = F.sequence(
        F.lit(1), F.lit(min(max(windows_per_doc, FEWEST_WINDOWS), MOST_WINDOWS))
    )

    def sample_windows(text: Column) -> Column:
        num_starts = F.greatest(F.length(text) - WINDOW_BYTES, F.lit(0)) + 1
        starts = F.transform(
            window_ids, lambda n: (hash_uniform("draw", n) * num_starts).cast("int") + 1
        )
        return F.transform(
            starts, lambda start: F.substring(text, start, F.lit(WINDOW_BYTES))
        )

    prefixed_text = F.concat(F.lit(" "), "text").cast("binary")
    sample = (
        docs.withColumn("draw", hash_uniform(F.lit(seed), "text"))
        .filter((F.col("draw") < rate) & _has_letter())
        .select("draw", "lang", let(prefixed_text, sample_windows).alias("windows"))
    )
    return sample.distinct().orderBy("draw", "lang").limit(max_documents).toArrow()


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract lowercased byte windows at ascending ``starts``, padded from ``ends`` onwards."""
    start, stop = starts[0], starts[-1] + WINDOW_BYTES
    padded = np.pad(_LOWER_CASE[data[start:stop]], (0, WINDOW_BYTES))
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts - start]
    partial_idx = np.flatnonzero(ends - starts < WINDOW_BYTES)
    is_text = np.arange(WINDOW_BYTES) < (ends - starts)[partial_idx, None]
    windows[partial_idx] = np.where(is_text, windows[partial_idx], PADDING)
    return windows


def _predict_language_shares(network: ByteCnn, texts: pa.Array) -> np.ndarray:
    """Return a probability matrix with one row per text and one column per language.

    Each text is prefixed with a space so that its first word is treated like any other.
    """
    data, offsets = to_byte_buffer(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
    )
    text_idx, window_idx = expand_counts(-(-np.diff(offsets) // STRIDE))
    starts = offsets[text_idx] + window_idx * STRIDE
    ends = offsets[text_idx + 1]
    scores = np.zeros((len(texts), len(network.output_bias)))
    for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _windows(data, starts[batch], ends[batch])
        letter_counts = np.count_nonzero(
            _MAY_BE_LETTER[windows[:, :STRIDE]], axis=1, keepdims=True
        )
        np.add.at(
            scores, text_idx[batch], network.probabilities(windows) * letter_counts
        )
    return scores / np.maximum(scores.sum(axis=1, keepdims=True), np.finfo(float).tiny)
