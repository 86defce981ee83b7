"""Document quality classifier using NBSVM over hashed n-grams.

Each text is represented by the set of its word unigrams and bigrams and its *word shape* n-grams up
to trigrams. A shape encodes the character classes of a word's first byte and last two bytes, and
whether it repeats the previous word. This detects all-caps text, keyword stuffing and runs of
symbols even in words that are absent from the training data.

The model is fitted on a bounded sample of labelled documents and has a fixed size. It is broadcast
to score each full text within its partition, so scoring never shuffles text.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.llm import nbsvm
from coverlake.llm.common.batches import (
    Words,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    make_batched_text_udf,
)
from coverlake.llm.common.rows import pack_rows, text_key, hash_uniform, unpack_rows
from coverlake.llm.common.stages import materialize_stage
from coverlake.llm.nbsvm import NbSvm

FEATURE_BITS = 22
WORD_ORDER, SHAPE_ORDER = 2, 3

# Any large odd number; multiplying by it mixes a hash into its upper bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Character class per byte: "a" for lowercase and non-ASCII, "A" for uppercase and "0" for digits.
# All other bytes map to themselves.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier that predicts the probability that a text is labelled 1."""

    classifier: NbSvm

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_documents: int = 8_000,
        max_features: int = 25_000_000,
        cost: float = 1.0,
    ) -> "QualityModel":
        """Fit the model on a sample of the ``docs`` whose ``doc_id`` is labelled 0 or 1.

        Sampling stops at ``max_documents``, or once the total feature count reaches
        ``max_features``. Other labels and null ids are ignored. Documents and labels are
        deduplicated, keeping the lower label on conflict. Without labels every score is 0.5.
        """
        raw_labels = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        deduped_labels = (
            raw_labels.filter("label in (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        sample = _collect_training_sample(
            docs.select("doc_id", "text"), deduped_labels, max_documents, max_features
        )
        rows = list(sample["features"].to_numpy())
        is_positive = sample["label"].to_numpy() == 1
        return cls(nbsvm.fit_calibrated(rows, is_positive, 1 << FEATURE_BITS, cost))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to every row, replacing any existing column of that name.

        The score depends only on ``text``, so duplicate rows score the same. Null and blank texts
        have no features and all get the same score. Empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            tuple(self.classifier)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                nbsvm.sigmoid(
                    NbSvm(*broadcast_model.value).margins(
                        *extract_ngram_features(texts)
                    )
                )
            )

        rows = pack_rows(
            docs, score=make_batched_text_udf(predict_proba, "double")("text")
        )
        return unpack_rows(rows, score=F.col("score"))


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, concatenated, and the feature count per text."""
    words = Words.of(texts)
    doc_indices = words.owners()
    doc_prefixes = doc_indices << FEATURE_BITS
    ngram_keys = []
    for tokens, order in (
        (words.hashes(), WORD_ORDER),
        (_word_shape_features(words, doc_indices), SHAPE_ORDER),
    ):
        hashes = np.zeros(len(tokens), np.uint64)
        for offset in range(min(order, len(tokens))):
            count = len(tokens) - offset
            hashes = (hashes[:count] + tokens[offset:]) * _HASH_MULTIPLIER
            features = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            ngram_keys.append(
                (doc_prefixes[:count] | features)[
                    doc_indices[:count] == doc_indices[offset:]
                ]
            )
    pairs = np.sort(np.concatenate([doc_prefixes[:0], *ngram_keys]))
    pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
    features = (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return features, np.bincount(pairs >> FEATURE_BITS, minlength=len(texts))


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_features: int
) -> pa.Table:
    """Collect the ``label`` and ``features`` of the sampled documents in a deterministic order."""
    matched_labels = materialize_stage(
        labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Downsample before the limit; otherwise every partition would send a full sample to one task.
    downsampled = matched_labels.filter(
        hash_uniform("doc_id") * matched_labels.count() < 2 * max_documents
    )
    sampled_labels = downsampled.orderBy(hash_uniform("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = docs.join(F.broadcast(sampled_labels), "doc_id").distinct()
    features = make_batched_text_udf(
        lambda batch: to_list_array(*extract_ngram_features(batch)), "array<int>"
    )("text")
    sort_key = F.xxhash64(text_key()).alias("draw")
    examples = materialize_stage(
        texts.select(sort_key, "label", features.alias("features"))
    )

    sizes = (
        examples.select("draw", F.size("features")).orderBy("draw").limit(max_documents)
    )
    sort_keys, feature_counts = (
        column.to_numpy() for column in sizes.toArrow().columns
    )
    cutoff = sort_keys[sizes_to_offsets(feature_counts)[:-1] < max_features].max(
        initial=np.iinfo(np.int64).min
    )
    return examples.filter(F.col("draw") <= int(cutoff)).toArrow().sort_by("draw")


def _word_shape_features(words: Words, doc_indices: np.ndarray) -> np.ndarray:
    data, offsets = to_byte_buffer(words.vocabulary)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    first, penultimate, last = (
        _BYTE_CLASSES[data[pos]]
        for pos in (first_pos, np.maximum(last_pos - 1, first_pos), last_pos)
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    return (first << 24 | penultimate << 16 | last << 8)[words.codes] | is_repeat
