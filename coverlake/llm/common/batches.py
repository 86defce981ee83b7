"""Helpers for processing Arrow batches in size-bounded chunks within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Target bytes of text per slice. Texts are never split, so a slice may exceed this by one text.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Text ``i`` maps to ``codes[offsets[i]:offsets[i + 1]]``."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def make_batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(byte_sizes(texts), SLICE_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return F.arrow_udf(apply_to_slices, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices with roughly ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        for chunk in chunk_by_size(byte_sizes(batch[column]), target_bytes):
            yield batch[chunk]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by the numeric columns ``keys`` so that no group spans two batches.

    Yields each batch with its group offsets. The caller is responsible for bounding group size.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        pending = [rows[offsets[-1] :]]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return slices whose ``sizes`` sum to at most ``limit``, excluding each slice's last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]`` as two parallel arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - sizes_to_offsets(counts)[indices]


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts`` into one byte buffer and return it with their offsets."""
    buffer = b"".join(
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(buffer, np.uint8), sizes_to_offsets(byte_sizes(texts))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and per-list ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
