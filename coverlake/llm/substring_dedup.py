"""Exact substring deduplication using one FM-index per shard.

Matching every document against every shard would be quadratic, so text is sharded by content.
The *anchor* of a window is the minimum hash of its short word n-grams (its minimizer), and
consecutive windows with the same anchor form a *fragment*. Identical windows have identical
anchors, so a shard that holds all fragments of an anchor can find their duplicates independently.

1. Hash the fragments. Drop those whose anchor occurs only once, as they can't contain duplicates,
   and count identical fragments instead of shuffling every copy.
2. Shuffle the text of the remaining fragments to their shards. Each shard builds an index, queries
   it with its fragments, and emits the spans whose matching statistics cover at least one window.
3. If an anchor has too many distinct fragments for one shard, as at the boundary of a very common
   passage, repeat these steps on those fragments with longer n-grams. The recursion ends at the
   latest when each window is its own anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverlake.llm.common import spans
from coverlake.llm.common.batches import (
    Words,
    expand_counts,
    sizes_to_offsets,
    slice_batches,
    chunk_by_size,
    rebatch_by_group,
)
from coverlake.llm.common.rows import pack_rows, text_key, unpack_rows
from coverlake.llm.common.stages import materialize_stage
from coverlake.llm.fm_index import FmIndex

# Base of the polynomial hash over word sequences, modulo 2 ** 64. Any large odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_FRAGMENT_KEY = ["anchor", "content"]


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a window of ``window_words`` words that occurs more than once.

    Duplicates within a document and in repeated rows count too, and all occurrences are removed.
    Text is split on ASCII whitespace without normalisation. The other settings only affect
    performance: ``shard_words`` is the approximate number of words indexed per shard, and
    ``anchor_words`` is the n-gram size of an anchor.
    """

    window_words: int = 35
    anchor_words: int = 12
    shard_words: int = 500_000

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to every row.

        The remaining words are joined by single spaces. Null text has no words, and nothing is
        removed from text shorter than one window. IDs may be null or duplicated. Existing columns
        with these names are overwritten, and empty input produces empty output.
        """
        texts = docs.select(
            text_key().alias("key"), "text", F.lit(1).cast("long").alias("copies")
        )
        spans_by_key = self._repeats(texts).groupBy("key")
        merged_spans = spans_by_key.agg(
            spans.merged(F.collect_set(F.struct("start", "stop"))).alias("spans")
        )
        joined = pack_rows(docs, key=text_key()).join(
            materialize_stage(merged_spans), "key", "left"
        )
        removed_spans = spans.spans_or_empty(F.col("spans"))
        return unpack_rows(
            joined.withColumn("words", spans.extract_words("row.text")),
            n_words=F.size("words").cast("long"),
            n_removed=spans.total_span_length(removed_spans),
            removed_spans=removed_spans,
            kept_text=F.array_join(
                spans.items_outside_spans(F.col("words"), removed_spans), " "
            ),
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Find duplicate spans (``key``, ``start``, ``stop``), counting each text ``copies`` times."""
        occurrences = self._shared_fragments(texts)
        fragments = self._fragment_texts(occurrences, texts)
        shards = fragments.filter("not is_crowded").repartition("anchor")
        intervals = shards.sortWithinPartitions("anchor").mapInArrow(
            self._search_shards, "anchor long, content long, start int, stop int"
        )
        skewed = fragments.filter("is_crowded")
        if not skewed.isEmpty():
            finer_dedup = replace(self, anchor_words=2 * self.anchor_words)
            skewed_texts = skewed.select(
                F.struct(*_FRAGMENT_KEY).alias("key"), "text", "copies"
            )
            intervals = intervals.union(
                finer_dedup._repeats(skewed_texts).select("key.*", "start", "stop")
            )
        absolute_bounds = (
            (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")
        )
        return occurrences.join(materialize_stage(intervals), _FRAGMENT_KEY).select(
            "key", *absolute_bounds
        )

    def _shared_fragments(self, texts: DataFrame) -> DataFrame:
        """Return all occurrences of fragments whose anchor appears more than once."""
        fragment_schema = StructType.fromDDL(
            "offset int, length int, anchor long, content long"
        )
        schema = StructType(
            [texts.schema["key"], texts.schema["copies"], *fragment_schema]
        )
        occurrences = materialize_stage(texts.mapInArrow(self._list_fragments, schema))
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum("copies").alias("copies")
        )
        shared_anchors = materialize_stage(
            anchor_counts.filter("copies > 1").select("anchor")
        )
        return materialize_stage(
            occurrences.join(shared_anchors, "anchor", "left_semi")
        )

    def _fragment_texts(self, occurrences: DataFrame, texts: DataFrame) -> DataFrame:
        """Return distinct fragments with their ``text``, ``copies`` and ``is_crowded`` skew flag."""
        first = F.min(F.struct("key", "offset", "length")).alias("first")
        counts = occurrences.groupBy(*_FRAGMENT_KEY).agg(
            F.sum("copies").alias("copies"), first
        )
        distinct = materialize_stage(counts.select(*_FRAGMENT_KEY, "copies", "first.*"))
        is_skewed = (F.sum("length") > self.shard_words) & (F.count("*") > 1)
        skew_flags = distinct.groupBy("anchor").agg(is_skewed.alias("is_crowded"))
        can_split = self.anchor_words < self.window_words
        fragment_struct = F.struct(
            *_FRAGMENT_KEY,
            "copies",
            "length",
            F.col("is_crowded").isNotNull().alias("is_crowded"),
            spans.span(F.col("offset"), F.col("offset") + F.col("length")).alias(
                "text"
            ),
        )
        fragments_by_key = (
            distinct.join(
                materialize_stage(skew_flags.filter(F.col("is_crowded") & can_split)),
                "anchor",
                "left",
            )
            .groupBy("key")
            .agg(F.collect_list(fragment_struct).alias("fragments"))
        )

        def extract_fragments(words: Column) -> Column:
            def with_text(fragment: Column) -> Column:
                return fragment.withField(
                    "text",
                    F.array_join(spans.items_in_span(words, fragment["text"]), " "),
                )

            return F.transform("fragments", with_text)

        source_texts = fragments_by_key.join(texts.dropDuplicates(["key"]), "key")
        return materialize_stage(
            source_texts.select(
                F.inline(spans.let(spans.extract_words("text"), extract_fragments))
            )
        )

    def _list_fragments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ngram_size = min(self.anchor_words, self.window_words)
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            row_indices, offsets = expand_counts(
                np.maximum(np.diff(words.offsets) - self.window_words + 1, 0)
            )
            if not row_indices.size:
                continue
            starts = words.offsets[row_indices] + offsets
            hasher = _SequenceHasher(words.hashes())
            ngram_hashes = hasher.hash(
                slice(None, -ngram_size), slice(ngram_size, None)
            )
            anchor_positions = _sliding_window_argmin(
                ngram_hashes, self.window_words - ngram_size + 1
            )[starts]
            first_windows = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
            lengths = np.diff(first_windows, append=len(starts)) + self.window_words - 1
            content_hashes = hasher.hash(
                starts[first_windows], starts[first_windows] + lengths
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[first_windows]),
                    "copies": batch["copies"].take(row_indices[first_windows]),
                    "offset": offsets[first_windows].astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": ngram_hashes[anchor_positions[first_windows]].view(
                        np.int64
                    ),
                    "content": content_hashes.view(np.int64),
                }
            )

    def _search_shards(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_offsets in rebatch_by_group(batches, ["anchor"]):
            words_per_anchor = np.diff(
                sizes_to_offsets(batch["length"].to_numpy())[group_offsets]
            )
            for shard in chunk_by_size(words_per_anchor, self.shard_words):
                yield self._search_shard(
                    batch[group_offsets[shard.start] : group_offsets[shard.stop]]
                )

    def _search_shard(self, fragments: pa.RecordBatch) -> pa.RecordBatch:
        """Find each fragment's maximal duplicate spans that are at least one window long."""
        words = Words.of(fragments["text"])
        index = FmIndex(words.codes, words.offsets)
        # Every fragment matches itself in the index; that only counts if it has multiple copies.
        min_matches = np.where(fragments["copies"].to_numpy() > 1, 1, 2)
        match_lengths = index.matching_statistics(
            words.codes, words.offsets, min_matches
        )
        is_maximal = np.diff(match_lengths, prepend=0) >= 0
        match_positions = np.flatnonzero(
            is_maximal & (match_lengths >= self.window_words)
        )
        row_indices = words.owners()[match_positions]
        starts = (match_positions - words.offsets[row_indices]).astype(np.int32)
        fragment_keys = fragments.select(_FRAGMENT_KEY).take(row_indices)
        bounds = [starts, starts + match_lengths[match_positions]]
        return pa.record_batch(
            [*fragment_keys.columns, *bounds], [*_FRAGMENT_KEY, "start", "stop"]
        )


class _SequenceHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
        self._to_origin = np.cumprod(
            np.full(len(word_hashes) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def hash(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Hash each word range. Identical sequences get the same hash regardless of position."""
        return (self._sums[stops] - self._sums[starts]) * self._to_origin[starts]


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum per window of ``width`` hashes, by upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).astype(np.int64)
