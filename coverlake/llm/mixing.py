"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot ``n`` of the schedule selects a source by looking up the ``n``-th van der Corput
point in the cumulative weights, and a source's ``k``-th slot gets its ``k``-th block. Any range of
consecutive slots therefore approximates the target proportions. The schedule length is a power of
two, so the points form a uniform grid and each source gets exactly its allocated number of blocks;
unused slots stay empty.

Planning a mix shuffles only ids and sizes. Offsets and ranks use bucketed running totals, so no
task holds an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.common.rows import (
    repeat_rows,
    row_key,
    unpack_rows,
    join_source_rows,
)
from coverlake.llm.common.running import with_exclusive_running_total
from coverlake.llm.common.spans import items_in_span, let, word_count, extract_words
from coverlake.llm.common.stages import materialize_stage

# The allocation table has one row per source and is broadcast, so larger inputs are rejected.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document spans to the blocks of a mix.

    Each row of ``pieces`` maps the word span ``[start, stop)`` of a document in a given ``epoch``
    to offset ``place`` in the block at ``slot``. ``members`` has one row per row of ``docs``.
    """

    docs: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        words_used = self.pieces.groupBy("key", "copy").agg(
            F.expr("sum(stop - start)").alias("taken")
        )
        return self.members.join(words_used, ["key", "copy"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each full input row, unchanged, once per epoch that uses any of its words."""
        sampled_keys = self.pieces.filter("start = 0").select("key")
        return unpack_rows(
            join_source_rows(sampled_keys, self.docs, row_key(self.docs))
        )

    def blocks(self) -> DataFrame:
        """Return ``source``, ``doc_ids`` and ``text`` (one line per document) per used ``slot``."""

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text", F.array_join(items_in_span(words, span), " ")
                )

            return F.transform("pieces", with_text)

        spans_by_doc = self.pieces.groupBy("key", "copy").agg(
            F.collect_list(F.struct("slot", "place", "start", "stop")).alias("pieces")
        )
        spans = join_source_rows(spans_by_doc, self.docs, row_key(self.docs)).select(
            "row.doc_id",
            "row.source",
            F.inline(let(extract_words("row.text"), extract_spans)),
        )
        lines = F.sort_array(F.collect_list(F.struct("place", "doc_id", "text")))
        return spans.groupBy("slot", "source").agg(
            lines["doc_id"].alias("doc_ids"),
            F.array_join(lines["text"], "\n").alias("text"),
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated by ``source``.

    ``weights`` maps source names to weights; missing sources get 0. A sequence is instead cycled
    over the sources in code point order, nulls last. Each source is capped at ``max_epochs`` times
    its word count, and the excess is redistributed to the others by weight. Each source contributes
    its target, rounded to the nearest word.

    Null is treated as a regular source. Null and blank texts have no words and are never sampled.
    Duplicate rows count as separate documents, and long texts span as many blocks as needed. The
    mix is deterministic for a given ``seed`` regardless of row order, and empty for empty input.
    """
    sizes = docs.select(
        row_key(docs).alias("key"), "source", word_count("text").alias("size")
    )
    doc_stats = materialize_stage(
        sizes.groupBy(*sizes.columns).agg(F.count("*").alias("copies"))
    )
    allocations, block_counts = _plan_source_allocations(
        doc_stats, weights, budget, max_epochs, block_words
    )
    doc_allocations = repeat_rows(doc_stats, "copies", "copy").join(
        F.broadcast(allocations),
        F.col("source").cast("string").eqNullSafe(F.col("name")),
    )
    spans = _pieces(doc_allocations, block_words, seed)
    schedule = _schedule_blocks(allocations, block_counts)
    return MixPlan(docs, doc_allocations, spans.join(schedule, ["stream", "block"]))


def allocate_capped_shares(
    amount: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``amount`` by weight, redistributing any excess over a cap proportionally."""
    shares = [0.0] * len(weights)
    active_indices = (i for i, weight in enumerate(weights) if weight > 0)
    saturation_order = sorted(active_indices, key=lambda i: caps[i] / weights[i])
    remaining_weights = list(accumulate(weights[i] for i in reversed(saturation_order)))
    for i in saturation_order:
        shares[i] = min(float(caps[i]), amount * weights[i] / remaining_weights.pop())
        amount -= shares[i]
    return shares


def _plan_source_allocations(
    doc_stats: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> tuple[DataFrame, list[int]]:
    """Return the per-source allocation table, keyed by ``stream`` index, and the block counts."""
    totals = doc_stats.groupBy(F.col("source").cast("string").alias("name")).agg(
        F.sum("copies").alias("documents"),
        F.expr("sum(size * copies)").alias("source_size"),
    )
    sources = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("name")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group the small ones."
        )
    names = sources["name"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    caps = [max_epochs * size for size in sizes]
    targets = allocate_capped_shares(
        budget * sum(sizes), [weights.get(name, 0) for name in names], caps
    )
    block_counts = [math.ceil(round(target) / block_words) for target in targets]
    boundaries = [0, *accumulate(block_counts)]
    int_columns = {
        "stream": range(len(names)),
        "quota": map(round, targets),
        "first_point": boundaries[:-1],
        "end_point": boundaries[1:],
    }
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    for name, values in int_columns.items():
        sources = sources.append_column(name, pa.array(values, pa.int64()))
    return doc_stats.sparkSession.createDataFrame(sources), block_counts


def _pieces(doc_allocations: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans that make up each ``block`` of each ``stream``."""
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size"))
    doc_epochs = doc_allocations.filter("size > 0 and quota > 0").select(
        "key",
        "copy",
        "size",
        "stream",
        "quota",
        "documents",
        F.explode(epochs).alias("epoch"),
    )
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", "key", "copy")
    doc_offsets = with_exclusive_running_total(
        doc_epochs,
        "begin",
        F.col("size"),
        group="stream",
        stretch=F.struct("epoch", F.pmod(shuffle_key, F.ceil(F.sqrt("documents")))),
        order=[shuffle_key, "key", "copy"],
    )
    within_quota = doc_offsets.filter("begin < quota").withColumn(
        "end", F.expr("least(begin + size, quota)")
    )
    block_ids = F.expr(
        f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    )
    span_start = F.greatest("begin", F.col("block") * block_words)
    span_end = F.least("end", (F.col("block") + 1) * block_words)
    return within_quota.withColumn("block", F.explode(block_ids)).select(
        "stream",
        "block",
        "key",
        "copy",
        "epoch",
        (span_start % block_words).alias("place"),
        (span_start - F.col("begin")).cast("int").alias("start"),
        (span_end - F.col("begin")).cast("int").alias("stop"),
    )


def _schedule_blocks(allocations: DataFrame, block_counts: list[int]) -> DataFrame:
    """Return the ``stream`` and ``block`` assigned to each ``slot``."""
    total_blocks = sum(block_counts)
    num_bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = sum(
        F.getbit("id", F.lit(i)) * (1 << num_bits - 1 - i) for i in range(num_bits)
    )
    points = allocations.sparkSession.range(1 << num_bits).select(
        F.col("id").alias("slot"), bit_reversed.alias("point")
    )
    # Bin by the mean source width to turn the range join on cumulative weights into an equi-join.
    bin_width = total_blocks // max(len(block_counts), 1) + 1
    bins = F.expr(f"sequence(first_point div {bin_width}, end_point div {bin_width})")
    ranges = allocations.select(
        "stream", "first_point", "end_point", F.explode(bins).alias("cell")
    )
    in_range = (
        f"cell = point div {bin_width} and first_point <= point and point < end_point"
    )
    return with_exclusive_running_total(
        points.join(F.broadcast(ranges), F.expr(in_range)).select("slot", "stream"),
        "block",
        F.lit(1),
        group="stream",
        stretch=F.shiftright("slot", (num_bits + 1) // 2),
        order=["slot"],
    )
