"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set, so documents are scanned without a
shuffle. A document n-gram whose hash is in the set is verified word by word, and only verified
hits are shuffled. A benchmark too large for one broadcast is split into shards, with one scan per
shard. Everything runs as native Spark expressions.

Words are runs of digits, letters A-Z (case-insensitive) and non-ASCII characters. An n-gram is
``window_words`` consecutive words of an item, or all words of a shorter item. Null texts, texts
without words and empty benchmarks match nothing. Ids may be null, duplicate rows get identical
results, and empty input produces empty output.
"""

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.common import spans
from coverlake.llm.common.rows import pack_rows, text_key, unpack_rows
from coverlake.llm.common.stages import materialize_stage

# All non-alphanumeric ASCII characters. Java regexes match an explicit list faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Maximum broadcast overhead per element (word or item id) and per n-gram row, excluding text.
_ELEMENT_BYTES, _ROW_BYTES = 16, 128


@dataclass(frozen=True)
class Benchmark:
    """Test ``items``, with ``item_id`` and ``text`` columns, that training data must not contain."""

    items: DataFrame
    window_words: int = 10
    max_broadcast_bytes: int = 256 << 20

    def find(self, docs: DataFrame) -> DataFrame:
        """Annotate each row with its benchmark matches, replacing columns of the same names.

        ``hit_spans`` holds the word spans covered by matching n-grams, ``n_hit`` counts those words,
        and ``item_ids`` lists the matched items in sorted order. Items with a null id produce hits
        but are not listed.
        """
        hit_spans = spans.spans_or_empty(F.col("spans"))
        return unpack_rows(
            self._with_hits(docs, "left"),
            n_words=F.col("n_words"),
            n_hit=spans.total_span_length(hit_spans),
            hit_spans=hit_spans,
            item_ids=F.coalesce("item_ids", F.array()),
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop rows with any benchmark match and return the rest unchanged."""
        return unpack_rows(self._with_hits(docs, "left_anti"))

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from each row's text."""
        text = F.col("row.text")
        leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        unmatched_words = spans.items_outside_spans(
            spans.extract_words(text, f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
            F.col("spans"),
        )
        cleaned = F.when(
            F.col("spans").isNotNull(),
            F.concat(leading_separators, F.array_join(unmatched_words, "")),
        )
        row = F.col("row").withField("text", cleaned.otherwise(text))
        return unpack_rows(self._with_hits(docs, "left").withColumn("row", row))

    def _with_hits(self, docs: DataFrame, how: str) -> DataFrame:
        ngrams = materialize_stage(self._windows())
        num_shards = (
            math.ceil(_estimate_broadcast_bytes(ngrams) / self.max_broadcast_bytes) or 1
        )
        shard_hits = (
            materialize_stage(
                _scan(docs, ngrams.filter(F.pmod("hash", F.lit(num_shards)) == shard))
            )
            for shard in range(num_shards)
        )
        hits_by_key = reduce(DataFrame.union, shard_hits).groupBy("key")
        merged_hits = hits_by_key.agg(
            spans.merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
        packed_docs = pack_rows(
            docs, key=text_key(), n_words=spans.word_count("text", _WORD_PATTERN)
        )
        return packed_docs.join(materialize_stage(merged_hits), "key", how)

    def _windows(self) -> DataFrame:
        """Return each distinct n-gram (``window``) with its ``hash`` and ``item_ids``."""
        ngram_length = F.least(F.size("words"), F.lit(self.window_words))
        tokenized = self.items.select("item_id", _words("text").alias("words"))
        exploded = tokenized.select("*", F.posexplode("words").alias("start", "word"))
        return (
            exploded.filter(F.col("start") + ngram_length <= F.size("words"))
            .groupBy(F.slice("words", F.col("start") + 1, ngram_length).alias("window"))
            .agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("hash", F.xxhash64("window"))
        )


def _words(text_col: str) -> Column:
    """Tokenize ``text_col``, lowercasing only A-Z. ASCII text uses the much faster ``lower``."""
    lowered = F.when(F.length(text_col) == F.octet_length(text_col), F.lower(text_col))
    translated = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    return spans.extract_words(lowered.otherwise(translated), _WORD_PATTERN)


def _estimate_broadcast_bytes(ngrams: DataFrame) -> int:
    elements = F.concat("window", F.col("item_ids").cast("array<string>"))
    array_bytes = (
        F.octet_length(F.array_join(elements, "")) + F.size(elements) * _ELEMENT_BYTES
    )
    return ngrams.select(F.zeroifnull(F.sum(array_bytes + _ROW_BYTES))).first()[0]


def _scan(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return ``key``, ``spans`` and ``item_ids`` for documents containing any of ``ngrams``."""
    # Hash an n-gram only where its first word matches, so short items need no separate scan.
    first_words = ngrams.select(
        F.col("window")[0].alias("word"), F.size("window").alias("length")
    )
    tokenized = docs.select(text_key().alias("key"), _words("text").alias("words"))
    # Force evaluation: codegen defers a column to its first use, which would hash the text per hit.
    evaluated = tokenized.select(F.inline(F.array(F.struct("key", "words"))))
    candidate = F.slice("words", F.col("start") + 1, F.col("length"))
    # Use array_contains because Spark would make an equality comparison part of the join key.
    is_exact_match = F.array_contains(F.array("window"), candidate)
    hits = (
        evaluated.select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(first_words.distinct()), "word")
        .filter(F.col("start") + F.col("length") <= F.size("words"))
        .join(
            F.broadcast(ngrams),
            (F.xxhash64(candidate) == F.col("hash")) & is_exact_match,
        )
    )
    return hits.groupBy("key").agg(
        F.collect_set(
            spans.span(F.col("start"), F.col("start") + F.col("length"))
        ).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )
