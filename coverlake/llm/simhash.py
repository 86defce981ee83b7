"""Near-duplicate detection using SimHash and multi-index hashing.

Follows Charikar (STOC 2002) and Norouzi, Punjani and Fleet, "Fast search in Hamming space with
multi-index hashing" (CVPR 2012). Two fingerprints within Hamming distance ``r`` are within
``r // m`` in at least one of their ``m`` segments. Each segment therefore has a hash table, each
fingerprint probes the small Hamming ball around its own segment value, and every candidate is
verified against the full distance. The search has no false negatives.

Fingerprints are deduplicated before indexing, and each task emits only enough edges to connect its
matches. Two 32-bit segments keep buckets sparse for up to billions of unrelated documents. Buckets
skewed by near duplicates are split into sub-buckets (the ``shelf`` column) by XOR-folding the bits
outside the segment. Flipping one of those bits flips one bit of the sub-bucket id, so a lookup only
probes a Hamming ball of sub-buckets. This avoids all-pairs comparison within a large bucket and
spreads it across tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.common.batches import chunk_by_size, make_batched_text_udf
from coverlake.llm.common.links import spanning_forest_edges, with_component_minimum
from coverlake.llm.common.rows import text_key, unpack_rows, join_source_rows
from coverlake.llm.common.stages import materialize_stage

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 1 << 20
_BUCKET_KEY = ["segment", "bucket"]
_SUB_BUCKET_KEY = [*_BUCKET_KEY, "shelf"]


@dataclass(frozen=True)
class SimHash:
    """Links documents whose fingerprints differ in at most ``max_distance`` bits.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles. A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by
    spaces. Shorter texts form a single shingle, and null or blank texts have fingerprint 0.
    ``segments`` and ``page_size`` affect performance only, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    page_size: int = 1024

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the document's connected component, including its
        own, and is null only if every id in the component is null. Duplicate rows produce duplicate
        results, and empty input produces empty output. Other columns are ignored.
        """
        component_id = F.col("first.key.doc_id").alias("component_id")
        rows, components = self._grouped(docs)
        fingerprint = F.col("node").alias("fingerprint")
        return rows.join(components.hint("merge"), "node").select(
            "key.doc_id", fingerprint, component_id
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one unchanged row per component, chosen by smallest id, then smallest text hash."""
        _, components = self._grouped(docs)
        return unpack_rows(
            join_source_rows(
                components.select("first.key").distinct(), docs, text_key()
            )
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough ``(node, neighbour)`` edges to connect matches among the distinct nodes."""
        return self.candidates(fingerprints).mapInArrow(
            self._verified, "node long, neighbour long"
        )

    def candidates(self, fingerprints: DataFrame) -> DataFrame:
        """Return each ``node`` with its candidate ``matches``, in pages of about ``page_size``."""
        num_pages = F.ceil(F.count("*") / self.page_size)
        entries = fingerprints.select("node", self._buckets(radius=0))
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            F.ceil(F.log2(num_pages)).cast("int").alias("shelf_bits")
        )
        skewed_buckets = materialize_stage(bucket_stats.filter("shelf_bits > 0"))
        sub_bucket_entries = _expand_to_sub_buckets(
            entries, skewed_buckets, radius=F.lit(0)
        )
        # XOR-folding can distribute entries unevenly, so a sub-bucket may need several pages.
        page_counts = (
            sub_bucket_entries.filter("shelf_bits > 0")
            .groupBy(*_SUB_BUCKET_KEY)
            .agg(num_pages.alias("pages"))
        )
        hash_tables = (
            sub_bucket_entries.join(
                materialize_stage(page_counts.filter("pages > 1")),
                _SUB_BUCKET_KEY,
                "left",
            )
            .groupBy(
                *_SUB_BUCKET_KEY,
                F.pmod(F.xxhash64("node"), F.coalesce("pages", F.lit(1))),
            )
            .agg(F.collect_list("node").alias("matches"))
        )
        probes = fingerprints.select(
            "node", self._buckets(self.max_distance // self.segments)
        )
        lookups = _expand_to_sub_buckets(probes, skewed_buckets, radius=F.col("slack"))
        # Force a sort-merge join: Spark estimates the dozens of lookups per fingerprint as one row
        # and would otherwise broadcast them.
        matched = lookups.join(hash_tables.hint("merge"), _SUB_BUCKET_KEY)
        return matched.filter("matches != array(node)").select("node", "matches")

    def _grouped(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``key`` and fingerprint, and each fingerprint's component minimum."""
        fingerprint = make_batched_text_udf(self._fingerprints, "long")("text")
        rows = materialize_stage(
            docs.select(text_key().alias("key"), fingerprint.alias("node"))
        )
        nulls_last_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
        nodes = materialize_stage(
            rows.groupBy("node").agg(F.min(nulls_last_key).alias("first"))
        )
        # A retried task may choose different edges, so materialize them before any shuffle.
        return rows, with_component_minimum(
            nodes, materialize_stage(self.links(nodes)), "first"
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(np.concatenate([self._fingerprint(text) for text in encoded]))

    def _fingerprint(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        shifted = (
            islice(words, i, None) for i in range(min(self.shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
        )
        bit_counts = np.zeros(BITS, np.int64)
        num_shingles = 0
        while (
            batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ).size:
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint16)
            )
            num_shingles += batch.size
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64)

    def _buckets(self, radius: int) -> Column:
        """Generate a row per ``segment`` and ``bucket`` within ``radius`` bits of the node's own.

        ``rest`` holds the bits outside the segment, and ``slack`` is how many of them may differ in
        a match. Each pair only needs to be found in one direction, so higher buckets are skipped.
        """

        def make_mask(bits: Iterable[int]) -> Column:
            return F.lit(np.uint64(sum(1 << bit for bit in bits)).astype(np.int64))

        boundaries = [
            BITS * segment // self.segments for segment in range(self.segments + 1)
        ]
        probe_specs = [
            F.struct(
                F.lit(segment).alias("of"),
                make_mask(bits).alias("own"),
                make_mask(flips).alias("flip"),
            )
            for segment, bits in enumerate(
                range(*bounds) for bounds in pairwise(boundaries)
            )
            for distance in range(radius + 1)
            for flips in combinations(bits, distance)
        ]

        def get_node_bucket(spec: Column) -> Column:
            return F.col("node").bitwiseAND(spec["own"])

        def get_probe_bucket(spec: Column) -> Column:
            return get_node_bucket(spec).bitwiseXOR(spec["flip"])

        def build_probe(spec: Column) -> Column:
            return F.struct(
                spec["of"].alias("segment"),
                get_probe_bucket(spec).alias("bucket"),
                F.col("node").bitwiseXOR(get_node_bucket(spec)).alias("rest"),
                (self.max_distance - F.bit_count(spec["flip"])).alias("slack"),
            )

        pruned_specs = F.filter(
            F.array(*probe_specs),
            lambda spec: get_probe_bucket(spec) <= get_node_bucket(spec),
        )
        return F.inline(F.transform(pruned_specs, build_probe))

    def _verified(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["matches"].value_lengths().to_numpy()
            for chunk in chunk_by_size(sizes, _PAIR_BATCH_SIZE):
                nodes = np.repeat(batch["node"][chunk].to_numpy(), sizes[chunk])
                candidates = batch["matches"][chunk].flatten().to_numpy()
                is_match = (
                    np.bitwise_count((nodes ^ candidates).view(np.uint64))
                    <= self.max_distance
                )
                edges = spanning_forest_edges(nodes[is_match], candidates[is_match])
                yield pa.record_batch(list(edges), ["node", "neighbour"])


def _expand_to_sub_buckets(
    lookups: DataFrame, skewed_buckets: DataFrame, radius: Column
) -> DataFrame:
    """Expand each lookup to one row per sub-bucket (``shelf``) within ``radius`` bits of its own.

    Buckets that are not in ``skewed_buckets`` have only sub-bucket 0.
    """
    num_bits = F.col("shelf_bits")
    zero = F.lit(0).cast("long")

    def make_bit_mask(position: Column) -> Column:
        return F.call_function("shiftleft", zero + 1, position)

    def xor_fold(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", F.col("rest"), shift)
        )

    def extend_flip_masks(masks: Column, position: Column) -> Column:
        below_radius = F.filter(masks, lambda mask: F.bit_count(mask) < radius)
        return F.concat(
            masks,
            F.transform(
                below_radius, lambda mask: mask.bitwiseOR(make_bit_mask(position))
            ),
        )

    shifts = F.sequence(F.lit(0), F.lit(BITS - 1), num_bits)
    sub_bucket = F.aggregate(shifts, zero, xor_fold).bitwiseAND(
        make_bit_mask(num_bits) - 1
    )
    flip_masks = F.aggregate(
        F.sequence(F.lit(0), num_bits - 1), F.array(zero), extend_flip_masks
    )
    return (
        lookups.join(skewed_buckets, _BUCKET_KEY, "left")
        .withColumn("shelf", sub_bucket)
        .withColumn("flips", F.explode_outer(flip_masks))
        .withColumn("shelf", F.zeroifnull(F.col("shelf").bitwiseXOR(F.col("flips"))))
    )
