"""Near-duplicate detection for embeddings using binary codes and exact cosine verification.

1. Collapse identical vectors into one node and encode each node as a binary code with correction
   factors.
2. Use random-hyperplane LSH to split each label into buckets (cells) of about ``cell_rows`` nodes,
   with enough independent hash tables that a similar pair collides in at least one. Split skewed
   cells into tiles so that task memory is bounded for any data distribution.
3. Shuffle only the codes to the tiles, where similarity estimates and their confidence bounds prune
   nearly all pairs. Join the full vectors only to nodes that remain in a candidate pair.
4. Verify each candidate's exact cosine similarity in the first table where it collides. Each tile
   emits node degrees and a spanning forest instead of the full list of pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.binary_codes import CODE_COLUMNS, Codes, Rotation
from coverlake.llm.common.batches import to_list_array, rebatch_by_group
from coverlake.llm.common.links import spanning_forest_edges, with_component_minimum
from coverlake.llm.common.rows import digest
from coverlake.llm.common.stages import materialize_stage

_CELL_BITS = 32
_TILE_KEYS = ["space", "cell", "left_part", "right_part"]


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors with the same label and dimension whose cosine similarity is >= ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed by LSH
    with probability at most ``miss_rate``, regardless of dataset size; more similar pairs are missed
    far less often. A true match is pruned only if its similarity is underestimated by
    ``deviations`` standard deviations.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-5
    deviations: float = 6.0
    cell_rows: int = 1024
    tile_rows: int = 1536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Assign each (``vec_id``, ``embedding``, ``label``) row to a near-duplicate group.

        ``n_links`` is the number of other rows directly linked to the row, including duplicates.
        ``component_id`` is the minimum ID in its connected component, and ``kept`` is true if that
        is the row's own ID. A row has no links if its label is null or its vector is null, all
        zeros, or contains a null or non-finite value. A null ID is used as the component ID only if
        the group has no other ID. Extra columns are ignored, and empty input yields empty output.
        """
        dedup_key = F.when(_is_comparable(), digest(F.col("label"), F.col("embedding")))
        keyed = embeddings.select(
            "vec_id", "label", "embedding", dedup_key.alias("identity")
        )
        distinct = (
            keyed.filter("identity is not null")
            .groupBy("identity")
            .agg(
                F.any_value("label").alias("label"),
                F.any_value("embedding").alias("embedding"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
        )
        nodes = materialize_stage(
            distinct.withColumn("node", F.monotonically_increasing_id())
        )
        links = materialize_stage(self._links(self._encoded(nodes)))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        members = nodes.select("node", "identity", "first_id", "copies")
        components = with_component_minimum(members, links.drop("links"), "first_id")
        component_id = F.coalesce("first_id", "vec_id")
        return keyed.join(
            components.join(degrees, "node", "left"), "identity", "left"
        ).select(
            "vec_id",
            (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def tables(self, bits: int) -> int:
        """Return the number of ``bits``-hyperplane LSH tables needed to meet ``miss_rate``."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if bits
            else 1
        )

    def _encoded(self, nodes: DataFrame) -> DataFrame:
        """Add each node's binary code, LSH ``cells`` and (label, dimension) ``space`` ID."""
        with_dims = nodes.withColumn("dimensions", F.size("embedding"))
        bits = F.greatest(F.ceil(F.log2(F.count("*") / self.cell_rows)), F.lit(0))
        spaces = with_dims.groupBy("label", "dimensions").agg(
            F.min("node").alias("space"), bits.alias("bits")
        )
        vector_type = nodes.schema["embedding"].dataType.simpleString()
        base_schema = f"node long, space long, copies long, embedding {vector_type}"
        with_space = with_dims.join(
            materialize_stage(spaces), ["label", "dimensions"]
        ).drop("label", "identity")
        return materialize_stage(
            with_space.mapInArrow(
                self._encode, f"{base_schema}, cells array<long>, {CODE_COLUMNS}"
            )
        )

    def _links(self, encoded: DataFrame) -> DataFrame:
        """Return per-tile degrees (``links``) and spanning edges (``node``, ``neighbour``)."""
        exploded = encoded.withColumn("cell", F.explode("cells"))
        num_parts = F.ceil(F.count("*") / self.tile_rows).alias("parts")
        skewed_cells = materialize_stage(
            exploded.groupBy("space", "cell").agg(num_parts).filter("parts > 1")
        )
        tiled_codes = (
            exploded.drop("copies", "embedding", "cells")
            .join(skewed_cells, ["space", "cell"], "left")
            .fillna({"parts": 1})
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("left_part", F.least("part", "other"))
            .withColumn("right_part", F.greatest("part", "other"))
            .drop("parts", "other")
        )
        candidate_schema = ", ".join(
            f"{name} long" for name in (*_TILE_KEYS, "part", "node")
        )
        candidates = _partition_by_tile(tiled_codes).mapInArrow(
            self._screen, candidate_schema
        )
        return _partition_by_tile(
            candidates.join(encoded.drop("space"), "node")
        ).mapInArrow(self._recompute, "node long, neighbour long, links long")

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(lambda dimensions: Rotation(dimensions, self.seed))
        for batch in batches:
            shapes = np.column_stack([batch["dimensions"], batch["bits"]])
            for shape in np.unique(shapes, axis=0):
                rows, (dimensions, bits) = (
                    batch.filter((shapes == shape).all(1)),
                    shape.tolist(),
                )
                unit_vectors = _unit_vectors(rows)
                passthrough = {
                    name: rows[name]
                    for name in ("node", "space", "copies", "embedding")
                }
                cells = {"cells": self._cells(unit_vectors, bits)}
                yield pa.record_batch(
                    passthrough | cells | get_rotation(dimensions).encode(unit_vectors)
                )

    def _cells(self, unit_vectors: np.ndarray, bits: int) -> pa.Array:
        """Return a cell ID per vector and table, packing the table index and hyperplane signs."""
        rng = np.random.default_rng([self.seed, bits, 1])
        num_tables = self.tables(bits)
        cells = np.empty((len(unit_vectors), num_tables), np.int64)
        for table in range(num_tables):
            sign_bits = (
                unit_vectors @ rng.standard_normal((unit_vectors.shape[1], bits)) > 0
            )
            cells[:, table] = table << _CELL_BITS | sign_bits @ (1 << np.arange(bits))
        return to_list_array(cells.ravel(), np.full(len(unit_vectors), num_tables))

    def _doubtful_pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
        """Yield each tile's left and right rows with a mask of pairs the codes cannot prune."""
        for rows, offsets in rebatch_by_group(batches, _TILE_KEYS):
            is_right = rows["part"].to_numpy() == rows["right_part"].to_numpy()
            is_left = rows["part"].to_numpy() == rows["left_part"].to_numpy()
            for start, stop in pairwise(offsets.tolist()):
                if stop - start < 2 or not (is_left[start] and is_right[stop - 1]):
                    continue
                left = rows[start : start + is_left[start:stop].sum()]
                right = rows[stop - is_right[start:stop].sum() : stop]
                is_candidate = Codes.read(left).may_reach(
                    Codes.read(right), self.threshold, self.deviations
                )
                if is_right[start]:
                    is_candidate = np.triu(is_candidate, 1)
                if is_candidate.any():
                    yield left, right, is_candidate

    def _screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, is_candidate in self._doubtful_pairs(batches):
            candidates = pa.concat_batches(
                [left.filter(is_candidate.any(1)), right.filter(is_candidate.any(0))]
            )
            _, unique_idx = np.unique(candidates["node"], return_index=True)
            yield candidates.select([*_TILE_KEYS, "part", "node"]).take(unique_idx)

    def _recompute(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, is_candidate in self._doubtful_pairs(batches):
            left_cells = _matrix(left["cells"])
            right_cells = _matrix(right["cells"])
            for prev_table in range(left["cell"][0].as_py() >> _CELL_BITS):
                is_candidate &= (
                    left_cells[:, prev_table, None] != right_cells[:, prev_table]
                )
            left_idx = np.flatnonzero(is_candidate.any(1))
            right_idx = np.flatnonzero(is_candidate.any(0))
            if left_idx.size:
                left = left.take(left_idx)
                right = right.take(right_idx)
                is_similar = (
                    _unit_vectors(left) @ _unit_vectors(right).T >= self.threshold
                )
                yield from _emit_degrees_and_edges(
                    left, right, is_similar & is_candidate[np.ix_(left_idx, right_idx)]
                )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return F.col("label").isNotNull() & is_finite & is_nonzero


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "part", "node")


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalise embeddings in float64, first scaling by a power of two to avoid overflow."""
    vectors = _matrix(batch["embedding"]).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _emit_degrees_and_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each node's linked row count, then spanning forest edges with ``links`` set to 0."""
    columns = ["node", "neighbour", "links"]
    for src, dst, mask in ((left, right, adjacency), (right, left, adjacency.T)):
        yield pa.record_batch(
            [src["node"], src["node"], mask @ dst["copies"].to_numpy()], columns
        )
    left_idx, right_idx = np.nonzero(adjacency)
    forest = spanning_forest_edges(
        left["node"].to_numpy()[left_idx], right["node"].to_numpy()[right_idx]
    )
    yield pa.record_batch([*forest, np.zeros(len(forest[0]), np.int64)], columns)
