"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from coverlake.llm import jobs
from coverlake.llm.binary_codes import Codes, Rotation
from coverlake.llm.embedding_dedup import EmbeddingDedup
from tests.llm.corpus import (
    collect_multiset,
    min_id_per_component,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(rows: list[tuple]) -> Counter:
    indices_by_label_and_dim, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if label is not None and is_finite and any(vector):
            indices_by_label_and_dim[label, len(vector)].append(i)
    for indices in indices_by_label_and_dim.values():
        unit_vectors = np.array(
            [np.divide(rows[i][1], math.hypot(*rows[i][1])) for i in indices]
        )
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.98)
        edges += [(indices[a], indices[b]) for a, b in similar_pairs if a != b]
    ids = [row[0] for row in rows]
    degrees = Counter(left for left, _ in edges)
    group_ids = enumerate(min_id_per_component(len(rows), edges, ids))
    return Counter(
        (ids[i], degrees[i], group_id, ids[i] == group_id) for i, group_id in group_ids
    )


def vector_with_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_estimates_are_unbiased_and_bounds_prune_only_dissimilar_pairs():
    rng = np.random.default_rng(0)
    cosines = [1, 0.98, 0.3, -0.6]
    unit_vectors = np.array(
        [vector_with_cosine(rng, np.eye(40)[0], cosine) for cosine in cosines]
    )
    codes = [
        Codes.read(pa.record_batch(Rotation(40, seed).encode(unit_vectors)))
        for seed in range(500)
    ]
    assert np.allclose(
        np.mean([c.estimates(c)[0] for c in codes], axis=0), cosines, atol=0.012
    )
    candidate_rates = np.mean([c.may_reach(c, 0.98, 6)[0] for c in codes], axis=0)
    assert candidate_rates.tolist() == [1, 1, 0, 0]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = list(
        zip(*pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict().values())
    )
    assert collect_multiset(
        jobs.embedding_groups(spark, sample_dir)
    ) == expected_groups(rows)


def test_full_recall_across_cells_and_tiles(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9799, 0.9801, 0.99] * 100:
        vectors.append(vector_with_cosine(rng, np.eye(64)[0], 0))
        vectors.append(3 * vector_with_cosine(rng, vectors[-1], cosine))
    vectors += [vector_with_cosine(rng, vectors[0], 0.99) for _ in range(300)] + [
        vectors[2]
    ] * 50
    for _ in range(40):
        vectors.append(vector_with_cosine(rng, vectors[-1], 0.985))
    rows = [
        (int(i), v.tolist(), 1) for i, v in zip(rng.permutation(len(vectors)), vectors)
    ]
    actual_df = EmbeddingDedup(cell_rows=16, tile_rows=64).groups(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert collect_multiset(actual_df) == expected_groups(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        *[(20, [1.0, 2.0], 1)] * 2,
        (20, [2.0, -1.0], 1),
        (21, [1e300, 2e300], 1),
        (22, [1e-300, 2.1e-300], 1),
        (23, [1.0, 2.0], 2),
        (24, [1.0, 2.0], None),
        (25, [1.0, 2.0], None),
        (26, [1.0, 2.0, 0.0], 1),
        (27, [5.0], 1),
        (None, [0.1], 1),
        (None, [-0.1], 1),
        (28, [1.0] * 700, 1),
        (29, [1.0] * 699 + [0.0], 1),
    ]
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    assert collect_multiset(EmbeddingDedup().groups(embeddings_df)) == expected_groups(
        rows
    )


def test_handles_empty_input(spark):
    assert EmbeddingDedup().groups(spark.createDataFrame([], SCHEMA)).isEmpty()
