"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from coverlake.llm.common.stages import materialize_stage
from tests.llm.corpus import collect_multiset, documents


def test_each_stage_removes_expected_documents(spark, sample_dir, mixed_rows):
    original_doc, other_doc = [
        row for row in mixed_rows if row[2] == "en" and len(row[1] or "") > 5000
    ][:2]
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic rows: an exact duplicate, a near-duplicate and a contaminated document.
    injected_rows = [
        (20_001, *original_doc[1:]),
        (20_002, f"{original_doc[1].upper()} again", *original_doc[2:]),
        (
            20_003,
            f"{' '.join(reversed(other_doc[1].split()))} {benchmark_text}",
            *other_doc[2:],
        ),
    ]
    docs = documents(spark, mixed_rows + injected_rows, clashing=True)
    ids_by_stage = {}
    columns = docs.columns
    before = collect_multiset(docs, "doc_id", "text")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_stage(stage(spark, docs, sample_dir))
        after = collect_multiset(docs, "doc_id", "text")
        assert after.keys() <= before.keys()
        before, ids_by_stage[name] = after, Counter(
            doc_id for doc_id, _ in after.elements()
        )

    assert not {9002, 9003, 9004, 9008} & ids_by_stage["language_id"].keys()
    assert len(ids_by_stage["language_id"].keys() & range(300)) >= 297
    assert {20_001, 20_002} <= ids_by_stage["language_id"].keys() - ids_by_stage[
        "simhash_near_dedup"
    ].keys()
    assert {original_doc[0], 20_003} <= ids_by_stage["simhash_near_dedup"].keys()
    assert (
        20_003 not in ids_by_stage["decontamination"]
        and len(ids_by_stage["decontamination"]) > 250
    )
    assert set(ids_by_stage["source_mixing"].values()) >= {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"] and docs.columns[
        -2:
    ] == ["shard", "slot"]


def test_handles_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
