"""Tests for benchmark decontamination against a brute-force n-gram scan."""

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from coverlake.llm import jobs
from coverlake.llm.decontamination import Benchmark
from tests.llm.corpus import (
    collect_multiset,
    documents,
    lower,
    edge_case_documents,
    random_text,
)

ITEM_SCHEMA = "item_id long, text string"
# The benchmark items and the documents that quote them are synthetic.
BENCHMARK_ITEMS = [
    (10, random_text(11, 30)),
    (9, random_text(11, 12)),
    (9, random_text(11, 12)),
    (2, "Two, words!"),
    (3, "École"),
    (4, None),
    (5, " ... "),
    (None, "nameless item"),
    (6, "la la la"),
]
CONTAMINATED_DOCS = [
    (1, f"before {random_text(11, 30).upper().replace(' ', '_-')} after"),
    (2, random_text(11, 9)),
    (3, f"{random_text(11, 10)} gap {random_text(11, 11)}"),
    (4, "école ÉCOLE two\nwords two wordsmiths"),
    (5, "a Nameless item; la la la la la, lo la la"),
    (None, "two words"),
    *[(6, "two words")] * 2,
]


def expected_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - 9, min(len(item_tokens), 1))):
            ngram_index[item_tokens[start : start + 10]].add(item_id)
    for length in set(map(len, ngram_index)):
        for start in range(len(tokens) - length + 1):
            if matched_ids := ngram_index.get(tokens[start : start + length]):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return len(tokens), len(hit_positions), tuple(sorted(item_ids - {None}))


def test_job_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    items = list(
        zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    )
    expected = Counter()
    for doc_id, text, *_ in sample_rows:
        num_words, num_hits, item_ids = expected_contamination(text, items)
        ids_hash = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[
            doc_id, num_words, num_hits, len(item_ids), ids_hash, num_hits > 0
        ] += 1
    assert any(row[-1] for row in expected)
    assert collect_multiset(jobs.benchmark_contamination(spark, sample_dir)) == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4000])
def test_handles_edge_case_rows_with_single_or_chunked_broadcast(
    spark, broadcast_bytes
):
    rows = CONTAMINATED_DOCS + edge_case_documents()
    benchmark = Benchmark(
        spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA), 10, broadcast_bytes
    )
    actual = benchmark.find(documents(spark, rows, clashing=True)).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == Counter(
        (row[0], *expected_contamination(row[1], BENCHMARK_ITEMS)) for row in rows
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [row[:2] for row in CONTAMINATED_DOCS + edge_case_documents()]
    docs = documents(spark, rows, clashing=True)
    benchmark = Benchmark(spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA))
    clean_rows = Counter(
        row for row in rows if not expected_contamination(row[1], BENCHMARK_ITEMS)[1]
    )
    filtered_df = benchmark.drop_documents(docs)
    spans_removed_df = benchmark.remove_spans(docs)
    assert filtered_df.columns == spans_removed_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == clean_rows
    assert collect_multiset(spans_removed_df, "doc_id", "text") == clean_rows + Counter(
        [
            (1, "before after"),
            (3, "gap "),
            (4, "école two wordsmiths"),
            (5, "a lo la la"),
            (None, ""),
            (6, ""),
            (6, ""),
            (9006, "  "),
            (9007, dict(rows)[9007].removeprefix("ÉCOLE ")),
        ]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = Benchmark(spark.createDataFrame([], ITEM_SCHEMA))
    assert collect_multiset(
        empty_benchmark.find(documents(spark, CONTAMINATED_DOCS)), "n_hit"
    ) == {(0,): len(CONTAMINATED_DOCS)}
    assert (
        Benchmark(spark.createDataFrame(BENCHMARK_ITEMS, ITEM_SCHEMA))
        .find(documents(spark, []))
        .isEmpty()
    )
