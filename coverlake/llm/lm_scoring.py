"""Score documents by their likelihood under a subword unigram language model.

Each text is ASCII-lowercased, split into words and terminated with an end-of-text token. Subword
pieces never span whitespace, so a text's marginal probability over all segmentations is the product
of its words' marginals, and one lattice per distinct word is enough. The pieces and their initial
weights come from an existing vocabulary; expectation maximisation (EM) then fits the weights to all
training words.

Documents are packed into dictionary-encoded blocks. Only the block dictionaries are joined to the
corpus-wide word table, which is never broadcast or collected. Even the most frequent word therefore
contributes just one row per block, and the tokens themselves are shuffled once, compressed.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from coverlake.llm.common.batches import (
    Words,
    to_byte_buffer,
    to_list_array,
    sizes_to_offsets,
    slice_batches,
)
from coverlake.llm.common.stages import materialize_stage
from coverlake.llm.lattice import TEXT_END, WORD_START, Lattice, Vocabulary

BLOCK_BYTES = 16 << 20
_LATTICE_BYTES = 256 << 10
_CODE_DTYPE = np.dtype(np.int32)


def score_documents(
    docs: DataFrame, vocabulary: Vocabulary, learn_from: Column, em_passes: int = 2
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    The weights are fitted on rows where ``learn_from`` is true, flagged as ``is_training``. With no
    training rows or zero ``em_passes``, the weights of ``vocabulary`` are used. ``base_score`` is a
    baseline from a word unigram model with add-one smoothing. ``n_tokens`` counts the words plus
    the end-of-text token, ``n_known`` counts those seen in training, and ``train_tokens`` is the
    total token count of the training rows.

    Null text is treated as empty and has only the end-of-text token. Duplicate rows each count in
    training and are each scored.
    """
    blocks = _build_blocks(docs, learn_from)
    exploded = blocks.select("block", F.posexplode(F.arrays_zip("word", "count")))
    block_vocab = exploded.select("block", F.col("pos").alias("code"), "col.*")
    word_counts = materialize_stage(
        block_vocab.groupBy("word").agg(F.sum("count").alias("count"))
    )
    train_words = word_counts.filter("count > 0")
    train_tokens, vocab_size = train_words.select(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    fitted_vocab = vocabulary
    for _ in range(em_passes):
        fitted_vocab = vocabulary.reweighted(
            _compute_expected_counts(train_words, fitted_vocab)
        )

    # Materialize so the word-keyed shuffles are released before the block-keyed shuffles start.
    joined = block_vocab.drop("count").join(
        _with_log_marginals(word_counts, fitted_vocab), "word"
    )
    word_scores = materialize_stage(joined.drop("word"))
    num_partitions = blocks.select(
        F.zeroifnull(F.max(_block_partition_id())) + 1
    ).first()[0]
    grouped_blocks = _group_by_block(
        blocks.select("block", "docs", "codes"), num_partitions
    )
    doc_type = blocks.schema["docs"].dataType.elementType.simpleString()
    schema = f"doc {doc_type}, n_known long, log_counts double, log_marginal double"
    scored = grouped_blocks.cogroup(
        _group_by_block(word_scores, num_partitions)
    ).applyInArrow(_sum_by_document, schema)
    base_score = F.col("log_counts") - F.col("doc.n_tokens") * math.log10(
        train_tokens + vocab_size + 1
    )
    return scored.select(
        "doc.*",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("log_marginal") / math.log(10)).alias("score"),
    )


def _build_blocks(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Pack documents into one row per ``block``, with its ``docs`` and their token ``codes``.

    Two arrays are indexed by code: ``word``, in the form the lattice expects, and ``count``, its
    frequency in the block's training rows.
    """
    rows = docs.select(
        "doc_id", learn_from.eqNullSafe(True).alias("is_training"), "text"
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    doc_type = f"struct<doc_id:{id_type}, is_training:boolean, n_tokens:long>"
    schema = (
        f"docs array<{doc_type}>, codes binary, word array<binary>, count array<long>"
    )
    blocks = rows.mapInArrow(_pack_blocks, schema)
    return materialize_stage(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _block_partition_id() -> Column:
    """Extract a block's original partition id from the upper bits of its block id."""
    return F.shiftright("block", 33).cast("int")


def _group_by_block(df: DataFrame, num_partitions: int) -> GroupedData:
    """Group by block in the original partitions, as there are too few blocks to hash evenly."""
    keyed = df.withColumns({"task": _block_partition_id(), "id": F.col("block")}).drop(
        "block"
    )
    return keyed.repartitionById(num_partitions, "task").groupBy("task", "id")


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", BLOCK_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        prefixed_words = pc.binary_replace_slice(words.vocabulary, 0, 0, WORD_START)
        block_vocab = pa.concat_arrays([prefixed_words, pa.array([TEXT_END])])
        codes = np.insert(words.codes, words.offsets[1:], len(prefixed_words))
        token_counts = np.diff(words.offsets) + 1
        is_training = (
            batch["is_training"].to_numpy(zero_copy_only=False).repeat(token_counts)
        )
        train_counts = np.bincount(codes[is_training], minlength=len(block_vocab))
        docs = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(token_counts)
        )
        yield pa.record_batch(
            {
                "docs": to_list_array(docs.to_struct_array(), [len(docs)]),
                "codes": [_compress_codes(codes)],
                "word": to_list_array(block_vocab, [len(block_vocab)]),
                "count": to_list_array(train_counts, [len(train_counts)]),
            }
        )


def _compress_codes(codes: np.ndarray) -> bytes:
    """Compress the codes as separate byte planes, since the high-order bytes barely vary."""
    return zstandard.compress(
        codes.view(np.uint8).reshape(-1, _CODE_DTYPE.itemsize).T.tobytes()
    )


def _decompress_codes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        _CODE_DTYPE.itemsize, -1
    )
    return planes.T.ravel().view(_CODE_DTYPE)


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute expected piece counts (the E-step), collecting one row per piece to the driver."""
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    counts = np.zeros(len(vocabulary.log_probabilities))

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        expected = np.zeros(len(local_vocab.log_probabilities))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(local_vocab, *to_byte_buffer(batch["word"]))
            expected += lattice.expected_counts(batch["count"].to_numpy())
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "count": expected[piece_ids]})

    partial_counts = word_counts.mapInArrow(count_pieces, "piece long, count double")
    totals = (
        partial_counts.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
    )
    counts[totals["piece"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _with_log_marginals(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def score_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(
                Vocabulary(*broadcast_vocab.value), *to_byte_buffer(batch["word"])
            )
            yield batch.append_column("log_marginal", pa.array(lattice.log_marginals()))

    return word_counts.mapInArrow(
        score_words, "word binary, count long, log_marginal double"
    )


def _sum_by_document(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the per-word statistics in ``answers`` over the tokens of each document in a block."""
    docs = block["docs"][0].values
    codes = _decompress_codes(block["codes"][0].as_py())
    answers = answers.sort_by("code")
    counts = answers["count"].to_numpy()
    stats_by_code = {
        "n_known": (counts > 0).astype(np.int64),
        "log_counts": np.log10(counts + 1),
        "log_marginal": answers["log_marginal"].to_numpy(),
    }
    doc_offsets = sizes_to_offsets(docs.field("n_tokens").to_numpy())[:-1]
    sums = {
        name: np.add.reduceat(values[codes], doc_offsets)
        for name, values in stats_by_code.items()
    }
    return pa.table({"doc": docs, **sums})
