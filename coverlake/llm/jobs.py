"""Jobs that run the text operators with production settings on a directory of input tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``conversations``
(conv_id, turn, role, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.llm.chat import format_chats
from coverlake.llm.common.rows import in_fold
from coverlake.llm.decontamination import Benchmark
from coverlake.llm.embedding_dedup import EmbeddingDedup
from coverlake.llm.language import LanguageModel
from coverlake.llm.lattice import Vocabulary
from coverlake.llm.lm_scoring import score_documents
from coverlake.llm.mixing import MixPlan, mix_sources
from coverlake.llm.quality import QualityModel
from coverlake.llm.sharding import assign_shards, shard_for_id
from coverlake.llm.simhash import SimHash
from coverlake.llm.substring_dedup import SubstringDedup
from coverlake.sources.inputs import read_input

SHARDS = 24
MIN_QUALITY_SCORE = 0.3
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Default SentencePiece model file, relative to the TOKENIZER_DIR environment variable.
DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with 1.5x the word count of ``docs``, cycling through source weights 3, 1, 2."""
    return mix_sources(docs, (3, 1, 2), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_input(spark, input_dir, "documents")
    return training_mix(docs.select("doc_id", "text", "source")).usage()


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_input(spark, input_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at cosine similarity >= 0.98."""
    return EmbeddingDedup(threshold=0.98).groups(
        read_input(spark, input_dir, "embeddings")
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs, labels = (
        read_input(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    scored = QualityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = Benchmark(read_input(spark, input_dir, "benchmark"), window_words=10)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark.find(read_input(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_likelihoods(
    spark: SparkSession, input_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out one seventh from training."""
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    docs = read_input(spark, input_dir, "documents")
    return score_documents(
        docs, Vocabulary.read(path), learn_from=~in_fold(2, 7)
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    deduplicated = SubstringDedup(window_words=35).remove_repeats(
        read_input(spark, input_dir, "documents")
    )
    text_hash = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot.

    ``grown_shard`` is the document's shard if the shard count is increased by one.
    """
    text = F.coalesce("text", F.lit(""))
    return assign_shards(read_input(spark, input_dir, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_id("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def rendered_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render conversations as training text with loss spans, dropping prefixes of longer ones."""
    return format_chats(read_input(spark, input_dir, "conversations"))


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute SimHash fingerprints and group documents linked by a Hamming distance <= 3."""
    docs = read_input(spark, input_dir, "documents")
    groups = SimHash(shingle_words=3, max_distance=3).groups(docs)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
