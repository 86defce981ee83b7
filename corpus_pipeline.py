"""Pipeline that turns raw documents into a sharded training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve the schema of
``docs``, including extra columns. No stage modifies the text, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from coverlake.llm.common.stages import materialize_stage
from coverlake.llm.decontamination import Benchmark
from coverlake.llm.jobs import SHARDS, training_mix
from coverlake.llm.language import LanguageModel
from coverlake.llm.sharding import assign_shards
from coverlake.llm.simhash import SimHash
from coverlake.sources.inputs import read_input

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return LanguageModel.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each group of near duplicates."""
    return SimHash(shingle_words=3, max_distance=3).drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or a word 10-gram from one."""
    return Benchmark(
        read_input(spark, sf_dir, "benchmark"), window_words=10
    ).drop_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix weights, so each document appears zero, one or two times."""
    return training_mix(docs).documents()


def put_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir))
    return docs
