"""Assign documents to shards using jump consistent hashing.

Follows Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014). The shard
depends only on the key and the shard count, so no lookup table is needed. Adding a shard moves an
even share of keys from the existing shards to the new one and leaves all other keys in place.
"""

import math

import numpy as np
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
from coverlake.llm.common.stages import materialize_stage

# The multiplier of the paper's random number generator; other implementations use the same.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a non-null 64-bit ``key``."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def compute_shard_ids(keys: pa.Array) -> pa.Array:
        shard_ids = np.zeros(len(keys), np.int32)
        active_indices = np.arange(len(keys))
        state = keys.to_numpy().astype(np.uint64)
        while active_indices.size:
            state = state * _MULTIPLIER + np.uint64(1)
            next_shards = (shard_ids[active_indices] + 1) * (
                2.0**31 / ((state >> np.uint64(33)) + 1)
            )
            in_range = next_shards < num_shards
            active_indices = active_indices[in_range]
            state = state[in_range]
            shard_ids[active_indices] = next_shards[in_range]
        return pa.array(shard_ids)

    return F.arrow_udf(compute_shard_ids, "int")(key)


def shard_for_id(doc_id: Column | str, num_shards: int) -> Column:
    """Return the shard for an id of any type. All null ids map to the same shard."""
    return jump_hash(F.xxhash64(doc_id), num_shards)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its shuffled position in the shard, contiguous from 0.

    Rows with the same id, including null ids and duplicate rows, share a shard but get distinct
    slots. Existing ``shard`` and ``slot`` columns are replaced; all other values are unchanged.
    Empty input produces empty output. Slots come from a bucketed running total over the keys only,
    so no task holds an entire shard, and the full rows are shuffled once.
    """
    key = row_key(docs)
    key_counts = (
        docs.select(key.alias("key")).groupBy("key").agg(F.count("*").alias("copies"))
    )
    sharded_keys = materialize_stage(
        key_counts.withColumn("shard", shard_for_id("key.doc_id", num_shards))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "key")
    slot_offsets = with_exclusive_running_total(
        sharded_keys,
        "first_slot",
        F.col("copies"),
        group="shard",
        stretch=F.pmod(
            shuffle_key, F.lit(math.isqrt(sharded_keys.count() // num_shards) + 1)
        ),
        order=[shuffle_key, "key"],
    )
    rows = join_source_rows(repeat_rows(slot_offsets, "copies", "copy"), docs, key)
    return unpack_rows(
        rows, shard=F.col("shard"), slot=F.col("first_slot") + F.col("copy")
    )


def get_reassigned_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their new ``shard``."""
    resharded = docs.withColumn("shard", shard_for_id("doc_id", new_num_shards))
    return resharded.filter(F.col("shard") != shard_for_id("doc_id", num_shards))


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=S/part=P``.

    Part ``P`` starts at slot ``P * rows_per_file`` and is sorted by slot. Any existing ``part``
    column is replaced.
    """
    parts = sharded_docs.withColumn("part", F.expr(f"slot div {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
