"""Deduplication of record versions and exact duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.schemas import LINEAGE, LOAD_ORDER


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, which should break all ties."""
    return top_n_per_key(df, keys, order_by, 1).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Nulls are not filled from older rows."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based ``_rank``.

    Spark applies a row number limit before the shuffle (a partial ``WindowGroupLimit``), so even
    a heavily skewed key shuffles only ``n`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n)


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, with the row count in ``copies`` and the latest row's lineage."""
    return (
        df.groupBy(*columns)
        .agg(
            F.count("*").alias("copies"), F.max(F.struct(*LOAD_ORDER)).alias("_latest")
        )
        .select(*columns, "copies", *(f"_latest.{name}" for name in LINEAGE))
    )
