"""Lookup joins that tolerate a skewed join key on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    nulls_match: bool = False,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the string column ``key`` and any columns in ``within``.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle. A lookup
    table that was just grouped by ``key`` would skip its shuffle and disable that optimisation,
    so the join uses a computed copy of its key to force the shuffle.
    """
    rekeyed = lookup_df.withColumn("_lookup_key", F.concat(key, F.lit(""))).drop(key)
    left_key = F.col(key)
    right_key = F.col("_lookup_key")
    key_condition = (
        left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
    )
    aliases = {name: f"_lookup_{name}" for name in within}
    group_conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    joined = df.join(
        rekeyed.withColumnsRenamed(aliases), [key_condition, *group_conditions], how
    )
    return joined.drop("_lookup_key", *aliases.values())


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` that is true if ``key`` exists in ``lookup_df``."""
    lookup_keys = lookup_df.select(key).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(df, lookup_keys, key).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )
