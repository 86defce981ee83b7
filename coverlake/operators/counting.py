"""Labelled counts for data quality reports. Each operator computes all its counts in one scan."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.operators.dedup import top_n_per_key


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding each one's label as the first column."""
    return union_by_name(
        *(
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )


def count_where(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each check, returning ``check_name`` and ``cnt`` (0 if none)."""
    return _aggregate_checks(
        df, {name: F.count_if(condition) for name, condition in checks.items()}
    )


def count_rows(df: DataFrame, check_name: str) -> DataFrame:
    """Return the row count of ``df`` as a single check row."""
    return _aggregate_checks(df, {check_name: F.count("*")})


def count_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    check_name: str,
    matched_check_name: str | None = None,
) -> DataFrame:
    """Return a check row counting the child rows whose ``key`` is null or not in ``parent_df``.

    If ``matched_check_name`` is given, a second row with that name counts the matched child rows.
    Both sides are reduced to one row per key before the join.
    """
    child_counts = child_df.groupBy(key).agg(F.count("*").alias("children"))
    parent_keys = parent_df.select(key).distinct().withColumn("parent", F.lit(True))
    checks = {check_name: F.col("parent").isNull()}
    if matched_check_name:
        checks[matched_check_name] = F.col("parent").isNotNull()
    counts = {
        name: F.zeroifnull(F.sum(F.when(condition, F.col("children"))))
        for name, condition in checks.items()
    }
    return _aggregate_checks(child_counts.join(parent_keys, key, "left"), counts)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated value of ``key``, including null, with its ``cnt``."""
    return df.groupBy(key).agg(F.count("*").alias("cnt")).filter(F.col("cnt") > 1)


def value_counts(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return ``check_name``, ``field_value`` and ``cnt`` per field and value, including null."""
    return _count_values(_unpivot_fields(df, fields))


def top_value_counts(
    df: DataFrame, fields: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Return the ``limit`` most frequent non-null values for each ``(field, limit)`` pair.

    The output schema matches ``value_counts``. Ties are broken by the smaller value.
    """
    values = _unpivot_fields(df, {name: field for name, (field, _) in fields.items()})
    counts = _count_values(values.filter(F.col("field_value").isNotNull()))
    limits = {name: limit for name, (_, limit) in fields.items()}
    ranked = top_n_per_key(
        counts, ["check_name"], [F.desc("cnt"), "field_value"], max(limits.values())
    )
    limit = F.coalesce(
        *(F.when(F.col("check_name") == name, n) for name, n in limits.items())
    )
    return ranked.filter(F.col("_rank") <= limit).drop("_rank")


def _aggregate_checks(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    check_structs = (
        F.struct(F.lit(name).alias("check_name"), count.alias("cnt"))
        for name, count in counts.items()
    )
    return df.agg(F.array(*check_structs).alias("checks")).select(F.inline("checks"))


def _unpivot_fields(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    wide_df = df.select(*(field.alias(name) for name, field in fields.items()))
    return wide_df.unpivot([], None, "check_name", "field_value")


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("check_name", "field_value").agg(F.count("*").alias("cnt"))
