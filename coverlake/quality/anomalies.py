"""Per-group outliers and quantiles. Null keys form their own group; null values are ignored."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.operators.joins import lookup_join
from coverlake.operators.ranking import quartiles

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = Decimal("1.5")

PERCENTS = (25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def compute_iqr_fences(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's ``lower_fence`` and ``upper_fence`` from its exact quartiles."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * F.lit(IQR_MULTIPLIER)
    return quartiles(df, group_col, value_col).select(
        group_col,
        (q1 - margin).alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )


def find_outliers(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return rows strictly outside their group's IQR fences, with both fences and the ``side``."""
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    side = F.when(F.col(value_col) < lower, "LOW").when(
        F.col(value_col) > upper, "HIGH"
    )
    return (
        lookup_join(
            df,
            compute_iqr_fences(df, group_col, value_col),
            group_col,
            nulls_match=True,
        )
        .select(
            *df.columns, lower.cast("double"), upper.cast("double"), side.alias("side")
        )
        .filter(F.col("side").isNotNull())
    )


def approximate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles, returning one row per group and ``pct``.

    ``value_count`` is exact, and ``approx_value`` is always a value observed in the group.
    """
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count("*").alias("value_count"), estimates.alias("approx_value"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(group_col, "value_count", F.inline(F.arrays_zip("pct", "approx_value")))
    )
