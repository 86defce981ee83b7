"""Column profiling for any table. Each profile takes one scan, regardless of column count."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import ratio
from coverlake.functions.text import column_named

# A HyperLogLog sketch with 2^15 buckets has a standard error of about 0.6%.
SKETCH_BITS = 15


def null_profile(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count``, ``blank_count`` and ``missing_share`` per column.

    Blanks are only counted in string columns.
    """
    dtypes = dict(df.dtypes)

    def build_metrics(name: str, column: Column) -> dict[str, Column]:
        is_blank = F.trim(column) == "" if dtypes[name] == "string" else F.lit(False)
        return {
            "row_count": F.count("*"),
            "null_count": F.count_if(column.isNull()),
            "blank_count": F.count_if(is_blank),
        }

    missing_count = F.col("null_count") + F.col("blank_count")
    profile = _aggregate_per_column(df, df.columns, build_metrics)
    return profile.withColumn("missing_share", ratio(missing_count, F.col("row_count")))


def approximate_cardinality(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute the exact ``value_count`` and estimated ``approx_distinct`` per column.

    Useful for distinguishing key columns from categorical ones.
    """

    def build_metrics(_name: str, column: Column) -> dict[str, Column]:
        # Hash first because the sketch ignores empty strings and supports only a few types.
        hashes = F.when(column.isNotNull(), F.xxhash64(column))
        return {
            "value_count": F.count(column),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(hashes, SKETCH_BITS)
            ),
        }

    return _aggregate_per_column(df, columns, build_metrics)


def profile_columns(df: DataFrame) -> DataFrame:
    """Combine the null profile and cardinality of every column for exploratory analysis."""
    string_df = df.select(
        [column_named(name).cast("string").alias(name) for name in df.columns]
    )
    cardinality = approximate_cardinality(string_df, df.columns).drop("value_count")
    return null_profile(df).join(cardinality, "column_name").orderBy("column_name")


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return the ``declared_width``, ``too_long`` count and ``max_length`` per column."""

    def build_metrics(name: str, column: Column) -> dict[str, Column]:
        length = F.length(column)
        return {
            "declared_width": F.lit(widths[name]),
            "too_long": F.count_if(length > widths[name]),
            "max_length": F.max(length),
        }

    return _aggregate_per_column(df, widths, build_metrics)


def _aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_metrics: Callable[[str, Column], dict[str, Column]],
) -> DataFrame:
    def build_profile(name: str) -> Column:
        metrics = (
            expr.alias(label)
            for label, expr in build_metrics(name, column_named(name)).items()
        )
        return F.struct(F.lit(name).alias("column_name"), *metrics)

    return df.agg(F.array(*map(build_profile, columns)).alias("columns")).select(
        F.inline("columns")
    )
