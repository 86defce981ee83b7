"""Prevent predicate pushdown from re-evaluating expensive columns.

The optimiser inlines a column's expression into every predicate it pushes down, so a document
would be parsed again for each predicate. A generator acts as a barrier to this pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it."""
    return df.withColumn(name, F.explode(F.array(value)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Like ``where``, but ``condition`` reads its columns instead of recomputing them."""
    return (
        with_column_no_pushdown(df, "_is_kept", condition)
        .filter("_is_kept")
        .drop("_is_kept")
    )
