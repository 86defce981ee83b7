"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    group: str,
    stretch: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over preceding rows in the group, or 0 if none.

    Each group is sorted by the bucket expression ``stretch``, then by ``order``. A window partition
    holds only the rows of one bucket, or one subtotal per bucket. ``df`` is scanned twice.
    """

    def sum_preceding(column: Column, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.zeroifnull(F.sum(column).over(preceding))

    bucketed = df.withColumn(
        "_place", F.struct(F.col(group).alias("of"), stretch.alias("at"))
    )
    group_window = Window.partitionBy("_place.of").orderBy("_place.at")
    bucket_offsets = (
        bucketed.groupBy("_place")
        .agg(F.sum(value).alias("_carry"))
        .withColumn("_carry", sum_preceding(F.col("_carry"), group_window))
    )
    sum_in_bucket = sum_preceding(value, Window.partitionBy("_place").orderBy(*order))
    with_totals = bucketed.join(bucket_offsets, "_place").withColumn(
        name, F.col("_carry") + sum_in_bucket
    )
    return with_totals.drop("_place", "_carry")
