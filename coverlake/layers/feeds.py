"""The silver layer for feeds with an unknown schema: trimmed, deduplicated and flagged.

Column names aren't known in advance, so processing uses positional aliases. A flag or lineage
column gets extra leading underscores if its name collides with a feed column.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import blank_to_null, column_named, concat_matching_labels
from coverlake.operators.counting import union_by_name
from coverlake.quality import anomalies
from coverlake.runtime import run_concurrently, materialize, create_empty_df
from coverlake.sources import feeds
from coverlake.storage import Warehouse

DUPLICATES_REPORT = "silver_feed_copies"
COLUMN_REPORT = "silver_feed_columns"

# Maps each metadata column's name in the combined listing to its name in the silver table.
_METADATA_COLUMNS = {
    "file_name": "_source_file",
    "line_no": "_row_number",
    "copies": "_copies",
    "null_columns": "_null_columns",
    "outlier_columns": "_outlier_columns",
}
_LISTING_SCHEMA = (
    "feed_name string, file_name string, line_no bigint, copies bigint, "
    "null_columns string, outlier_columns string"
)
_COLUMN_SCHEMA = "feed_name string, column_name string, nulls bigint, outliers bigint"

# Types checked for outliers, each mapped to a type in which its IQR fences don't overflow.
_OUTLIER_CAST_TYPES = {"bigint": "decimal(20,0)", "double": "double"}


def silver_table_name(feed_name: str) -> str:
    """Return the name of a feed's silver table."""
    return f"silver_of_feed_{feed_name}"


def clean_feeds(warehouse: Warehouse) -> DataFrame:
    """Overwrite each onboarded feed's silver table and both reports, and list the retained rows.

    Rows are deduplicated after trimming, keeping the first by file name and line number. Flags
    list each row's null columns and those outside their IQR fences. Flagged rows are retained.
    """
    spark = warehouse.spark
    feed_names = [
        row.feed_name
        for row in warehouse.read(feeds.SUMMARY_TABLE).select("feed_name").collect()
    ]
    results = run_concurrently(
        spark, *(partial(_clean_feed, warehouse, name) for name in feed_names)
    )
    listing = union_by_name(
        create_empty_df(spark, _LISTING_SCHEMA), *(df for df, _ in results)
    )
    removed_count = F.sum(F.col("copies") - 1).alias("removed_copies")
    warehouse.report_all(
        {
            DUPLICATES_REPORT: listing.groupBy("feed_name").agg(
                F.count("*").alias("kept"), removed_count
            ),
            COLUMN_REPORT: union_by_name(
                create_empty_df(spark, _COLUMN_SCHEMA),
                *(report for _, report in results),
            ),
        }
    )
    return listing


def _clean_feed(warehouse: Warehouse, feed_name: str) -> tuple[DataFrame, DataFrame]:
    """Write one feed's silver table and return its rows for the listing and the column report."""
    raw = warehouse.read(feeds.feed_table_name(feed_name))
    *fields, _, _ = raw.dtypes
    names = {f"c{index}": name for index, (name, _) in enumerate(fields)}
    types = dict(zip(names, (dtype for _, dtype in fields), strict=True))
    trimmed = {
        alias: blank_to_null(F.col(alias))
        for alias in names
        if types[alias] == "string"
    }
    first_occurrence = F.min(F.struct("file_name", "line_no")).alias("first")
    aliased = raw.toDF(*names, "file_name", "line_no").withColumns(trimmed)
    deduped = materialize(
        aliased.groupBy(*names).agg(F.count("*").alias("copies"), first_occurrence)
    )

    is_outlier = dict.fromkeys(names, F.lit(False))
    for dtype, cast_type in _OUTLIER_CAST_TYPES.items():
        is_outlier |= _build_outlier_conditions(
            deduped, [alias for alias in names if types[alias] == dtype], cast_type
        )
    sorted_aliases = sorted(names, key=names.get)
    metadata_exprs = (
        F.col("first.file_name"),
        F.col("first.line_no"),
        F.col("copies"),
        concat_matching_labels(
            {names[alias]: F.isnull(alias) for alias in sorted_aliases}, ","
        ),
        concat_matching_labels(
            {names[alias]: is_outlier[alias] for alias in sorted_aliases}, ","
        ),
    )
    metadata_names = [
        feeds.unique_column_name(name, names.values())
        for name in _METADATA_COLUMNS.values()
    ]
    silver = deduped.select(*names, *metadata_exprs).toDF(
        *names.values(), *metadata_names
    )
    stored = warehouse.store(silver_table_name(feed_name), silver)
    feed_label = F.lit(feed_name)

    counts = (
        F.struct(
            feed_label,
            F.lit(names[alias]),
            F.count_if(F.isnull(alias)),
            F.count_if(is_outlier[alias]),
        )
        for alias in names
    )
    report = deduped.agg(
        F.array(*counts).cast(f"array<struct<{_COLUMN_SCHEMA}>>").alias("columns")
    )
    listing = stored.select(feed_label, *map(column_named, metadata_names)).toDF(
        "feed_name", *_METADATA_COLUMNS
    )
    return listing, report.select(F.inline("columns"))


def _build_outlier_conditions(
    df: DataFrame, columns: Sequence[str], cast_type: str
) -> dict[str, Column]:
    """Build an outlier condition from exact IQR fences for each column with non-null values."""
    if not columns:
        return {}
    values = df.select([F.col(name).cast(cast_type) for name in columns])
    fences = anomalies.compute_iqr_fences(
        values.unpivot([], None, "name", "value"), "name", "value"
    ).collect()
    return {name: ~F.col(name).between(lower, upper) for name, lower, upper in fences}
