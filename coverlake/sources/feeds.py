"""Ingest CSV and JSON feeds that have no declared schema.

New files are first stored as text under one delivery number. Each downstream table then loads its
unprocessed deliveries incrementally, so the next run resumes an interrupted one. If a later file
adds a column or changes an inferred type, the feed's table is rebuilt from the stored text.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import column_named
from coverlake.operators.counting import union_by_name
from coverlake.runtime import Run, run_concurrently, materialize, create_empty_df
from coverlake.sources import column_inference, loader
from coverlake.sources.formats import FEED_TEXT
from coverlake.storage import Warehouse
from coverlake.streaming.batches import for_each_batch

LINES_TABLE = "feed_lines"
PROFILES_TABLE = "feed_profiles"
QUARANTINE_TABLE = "feed_rejected_lines"
SUMMARY_TABLE = "feed_summary"

# More columns than this means the headers are invalid. Such a feed stays as text in LINES_TABLE.
MAX_COLUMNS = 10_000
SAMPLE_ROWS = 5

_Transform = Callable[[DataFrame], DataFrame]

_STORED_COUNTS_SCHEMA = "feed_name string, table_schema string, rows_loaded bigint, cells bigint, null_cells bigint"


def feed_table_name(feed_name: str) -> str:
    """Return the name of a feed's typed raw table."""
    return f"raw_feed_{feed_name}"


def unique_column_name(name: str, existing_names: Collection[str]) -> str:
    """Prefix ``name`` with underscores until it no longer collides with ``existing_names``."""
    return (
        unique_column_name(f"_{name}", existing_names)
        if name in existing_names
        else name
    )


def onboard_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Like ``onboard_feeds``, but read a landing directory with one subdirectory per feed."""

    def write_batch(batch_df: DataFrame, _run: Run) -> None:
        lines = batch_df.withColumnsRenamed(
            {"_source_file": "file_name", "_row_number": "line_no"}
        )
        feed_lines = lines.withColumn(
            "feed_name", F.substring_index("file_name", "/", 1)
        )
        _store_new_files(warehouse, feed_lines, column_inference.bind_by_suffix)

    loader.load_files(warehouse, landing_dir, FEED_TEXT)
    text_stream = warehouse.table(FEED_TEXT.table).read_stream(whole_writes=True)
    for_each_batch(
        text_stream, warehouse.checkpoint(LINES_TABLE), write_batch, interval=None
    ).awaitTermination()
    return _load_stored_lines(warehouse)


def onboard_feeds(
    warehouse: Warehouse,
    lines: DataFrame,
    parser: _Transform = column_inference.bind_csv,
) -> DataFrame:
    """Load the new files in ``lines`` into one typed table per ``feed_name``.

    Returns one row per feed with its ``file_count``, ``table_schema``, ``rows_loaded``,
    ``rows_rejected`` and ``null_cells``. Raises if row or value counts do not reconcile.
    """
    _store_new_files(warehouse, lines, parser)
    return _load_stored_lines(warehouse)


def _load_stored_lines(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    run_concurrently(
        spark,
        partial(
            _refresh_derived_table, warehouse, PROFILES_TABLE, column_inference.profile
        ),
        partial(
            _refresh_derived_table, warehouse, QUARANTINE_TABLE, _get_rejected_lines
        ),
    )
    profiles_df = warehouse.read(PROFILES_TABLE)
    columns_df = materialize(column_inference.infer_columns(profiles_df))
    too_wide_df = (
        columns_df.groupBy("feed_name").count().filter(F.col("count") > MAX_COLUMNS)
    )
    schemas = _schemas(columns_df.join(too_wide_df, "feed_name", "left_anti"))
    load_tasks = (partial(_load_feed, warehouse, *feed) for feed in schemas.items())
    counts_df = union_by_name(
        create_empty_df(spark, _STORED_COUNTS_SCHEMA),
        *run_concurrently(spark, *load_tasks),
    )

    summary_df = warehouse.report(
        SUMMARY_TABLE,
        counts_df.join(column_inference.feed_totals(profiles_df), "feed_name"),
    )
    mismatched_df = summary_df.filter(
        "rows_loaded != data_lines OR cells - null_cells != value_count"
    )
    if example := mismatched_df.first():
        raise RuntimeError(f"A feed's table doesn't hold what its files do: {example}")
    if example := too_wide_df.first():
        raise ValueError(
            f"All other feeds are loaded, but one has too many columns: {example}"
        )
    return summary_df.select(
        "feed_name",
        "file_count",
        "table_schema",
        "rows_loaded",
        F.col("broken_lines").alias("rows_rejected"),
        "null_cells",
    )


def _store_new_files(
    warehouse: Warehouse, lines: DataFrame, parser: _Transform
) -> None:
    table = warehouse.table(LINES_TABLE)
    delivery_count = len(table.batch_ids())
    if delivery_count:
        loaded_files_df = table.read().select("feed_name", "file_name").distinct()
        lines = lines.join(loaded_files_df, loaded_files_df.columns, "left_anti")
    new_lines = parser(lines).withColumn("delivery", F.lit(delivery_count + 1))
    if not delivery_count or not new_lines.isEmpty():
        # Cluster by feed so that loading one feed's table can skip the other feeds' row groups.
        clustered_df = new_lines.hint("rebalance", "feed_name").sortWithinPartitions(
            "feed_name"
        )
        table.append(clustered_df, f"{delivery_count + 1:08d}")


def _refresh_derived_table(warehouse: Warehouse, name: str, derive: _Transform) -> None:
    """Append new deliveries to the derived table ``name``, or rebuild it if its schema changed."""
    table = warehouse.table(name)
    lines = warehouse.read(LINES_TABLE)
    last_delivery = warehouse.table(LINES_TABLE).batch_ids()[-1]
    high_water_mark = int(max(table.batch_ids(), default=0))
    incremental_df = derive(lines.filter(F.col("delivery") > high_water_mark))
    if high_water_mark and incremental_df.dtypes != table.read().dtypes:
        table.replace(derive(lines), last_delivery)
    else:
        table.append(incremental_df, last_delivery)


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    rejected_df = lines.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        "feed_name", "file_name", "line_no", "reason", "line_text"
    )


def _schemas(columns_df: DataFrame) -> dict[str, dict[str, str]]:
    """Collect each feed's column names and inferred types, sorted by column name."""
    schemas: dict[str, dict[str, str]] = {}
    for row in sorted(columns_df.collect()):
        schemas.setdefault(row.feed_name, {})[row.column_name] = row.data_type
    return schemas


def _typed_rows(feed_name: str, schema: dict[str, str], lines: DataFrame) -> DataFrame:
    """Cast the feed's records to ``schema``, resolving positions once per distinct ``names``."""
    records_df = lines.filter((F.col("feed_name") == feed_name) & F.col("is_record"))
    positions = F.transform(
        F.lit(list(schema)), lambda name: F.array_position("names", name) - 1
    )
    positions_df = (
        records_df.select("names")
        .distinct()
        .withColumn("places", positions.cast("array<int>"))
    )
    columns = (
        F.get("values", F.col("places")[index])
        .try_cast(column_inference.to_spark_type(schema[name]))
        .alias(name)
        for index, name in enumerate(schema)
    )
    return records_df.join(materialize(positions_df), "names").select(
        *columns,
        F.col("file_name").alias(unique_column_name("_source_file", schema)),
        F.col("line_no").alias(unique_column_name("_row_number", schema)),
    )


def _load_feed(
    warehouse: Warehouse, feed_name: str, schema: dict[str, str]
) -> DataFrame:
    """Load the feed's table, write a sample, and return a single row of load statistics."""
    _refresh_derived_table(
        warehouse, feed_table_name(feed_name), partial(_typed_rows, feed_name, schema)
    )
    feed_df = warehouse.read(feed_table_name(feed_name))
    lineage_columns = feed_df.columns[len(schema) :]
    warehouse.report(
        f"feed_sample_{feed_name}", feed_df.orderBy(*lineage_columns).limit(SAMPLE_ROWS)
    )

    cell_count = F.count("*") * len(schema)
    non_null_count = F.aggregate(
        F.array(*(F.count(column_named(name)) for name in schema)),
        F.lit(0).cast("bigint"),
        lambda total, count: total + count,
    )
    return feed_df.agg(
        F.lit(feed_name).alias("feed_name"),
        F.lit(", ".join(map(" ".join, schema.items()))).alias("table_schema"),
        F.count("*").alias("rows_loaded"),
        cell_count.alias("cells"),
        (cell_count - non_null_count).alias("null_cells"),
    )
