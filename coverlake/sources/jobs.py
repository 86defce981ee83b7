"""Load reporting and schema inference jobs for files archived as tables of lines.

Jobs that accept ``output_dir`` write to the warehouse there, or to a temporary directory if unset.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake import period
from coverlake.operators.counting import union_with_labels, union_by_name
from coverlake.sources import column_inference, feeds, json_inference, landing, loader
from coverlake.sources.formats import CLAIM_JSON_DOCUMENTS, POLICY_CSV_STRICT
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse

# Maps each archive table of landed lines to the format the strict pipeline loads it with.
ARCHIVES = {
    "policy_file_lines": POLICY_CSV_STRICT,
    "claim_file_lines": CLAIM_JSON_DOCUMENTS,
}


def stage_file_listing(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the files in both landing areas with their size, timestamp and delivery count."""
    listings = {
        file_format.stage: landing.describe_files(read_input(spark, input_dir, archive))
        for archive, file_format in ARCHIVES.items()
    }
    return union_with_labels("stage", listings)


def load_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    report_time: datetime = period.LOAD_REPORT,
) -> DataFrame:
    """Report each archived file's strict load status, flagging problems from the last day."""
    history_dfs = []
    for archive, file_format in ARCHIVES.items():
        lines = read_for_parsing(spark, input_dir, archive)
        counts_df = landing.filter_first_landings(
            loader.line_counts(file_format.parse(lines)), lines
        )
        loaded_df = counts_df.withColumn("outcome", F.lit("LOADED"))
        history_dfs.append(loader.to_history_entries(loaded_df, file_format))
    stored_df = Warehouse(spark, output_dir).store(
        "archive_load_history", union_by_name(*history_dfs)
    )
    return loader.load_report(stored_df, report_time)


def load_rejected_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine archived lines rejected by a strict load, with their original text and reason."""
    rejected_dfs = []
    for archive, file_format in ARCHIVES.items():
        lines = read_for_parsing(spark, input_dir, archive)
        rejected_lines = loader.rejected_lines(file_format.parse(lines), file_format)
        rejected_dfs.append(landing.filter_first_landings(rejected_lines, lines))
    stored_df = Warehouse(spark, output_dir).store(
        "archive_rejected_lines", union_by_name(*rejected_dfs)
    )
    return stored_df.select("stage", "file_name", "line_no", "reason", "line_text")


def infer_csv_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer column names, types and nullability for CSV feeds with no declared schema."""
    parsed_df = column_inference.bind_csv(
        read_for_parsing(spark, input_dir, "feed_file_lines")
    )
    return column_inference.infer_columns(column_inference.profile(parsed_df))


def infer_json_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every field path in the claim documents with its JSON types and frequency."""
    return json_inference.infer_field_paths(
        read_for_parsing(spark, input_dir, "raw_claim_documents")
    )


def onboard_unknown_feeds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each CSV feed's schema, load it into a typed raw table and reconcile the counts."""
    lines = read_for_parsing(spark, input_dir, "feed_file_lines")
    return feeds.onboard_feeds(Warehouse(spark, output_dir), lines)


def onboard_json_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each JSON feed's schema and load it into a typed raw table."""
    lines = read_for_parsing(spark, input_dir, "json_feed_lines")
    return feeds.onboard_feeds(
        Warehouse(spark, output_dir), lines, column_inference.bind_json
    )
