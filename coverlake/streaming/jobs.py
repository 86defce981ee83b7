"""Incremental ``availableNow`` jobs over the raw tables in ``input_dir``.

Each job processes the rows added since its last checkpoint, stops, and returns the resulting
state. The warehouse and checkpoints are stored in ``output_dir``, or in a scratch directory by
default. To run continuously, call the ``start_*`` functions, which trigger every five minutes.
"""

from pyspark.sql import DataFrame, SparkSession

from coverlake.governance.audit import AuditedWarehouse
from coverlake.layers import gold, silver, views
from coverlake.sources.inputs import stream_input
from coverlake.streaming import to_curated, to_gold


def stream_silver_policies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean newly landed policy rows and append them to the silver table."""
    warehouse = AuditedWarehouse(spark, output_dir)
    raw_stream = stream_input(spark, input_dir, "raw_policies")
    to_gold.start_silver_policies(
        warehouse, raw_stream, interval=None
    ).awaitTermination()
    return warehouse.read(silver.POLICIES).select(*silver.POLICY_COLUMNS)


def stream_silver_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean newly landed claim rows and append them to the silver table."""
    warehouse = AuditedWarehouse(spark, output_dir)
    raw_stream = stream_input(spark, input_dir, "raw_claims")
    to_gold.start_silver_claims(warehouse, raw_stream, interval=None).awaitTermination()
    return warehouse.read(silver.CLAIMS).select(*silver.CLAIM_COLUMNS)


def stream_gold_policy_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update gold customers, addresses, agents and policies, and return them joined per policy."""
    warehouse = AuditedWarehouse(spark, output_dir)
    stream_silver_policies(spark, input_dir, warehouse.root)
    to_gold.start_gold_policy_tables(warehouse, interval=None).awaitTermination()
    entities = (gold.POLICIES, gold.CUSTOMERS, gold.ADDRESSES, gold.AGENTS)
    return views.with_parties(
        *(warehouse.read(entity.table) for entity in entities)
    ).select(
        *gold.POLICIES.columns,
        "last_name",
        "email",
        "city",
        "zip",
        "agency_name",
        "agency_region"
    )


def stream_gold_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each claim into the gold table."""
    warehouse = AuditedWarehouse(spark, output_dir)
    stream_silver_claims(spark, input_dir, warehouse.root)
    to_gold.start_gold_claims(warehouse, interval=None).awaitTermination()
    return warehouse.read(gold.CLAIMS.table).select(*gold.CLAIMS.columns)


def stream_raw_to_curated(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the validated and curated tables, and return each policy with its claim totals."""
    warehouse = AuditedWarehouse(spark, output_dir)
    raw_streams = (
        stream_input(spark, input_dir, name)
        for name in ("raw_policies", "raw_claim_documents")
    )
    to_curated.start_raw_to_curated(
        warehouse, *raw_streams, interval=None
    ).awaitTermination()
    return to_curated.policy_overview(warehouse)
