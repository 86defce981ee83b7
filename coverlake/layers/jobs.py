"""Jobs that build one table of a layer from the raw tables.

Each job reads ``input_dir``, writes to the warehouse at ``output_dir`` (a temporary directory if
omitted) and returns the business columns of the stored table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlake.layers import curated, feeds, gold, silver, validated
from coverlake.layers.derived import Layers
from coverlake.layers.entity import Entity
from coverlake.operators.counting import union_with_labels
from coverlake.runtime import Run, run_concurrently
from coverlake.schemas import LINEAGE
from coverlake.sources.feeds import onboard_feeds
from coverlake.sources.inputs import read_for_parsing, read_input
from coverlake.storage import Warehouse


def silver_policies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim, repair, cast and flag every raw policy row without dropping any."""
    raw = read_for_parsing(spark, input_dir, "raw_policies")
    stored = silver.refresh_policies(Warehouse(spark, output_dir), raw, Run.now())
    return stored.select(*silver.POLICY_COLUMNS)


def silver_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every raw claim row and mark claims seen in an earlier load as duplicates."""
    raw = read_for_parsing(spark, input_dir, "raw_claims")
    stored = silver.refresh_claims(Warehouse(spark, output_dir), raw, Run.now())
    return stored.select(*silver.CLAIM_COLUMNS)


def clean_unknown_feeds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim and deduplicate feeds with an unknown schema, and flag missing values and outliers."""
    warehouse = Warehouse(spark, output_dir)
    onboard_feeds(warehouse, read_for_parsing(spark, input_dir, "feed_file_lines"))
    return feeds.clean_feeds(warehouse)


def gold_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per customer from their latest policy row."""
    policies = Layers(spark, input_dir).silver_policies
    return _refresh_gold(Warehouse(spark, output_dir), gold.CUSTOMERS, policies)


def gold_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one address per customer from their latest policy row."""
    policies = Layers(spark, input_dir).silver_policies
    return _refresh_gold(Warehouse(spark, output_dir), gold.ADDRESSES, policies)


def gold_agents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per agent from their latest policy row."""
    policies = Layers(spark, input_dir).silver_policies
    return _refresh_gold(Warehouse(spark, output_dir), gold.AGENTS, policies)


def gold_policies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each policy's latest version that has a customer, an agent and no premium overflow."""
    warehouse = Warehouse(spark, output_dir)
    policies = Layers(spark, input_dir).silver_policies
    stored, _ = run_concurrently(
        spark,
        partial(_refresh_gold, warehouse, gold.POLICIES, policies),
        partial(
            warehouse.store,
            gold.POLICY_QUARANTINE,
            gold.get_rejected_policies(policies),
        ),
    )
    return stored


def gold_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per claim from its first load, and quarantine rejected rows."""
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)
    stored, _ = run_concurrently(
        spark,
        partial(
            _refresh_gold, warehouse, gold.FIRST_LOAD_CLAIMS, layers.cleaned_claims
        ),
        partial(
            warehouse.store,
            gold.CLAIM_QUARANTINE,
            gold.get_rejected_claims(layers.silver_claims),
        ),
    )
    return stored


def gold_rejected_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the silver rows rejected from the gold tables, and list them with the reason."""
    warehouse = Warehouse(spark, output_dir)
    layers = Layers(spark, input_dir)

    def quarantine(table: str, rejected: DataFrame, key: str) -> DataFrame:
        stored = warehouse.store(table, rejected)
        return stored.select(F.col(key).alias("record_key"), "reason", *LINEAGE)

    rejected_policies = gold.get_rejected_policies(layers.silver_policies)
    rejected_claims = gold.get_rejected_claims(layers.silver_claims)
    policies, claims = run_concurrently(
        spark,
        partial(
            quarantine, gold.POLICY_QUARANTINE, rejected_policies, gold.POLICIES.key
        ),
        partial(quarantine, gold.CLAIM_QUARANTINE, rejected_claims, gold.CLAIMS.key),
    )
    return union_with_labels(
        "target_table", {gold.POLICIES.table: policies, gold.CLAIMS.table: claims}
    )


def validated_policies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest version of each policy, valid or not, with check results and error codes."""
    warehouse = Warehouse(spark, output_dir)
    raw = read_for_parsing(spark, input_dir, "raw_policies")
    validated.take_policies(warehouse, raw, Run.now())
    return warehouse.read(validated.POLICIES).select(*validated.POLICY_COLUMNS)


def validated_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten and validate each claim's latest document, and flag whether its policy exists."""
    warehouse = Warehouse(spark, output_dir)
    documents = read_for_parsing(spark, input_dir, "raw_claim_documents")
    policies = read_input(spark, input_dir, "raw_policies")
    validated.take_claims(warehouse, documents, policies, Run.now())
    return warehouse.read(validated.CLAIMS).select(*validated.CLAIM_COLUMNS)


def curated_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per customer with a valid policy."""
    policies = Layers(spark, input_dir).validated_policies
    return _curate(Warehouse(spark, output_dir), curated.CUSTOMERS, policies)


def curated_addresses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one address per customer from their valid policies that include an address."""
    policies = Layers(spark, input_dir).validated_policies
    return _curate(Warehouse(spark, output_dir), curated.ADDRESSES, policies)


def curated_agents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per agent with a valid policy."""
    policies = Layers(spark, input_dir).validated_policies
    return _curate(Warehouse(spark, output_dir), curated.AGENTS, policies)


def curated_policies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid policies, adding term length, monthly premium and an active flag."""
    policies = Layers(spark, input_dir).validated_policies
    return _curate(Warehouse(spark, output_dir), curated.POLICIES, policies)


def curated_claims(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid claims, adding reporting delay, paid ratio, a closed flag and severity."""
    claims = Layers(spark, input_dir).judged_claims
    return _curate(Warehouse(spark, output_dir), curated.CLAIMS, claims)


def policies_full(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a denormalised view of curated policies with their customer, address and agent."""
    return Layers(spark, input_dir).policies_full


def claims_full(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a denormalised view of curated claims with their customer, policy and agency."""
    return Layers(spark, input_dir).claims_full


def _refresh_gold(warehouse: Warehouse, entity: Entity, rows: DataFrame) -> DataFrame:
    gold.refresh(warehouse, entity, rows, Run.now())
    return warehouse.read(entity.table).select(*entity.columns)


def _curate(warehouse: Warehouse, entity: Entity, rows: DataFrame) -> DataFrame:
    curated.upsert(warehouse, entity, rows, Run.now())
    return warehouse.read(entity.table).select(*entity.columns)
