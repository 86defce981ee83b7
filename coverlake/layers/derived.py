"""All layers for an input directory, computed on demand instead of read from a warehouse."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coverlake.layers import curated, gold, silver, validated, views
from coverlake.layers.entity import Entity
from coverlake.operators.joins import lookup_join
from coverlake.runtime import materialize
from coverlake.schemas import LINEAGE, POLICY_FIELDS
from coverlake.sources.inputs import read_for_parsing, read_input


class Layers:
    """The tables that a full refresh would produce from the raw tables in ``input_dir``.

    They are evaluated lazily, so a report cleans only the columns it uses.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = input_dir

    def input(self, name: str) -> DataFrame:
        """Read the input table ``name``."""
        return read_input(self.spark, self.input_dir, name)

    @cached_property
    def silver_policies(self) -> DataFrame:
        """All raw policy rows after cleaning."""
        return silver.clean_policies(self._to_parse("raw_policies"))

    @cached_property
    def cleaned_claims(self) -> DataFrame:
        """All raw claim rows after cleaning, for callers that don't need ``is_duplicate``."""
        return silver.clean_claims(self._to_parse("raw_claims"))

    @cached_property
    def silver_claims(self) -> DataFrame:
        """All raw claim rows after cleaning, with duplicates flagged."""
        return silver.mark_duplicates(self.cleaned_claims)

    def gold(self, entity: Entity) -> DataFrame:
        """Build the gold table for ``entity``."""
        if entity is gold.CLAIMS:
            return gold.FIRST_LOAD_CLAIMS.rows(self.cleaned_claims)
        return entity.rows(self.silver_policies)

    def gold_policies_with_parties(self) -> DataFrame:
        """Enrich gold policies with the customer's marital status and state and the agent's region.

        The rows are cleaned once and reused. A customer and their address share one source row.
        """
        customer_columns = ["customer_id", "marital_status", "state"]
        agent_columns = ["agent_id", "agency_region"]
        required_columns = [
            *gold.POLICIES.columns,
            "annual_premium_rounded",
            *customer_columns,
            *agent_columns,
            *LINEAGE,
        ]
        silver_df = materialize(
            self.silver_policies.select(*dict.fromkeys(required_columns))
        )
        enriched_df = lookup_join(
            gold.POLICIES.rows(silver_df),
            gold.AGENTS.pick(silver_df)[agent_columns],
            "agent_id",
        )
        return lookup_join(
            enriched_df, gold.CUSTOMERS.pick(silver_df)[customer_columns], "customer_id"
        )

    @cached_property
    def validated_policies(self) -> DataFrame:
        """The latest version of each policy, with validation results."""
        return validated.policies(self._to_parse("raw_policies"))

    @cached_property
    def judged_claims(self) -> DataFrame:
        """The latest document per claim, with validation results but no ``has_matching_policy``."""
        return validated.claims(
            validated.flatten(self._to_parse("raw_claim_documents"))
        )

    @cached_property
    def curated_claims(self) -> DataFrame:
        """The valid claims with their derived metrics."""
        return curated.CLAIMS.rows(self.judged_claims)

    @cached_property
    def curated_policies(self) -> DataFrame:
        """The valid policies with their derived metrics."""
        return curated.POLICIES.rows(self.validated_policies)

    def curated_together(
        self, *entities: Entity, fields: Collection[str]
    ) -> list[DataFrame]:
        """Build several policy-derived curated tables from a single validation pass.

        Materialising prevents column pruning, so list the required policy columns in ``fields``.
        """
        valid_df = curated.filter_valid(self.validated_policies)
        required_columns = {*fields, *curated.SELECTION_COLUMNS}
        materialized_df = materialize(
            valid_df.select(
                [name for name in valid_df.columns if name in required_columns]
            )
        )
        return [entity.available_columns(materialized_df) for entity in entities]

    @cached_property
    def policies_full(self) -> DataFrame:
        """The denormalised view of the curated policies."""
        tables = self.curated_together(
            curated.POLICIES, *curated.PARTIES, fields=POLICY_FIELDS
        )
        return views.policies_full(*tables)

    @cached_property
    def claims_full(self) -> DataFrame:
        """The denormalised view of the curated claims."""
        entities = curated.CUSTOMERS, curated.POLICIES, curated.AGENTS
        lookup_tables = self.curated_together(
            *entities, fields=views.CLAIMS_FULL_COLUMNS
        )
        return views.claims_full(self.curated_claims, *lookup_tables)

    def _to_parse(self, name: str) -> DataFrame:
        return read_for_parsing(self.spark, self.input_dir, name)
