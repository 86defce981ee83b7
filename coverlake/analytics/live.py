"""The two denormalized views and eight KPIs, keyed by name and computed from the current tables.

Results are not stored, so they do not go stale while a stream upserts into the tables.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.analytics import kpis
from coverlake.layers import curated, validated, views
from coverlake.storage import Warehouse

# Maps each table name to a callable that builds its DataFrame lazily.
TableProviders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class Portfolio:
    """The curated tables and validated policies (``judged``). KPIs are grouped by ``per``."""

    customers: DataFrame
    addresses: DataFrame
    agents: DataFrame
    policies: DataFrame
    claims: DataFrame
    judged: DataFrame
    per: Sequence[str] = ()

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> "Portfolio":
        """Load the latest committed version of each table from ``warehouse``."""
        return cls(*curated.read_all(warehouse), warehouse.read(validated.POLICIES))

    def policies_full(self) -> DataFrame:
        """Return the denormalized policy view."""
        return views.policies_full(
            self.policies, self.customers, self.addresses, self.agents
        )

    def claims_full(self) -> DataFrame:
        """Return the denormalized claim view."""
        return views.claims_full(
            self.claims, self.customers, self.policies, self.agents
        )

    def views(self) -> TableProviders:
        """Return providers for both denormalized views."""
        return {
            views.POLICIES_FULL: self.policies_full,
            views.CLAIMS_FULL: self.claims_full,
        }

    def kpis(self, as_of: date) -> TableProviders:
        """Return providers for the eight KPIs, using ``as_of`` as the reporting date."""
        policies = self.policies
        claims = self.claims
        addresses = self.addresses
        kpi_args = {
            kpis.agent_contact_quality: [self.judged],
            kpis.policy_validation_by_state: [self.judged],
            kpis.policy_claim_matching: [claims, self._known_policies()],
            kpis.city_premium_benchmark: [policies, addresses],
            kpis.top_cities_claim_severity: [claims, policies, addresses],
            kpis.cross_sell_penetration: [policies],
            kpis.onboarding_attachment: [policies, claims, as_of],
            kpis.policy_only_claim_only: [policies, claims],
        }
        return {
            f"kpi_{kpi.__name__}": partial(kpi, *kpi_args[kpi], per=self.per)
            for kpi in kpi_args
        }

    def _known_policies(self) -> DataFrame:
        """Return all policy numbers, flagging curated ones valid even after an invalid revision."""
        join_keys = [*self.per, "policy_number"]
        valid_df = self.policies.select(
            *join_keys, F.lit(True).alias("is_valid_record")
        )
        return self.judged.select(join_keys).join(valid_df, join_keys, "full")
