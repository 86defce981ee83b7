"""Business table definition shared by the gold and curated layers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Entity:
    """A table with one row per key.

    ``columns`` lists the business columns, primary key first. ``pick`` selects one row per key
    from the upstream layer and derives any business columns that layer lacks.
    """

    table: str
    columns: tuple[str, ...]
    pick: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.columns[0]

    def rows(self, source_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Derive the table's rows from ``source_df``."""
        return self.pick(source_df).select(*self.columns, *extra_columns)

    def available_columns(self, source_df: DataFrame) -> DataFrame:
        """Like ``rows``, but omit any columns that were pruned from ``source_df``."""
        selected_df = self.pick(source_df)
        return selected_df.select(
            [name for name in self.columns if name in selected_df.columns]
        )
