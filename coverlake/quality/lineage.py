"""Row count reconciliation per source file. Each raw row is counted under exactly one outcome."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.layers.entity import Entity

_FILE_KEY = ["_source_file", "_loaded_at"]


def count_curated_outcomes(
    raw_df: DataFrame,
    missing_key_reason: Column,
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count quarantined, replaced, invalid and curated rows per source file."""
    is_valid = F.col("is_valid_record").eqNullSafe(True)
    outcomes = {"invalid_rows": ~is_valid, "curated_rows": is_valid}
    return _count_outcomes(raw_df, missing_key_reason, validate(raw_df), outcomes)


def count_gold_outcomes(
    silver: DataFrame, rejection_reason: Column, entity: Entity
) -> DataFrame:
    """Count the rows per source file that were quarantined, replaced or loaded into gold."""
    return _count_outcomes(
        silver, rejection_reason, entity.pick(silver), {"gold_rows": F.lit(True)}
    )


def _count_outcomes(
    source_df: DataFrame,
    rejection_reason: Column,
    latest_df: DataFrame,
    outcomes: dict[str, Column],
) -> DataFrame:
    """Count rows per source file and outcome.

    A row with a null ``rejection_reason`` counts as replaced unless it is in ``latest_df``.
    """
    totals = source_df.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count(rejection_reason).alias("quarantined_rows"),
    )
    latest_counts = latest_df.groupBy(*_FILE_KEY).agg(
        *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    counts = {name: F.zeroifnull(name) for name in outcomes}
    replaced_count = (
        F.col("raw_rows") - F.col("quarantined_rows") - sum(counts.values())
    )
    return totals.join(latest_counts, _FILE_KEY, "left").select(
        *totals.columns,
        replaced_count.alias("replaced_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
