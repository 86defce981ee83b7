"""Upserts and change feeds for keyed tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions.text import concat_matching_labels


@dataclass(frozen=True)
class MergeRule:
    """Defines how a source row updates the target row with the same ``key``.

    All columns are overwritten, even with nulls, except that those in ``keep`` retain their target
    values and those in ``on_match`` are set to the given values. If ``ignore_older`` lists columns,
    a source row that sorts before the target row on those columns is ignored.
    """

    key: str
    keep: Sequence[str] = ()
    on_match: Mapping[str, Column] = field(default_factory=dict)
    ignore_older: Sequence[str] = ()


def merge(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return ``target`` with ``source`` upserted. Both need unique keys; no rows are deleted."""
    merged_row = F.coalesce(_upserted_row(rule), "old_row")
    return (
        _join_old_and_new(target, source, rule.key)
        .select(merged_row.alias("row"))
        .select("row.*")
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, ignore_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the net change per key between two snapshots with unique keys.

    Returns ``record_key``, ``change_type`` (INSERT, UPDATE or DELETE), ``changed_columns`` (for
    updates, sorted and comma-separated) and the full ``old_row`` and ``new_row``. The comparison
    is null-safe and excludes ``ignore_columns``.
    """
    old_row = F.col("old_row")
    new_row = F.col("new_row")
    value_columns = sorted(set(old_df.columns) - {key, *ignore_columns})
    changed_columns = concat_matching_labels(
        {name: ~old_row[name].eqNullSafe(new_row[name]) for name in value_columns}, ","
    )
    change_type = (
        F.when(old_row.isNull(), "INSERT")
        .when(new_row.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        _join_old_and_new(old_df, new_df, key)
        .filter(
            (change_type != "UPDATE")
            | (_fields(old_row, value_columns) != _fields(new_row, value_columns))
        )
        .select(
            "record_key",
            change_type.alias("change_type"),
            F.when(change_type == "UPDATE", changed_columns).alias("changed_columns"),
            old_row,
            new_row,
        )
    )


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join into ``record_key``, ``old_row`` and ``new_row``; a missing side is null."""
    record_key = F.col(key).alias("record_key")
    aligned_columns = dict.fromkeys([*old_df.columns, *new_df.columns])
    return old_df.select(record_key, F.struct(*old_df.columns).alias("old_row")).join(
        new_df.select(record_key, F.struct(*aligned_columns).alias("new_row")),
        "record_key",
        "full",
    )


def _upserted_row(rule: MergeRule) -> Column:
    """Return ``new_row`` with ``rule`` applied, or null if it is missing or ignored as stale."""
    old_row = F.col("old_row")
    new_row = F.col("new_row")
    updated_row = new_row
    for name, value in {
        **{name: old_row[name] for name in rule.keep},
        **rule.on_match,
    }.items():
        updated_row = updated_row.withField(name, value)
    if rule.ignore_older:
        is_current = _fields(new_row, rule.ignore_older) >= _fields(
            old_row, rule.ignore_older
        )
        updated_row = F.when(is_current, updated_row)
    return F.when(old_row.isNull(), new_row).otherwise(updated_row)


def _fields(row: Column, names: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))
