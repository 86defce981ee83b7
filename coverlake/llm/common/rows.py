"""Row keys, and helpers that keep input columns separate from an operator's working columns.

Ids may be null or duplicated, so rows are joined on a key that includes a content hash. Keys are
structs, which Spark compares field by field with null-safe equality.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are repeated in chunks of this size to avoid building one huge array for a large count.
_REPEAT_CHUNK_SIZE = 10_000


def text_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text``."""
    return _hash_key(F.xxhash64("text"))


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a hash of all columns."""
    values = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    ]
    return _hash_key(digest(*values)["high"])


def digest(*values: Column) -> Column:
    """Compute a 128-bit hash of ``values``, treating null as a distinct value."""
    hash_inputs = [part for value in values for part in (value.isNull(), value)]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct, alongside the derived ``columns``."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(columns))


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``columns``, replacing fields of the same name."""
    field_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in columns
    ]
    projected = df.select("row", *_alias_columns(columns))
    return projected.select(
        *(F.col("row")[name].alias(name) for name in field_names), *columns
    )


def join_source_rows(results: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join ``results`` to their source ``row`` from ``docs``, deduplicated by ``key``."""
    return results.join(pack_rows(docs, key=key).dropDuplicates(["key"]), "key")


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), adding a zero-based ``index_col``."""
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_REPEAT_CHUNK_SIZE))
    indices = F.sequence(
        F.col(index_col),
        F.least(F.col(index_col) + _REPEAT_CHUNK_SIZE, F.col(count_col)) - 1,
    )
    return df.withColumn(index_col, F.explode(chunk_starts)).withColumn(
        index_col, F.explode(indices)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``, by CRC-32 of its ``doc_id`` string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def _hash_key(content_hash: Column) -> Column:
    """Build a key that is nullable like a stored key, avoiding a cast and extra shuffle in joins."""
    return F.struct("doc_id", F.nullifzero(content_hash).alias("content"))


def _alias_columns(columns: dict[str, Column]) -> Iterable[Column]:
    return (column.alias(name) for name, column in columns.items())
