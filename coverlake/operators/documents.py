"""Parse a column of JSON documents once and extract multiple fields from it.

Spark's parser handles nearly all documents. Only those it rejects or might round fall back to the
exact parser, so results don't depend on document size or number formatting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from coverlake.functions import documents, exact_json
from coverlake.operators.projection import with_column_no_pushdown

# Column holding the reason a string is not a valid JSON object, or null if it is valid.
DEFECT_COLUMN = "_defect"
_MAX_DECIMAL_PRECISION = 38


def with_variant(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column ``name`` with the object Spark parses from ``text``, or null if parsing fails."""
    parsed = with_column_no_pushdown(df, "_sealed", documents.parse_with_sentinel(text))
    return with_column_no_pushdown(
        parsed, name, documents.unwrap_object(F.col("_sealed"), text)
    ).drop("_sealed")


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, reporting errors in ``DEFECT_COLUMN``.

    ``text`` must be a single JSON object without duplicate keys. An object that a variant can't
    represent exactly is stored as a variant string containing its full text, which
    ``with_json_fields`` handles transparently.
    """
    parsed = with_variant(df, "_object", text)
    validate_udf = exact_json.make_text_udf(
        _validate_json_object, "defect string, plain string"
    )
    validated = with_column_no_pushdown(
        parsed, "_exact", validate_udf(_text_needing_fallback(text))
    )
    defect = F.col("_exact.defect")
    string_variant = text.cast("variant")
    fallback = F.when(
        defect.isNull(), F.coalesce(F.try_parse_json("_exact.plain"), string_variant)
    )
    document = F.when(F.col("_exact").isNull(), F.col("_object")).otherwise(fallback)
    return validated.withColumns({name: document, DEFECT_COLUMN: defect}).drop(
        "_object", "_exact"
    )


def with_json_fields(
    df: DataFrame, column: str, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract each JSON path in ``paths`` into a named string column, and add ``DEFECT_COLUMN``.

    ``column`` holds JSON strings or variants. String values are decoded, numbers become plain
    decimals without an exponent or trailing fractional zeros, and other values become compact JSON.
    Missing and null fields return null, as do all fields of an invalid document.
    """
    document = F.col(column)
    field_paths = list(paths.values())
    if isinstance(df.schema[column].dataType, VariantType):
        parsed = df.withColumn("_object", document)
        text = F.when(~documents.is_object(document), document.cast("string"))
    else:
        parsed, text = with_variant(df, "_object", document), _text_needing_fallback(
            document
        )

    def parse_exact(text: str) -> dict:
        value, defect = exact_json.parse_json_object(text)
        return {
            "defect": defect,
            "members": [_extract_field(value, path) for path in field_paths],
        }

    def get_field(index: int, path: Sequence[str]) -> Column:
        native_value = F.try_variant_get("_object", ".".join(["$", *path]), "string")
        return F.when(F.col("_exact").isNull(), native_value).otherwise(
            F.col("_exact.members")[index]
        )

    fallback_udf = exact_json.make_text_udf(
        parse_exact, "defect string, members array<string>"
    )
    fields = {name: get_field(index, paths[name]) for index, name in enumerate(paths)}
    return (
        with_column_no_pushdown(parsed, "_exact", fallback_udf(text))
        .withColumns(fields | {DEFECT_COLUMN: F.col("_exact.defect")})
        .drop("_object", "_exact")
    )


def _text_needing_fallback(text: Column) -> Column:
    """Return ``text`` if ``_object`` is null or may have lost precision, otherwise null."""
    return F.when(F.col("_object").isNull() | documents.may_lose_precision(text), text)


def _validate_json_object(text: str) -> dict:
    """Return the ``defect``, or the JSON with ``plain`` numbers if they all fit in decimals."""
    value, defect = exact_json.parse_json_object(text)
    numbers = (
        token
        for token in exact_json.iter_json_tokens(value)
        if isinstance(token, exact_json.RawJson)
    )
    fits_decimal = all(
        len(number) <= _MAX_DECIMAL_PRECISION and "e" not in number.lower()
        for number in numbers
    )
    return {
        "defect": defect,
        "plain": exact_json.as_text(value) if fits_decimal else None,
    }


def _extract_field(value: object, path: Sequence[str]) -> str | None:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return exact_json.as_text(value)
