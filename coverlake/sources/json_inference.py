"""Infer the field paths of JSON documents at any nesting depth, without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import exact_json
from coverlake.functions.text import concat_matching_labels
from coverlake.operators.documents import with_variant
from coverlake.runtime import materialize

# Maps the Python types returned by the ``exact_json`` parser to JSON type names.
JSON_TYPE_NAMES = {
    list: "array",
    bool: "boolean",
    type(None): "null",
    exact_json.RawJson: "number",
    dict: "object",
    str: "string",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def infer_field_paths(documents_df: DataFrame, column: str = "raw_data") -> DataFrame:
    """Return one row per path in the JSON objects of ``column``, such as ``payments[].amount``.

    Each row has the observed types (``json_kinds``), the ``document_count`` and an
    ``is_optional`` flag. Documents are first grouped by structure, which usually has low
    cardinality, and paths are extracted from only one example per group.
    """
    extract_paths = exact_json.make_text_udf(
        _extract_path_types, "array<struct<member_path:string,kind:string>>"
    )
    examples_df = _group_by_structure(documents_df, F.col(column).cast("string"))
    structures_df = materialize(
        examples_df.withColumn("example", extract_paths(F.col("example")))
    )
    objects_df = structures_df.filter(F.col("example").isNotNull())

    observed_types = concat_matching_labels(
        {json_type: F.bool_or(json_type) for json_type in JSON_TYPE_NAMES.values()}, ","
    )
    total_documents = objects_df.agg(F.sum("documents")).scalar()
    return (
        objects_df.select("shape_id", "documents", F.inline("example"))
        .groupBy("member_path", "shape_id", "documents")
        .agg(
            *(
                F.bool_or(F.col("kind") == json_type).alias(json_type)
                for json_type in JSON_TYPE_NAMES.values()
            )
        )
        .groupBy("member_path")
        .agg(
            observed_types.alias("json_kinds"),
            F.sum("documents").alias("document_count"),
        )
        .withColumn("is_optional", F.col("document_count") < total_documents)
    )


def _group_by_structure(documents_df: DataFrame, text: Column) -> DataFrame:
    """Group documents by paths and types, with a ``documents`` count and one ``example`` each.

    Documents that Spark cannot parse are grouped by their exact text.
    """
    # schema_of_variant captures the full structure, except that it merges array element types.
    schema = F.col("schema")
    signature = F.when(
        schema.contains("ARRAY<"), _normalize_json_values(text)
    ).otherwise(schema)
    return (
        with_variant(documents_df, "object", text)
        .withColumn("schema", F.schema_of_variant("object"))
        .groupBy(
            F.coalesce(F.sha2(signature, 256), F.sha2(text, 384)).alias("shape_id")
        )
        .agg(F.count("*").alias("documents"), F.min(text).alias("example"))
    )


def _normalize_json_values(json_text: Column) -> Column:
    """Replace string values in valid JSON with empty strings and numbers with 0, keeping keys."""
    string_value_pattern = (
        rf'\G((?:{_JSON_STRING_PATTERN}\s*+:|[^"]++)*+){_JSON_STRING_PATTERN}'
    )
    number_pattern = rf'\G((?:{_JSON_STRING_PATTERN}|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'
    without_strings = F.regexp_replace(json_text, string_value_pattern, '$1""')
    return F.regexp_replace(without_strings, number_pattern, "$1 0")


def _extract_path_types(text: str) -> list[tuple[str, str]] | None:
    """Return the distinct (path, JSON type) pairs, or None if ``text`` is not one JSON object."""
    root, parse_error = exact_json.parse_json_object(text)
    if parse_error:
        return None
    path_types, stack = set(), list(root.items())
    while stack:
        path, value = stack.pop()
        path_types.add(
            (exact_json.replace_lone_surrogates(path), JSON_TYPE_NAMES[type(value)])
        )
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return list(path_types)
