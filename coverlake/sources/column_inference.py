"""Schema inference for CSV and JSON feeds, using every line rather than a sample.

Lines are first *bound*: parsed into parallel arrays of ``values`` and column ``names``.
Each line is a record (``is_record``), a header, or malformed, in which case it keeps its text and
gets a ``reason``. JSON values are typed, so each also has a bitmask of ``allowed`` types.
A profile holds only counts and bitmasks, so profiles from separate deliveries can be merged
without rereading earlier files.
"""

from collections.abc import Iterator
from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.functions import exact_json
from coverlake.functions.delimited import tolerant_values
from coverlake.functions.parsing import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    TIME_PATTERN,
    cast_if_matches,
)
from coverlake.functions.text import is_present, lower_code
from coverlake.operators.projection import with_column_no_pushdown

# Inferable types, narrowest first, each mapped to its value regex and Spark type.
TYPES = {
    "boolean": ("(?i)true|false", "boolean"),
    "bigint": ("[+-]?[0-9]{1,18}", "bigint"),
    "decimal(38,0)": ("-?[0-9]{1,38}", "decimal(38,0)"),
    "double": (NUMBER_PATTERN, "double"),
    "date": (DATE_PATTERN, "date"),
    "timestamp": (f"{DATE_PATTERN}(?: {TIME_PATTERN})?", "timestamp_ntz"),
}
# Excludes decimal(38,0): a long digit string in a CSV file could be a measurement or an ID.
CSV_TYPES = ("boolean", "bigint", "double", "date", "timestamp")

# Column names are never empty, so profiles use "" as a sentinel for line-level counts.
_WHOLE_LINE_MARKER = ""


def to_spark_type(data_type: str) -> str:
    """Return the Spark type for an inferred ``data_type``."""
    return TYPES[data_type][1] if data_type in TYPES else "string"


def bind_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines and attach their header's column names. Skip files with no valid header."""
    parsed_df = with_column_no_pushdown(
        _drop_blank_lines(lines), "values", tolerant_values(F.col("line_text"))
    )
    is_header = F.col("line_no") == 1
    headers_df = parsed_df.filter(is_header & F.col("values").isNotNull())
    names_df = _with_normalized_names(headers_df, F.col("values")).select(
        "feed_name", "file_name", "names"
    )
    joined_df = parsed_df.join(names_df, ["feed_name", "file_name"])
    untyped_df = joined_df.withColumn("allowed", F.lit(None).cast("array<int>"))
    return _select_parsed_lines(untyped_df, ~is_header, F.lit("BROKEN_QUOTE"))


def bind_json(lines: DataFrame) -> DataFrame:
    """Flatten JSON Lines records into field paths and values, preserving each value exactly.

    Nested objects produce names like ``car.make``, and arrays remain JSON strings. Names are
    trimmed and lowercased; collisions within a line get the suffix ``_2`` and so on. Strings are
    never inferred as numbers, and numbers are inferred as doubles only if no precision is lost.
    """
    cells_schema = (
        "names array<string>, values array<string>, allowed array<int>, defect string"
    )
    flatten_udf = exact_json.make_text_udf(_json_cells, cells_schema)
    parsed_df = with_column_no_pushdown(
        _drop_blank_lines(lines), "cells", flatten_udf(F.col("line_text"))
    )
    return _select_parsed_lines(
        parsed_df.select(*lines.columns, "cells.*"), F.lit(True), F.col("defect")
    )


def bind_by_suffix(lines: DataFrame) -> DataFrame:
    """Parse lines by file extension: JSON for e.g. ``x.json`` or ``x.ndjson.gz``, otherwise CSV."""
    is_json = F.col("file_name").rlike(r"(?i)\.(json|jsonl|ndjson)(\.\w+)?\z")
    return bind_csv(lines.filter(~is_json)).unionByName(
        bind_json(lines.filter(is_json))
    )


def profile(bound: DataFrame) -> DataFrame:
    """Compute value counts and the types compatible with all values, per feed and column."""
    exploded_names = F.posexplode(F.array_append("names", _WHOLE_LINE_MARKER)).alias(
        "position", "column_name"
    )
    is_whole_line = F.col("column_name") == _WHOLE_LINE_MARKER
    value = F.when(is_whole_line, "").otherwise(F.get("values", F.col("position")))
    castable_mask = sum(
        cast_if_matches(F.col("value"), *type_spec).isNotNull().cast("int") * (1 << bit)
        for bit, type_spec in enumerate(TYPES.values())
    )
    allowed_mask = F.coalesce(
        F.get("allowed", F.col("position")), F.lit(_type_mask(*CSV_TYPES))
    )
    compatible_mask = castable_mask.bitwiseAND(allowed_mask)
    return (
        bound.select(
            "feed_name", "file_name", "is_record", "values", "allowed", exploded_names
        )
        .filter(F.col("column_name").isNotNull())
        .withColumn("value", F.when(F.col("is_record"), value))
        .groupBy("feed_name", "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.bit_and(F.when(F.col("value").isNotNull(), compatible_mask)).alias(
                "fitting_types"
            ),
            F.count_distinct(F.when(is_whole_line, F.col("file_name"))).alias(
                "file_count"
            ),
            F.count_if(F.col("values").isNull()).alias("broken_lines"),
        )
    )


def infer_columns(profiles_df: DataFrame) -> DataFrame:
    """Merge profiles into ``data_type``, ``value_count`` and ``is_nullable`` per feed column."""
    candidate_types = (
        F.when(F.getbit("fitting_types", F.lit(bit)) == 1, name)
        for bit, name in enumerate(TYPES)
    )
    feed_row_count = F.max("value_count").over(Window.partitionBy("feed_name"))
    return (
        profiles_df.groupBy("feed_name", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.bit_and("fitting_types").alias("fitting_types"),
        )
        .select(
            "feed_name",
            "column_name",
            F.coalesce(*candidate_types, F.lit("string")).alias("data_type"),
            "value_count",
            (F.col("value_count") < feed_row_count).alias("is_nullable"),
        )
        .filter(F.col("column_name") != _WHOLE_LINE_MARKER)
    )


def feed_totals(profiles_df: DataFrame) -> DataFrame:
    """Sum the counts of files, data lines, malformed lines and non-null values for each feed."""
    is_whole_line = F.col("column_name") == _WHOLE_LINE_MARKER

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    return profiles_df.groupBy("feed_name").agg(
        sum_if("file_count", is_whole_line).alias("file_count"),
        sum_if("value_count", is_whole_line).alias("data_lines"),
        sum_if("broken_lines", is_whole_line).alias("broken_lines"),
        sum_if("value_count", ~is_whole_line).alias("value_count"),
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_present(F.col("line_text")))


def _with_normalized_names(df: DataFrame, raw_names: Column) -> DataFrame:
    """Add trimmed, lowercased ``names``. Empty names and later duplicates become null."""

    def keep_first_occurrence(name: Column, index: Column) -> Column:
        return F.when(
            (name != "") & (F.array_position("written", name) == index + 1), name
        )

    normalized_df = df.withColumn("written", F.transform(raw_names, lower_code))
    return normalized_df.withColumn(
        "names", F.transform("written", keep_first_occurrence)
    )


def _json_cells(text: str) -> dict:
    root, parse_error = exact_json.parse_json_object(text)
    if parse_error:
        return {"names": [], "defect": parse_error}
    cells = {}
    # Sort descending so the lowercase spelling wins a name collision, regardless of field order.
    for path, value in sorted(_leaves(root), key=lambda leaf: leaf[0], reverse=True):
        name = (
            exact_json.replace_lone_surrogates(
                ".".join(part.strip(" ") for part in path).lower()
            )
            or "_"
        )
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        cells[next(candidate for candidate in candidates if candidate not in cells)] = (
            value
        )
    return {
        "names": list(cells),
        "values": list(map(exact_json.as_text, cells.values())),
        "allowed": list(map(_allowed_types, cells.values())),
    }


def _leaves(root: dict) -> Iterator[tuple[tuple[str, ...], object]]:
    stack = [((), root)]
    while stack:
        path, members = stack.pop()
        for name, value in members.items():
            if isinstance(value, dict) and value:
                stack.append(((*path, name), value))
            else:
                yield (*path, name), value


def _allowed_types(value: object) -> int:
    if isinstance(value, exact_json.RawJson):
        is_lossless_double = "e" not in value.lower() and Decimal(
            repr(float(value))
        ) == Decimal(value)
        return _type_mask("bigint", "decimal(38,0)") | is_lossless_double * _type_mask(
            "double"
        )
    return (
        _type_mask("boolean")
        if isinstance(value, bool)
        else _type_mask("date", "timestamp")
    )


def _type_mask(*type_names: str) -> int:
    return sum(1 << bit for bit, name in enumerate(TYPES) if name in type_names)


def _select_parsed_lines(
    df: DataFrame, is_data: Column, rejection_reason: Column
) -> DataFrame:
    is_malformed = F.col("values").isNull()
    return df.select(
        "feed_name",
        "file_name",
        "line_no",
        "names",
        "values",
        "allowed",
        (is_data & ~is_malformed).alias("is_record"),
        F.when(is_malformed, rejection_reason).alias("reason"),
        F.when(is_malformed, F.col("line_text")).alias("line_text"),
    )
