"""Text file formats and parsers for policies and claims.

A parser takes rows with a ``line_text`` column and adds two columns: a ``record`` struct for valid
lines, and a ``reason`` for rejected lines. Both are null for headers and blank lines. Formats that
can only be validated as a whole file are read as a single "line", which is exploded into one row
per record, with ``line_no`` set to the record's position.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.functions import delimited, exact_json, xml_records
from coverlake.functions.text import first_matching_label, is_present
from coverlake.operators.documents import (
    DEFECT_COLUMN,
    with_json_object,
    with_json_fields,
)
from coverlake.operators.projection import with_column_no_pushdown
from coverlake.schemas import CLAIM_FIELDS, POLICY_FIELDS
from coverlake.sources import landing, readability
from coverlake.sources.claim_documents import claim_paths
from coverlake.sources.landing import LandedFile
from coverlake.storage import Table

_PARSE_RESULT_COLUMNS = ("reason", "record")
_ELEMENT_BATCH_SIZE = 5_000


class ReadPlan(NamedTuple):
    """The ``errors`` of unreadable files by path, and a ``read`` function for the rest, if any."""

    errors: dict[str, str]
    read: Callable[[Sequence[LandedFile]], DataFrame] | None


@dataclass(frozen=True)
class FileFormat:
    """Defines how files in the landing area ``stage`` are parsed into the raw table ``table``."""

    stage: str
    table: str
    parser: Callable[[DataFrame], DataFrame]
    whole_file: bool = False
    has_header: bool = False

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines that already have a ``line_no`` column."""
        return self.finish(self.parser(lines))

    def examine(self, files: Sequence[LandedFile], table: Table) -> ReadPlan:
        """Check that any compressed ``files`` are readable and return a read plan."""

        def read(readable_files: Sequence[LandedFile]) -> DataFrame:
            return self.parser(
                landing.read_text(table.spark, readable_files, whole=self.whole_file)
            )

        compressed_files = list(filter(readability.is_compressed, files))
        result = readability.examine(
            table.spark, compressed_files, readability.compressed_text
        )
        return ReadPlan(result.errors, read)

    def finish(self, parsed_df: DataFrame) -> DataFrame:
        """Null out the parse results of header lines. Requires the ``line_no`` column."""
        if not self.has_header:
            return parsed_df
        is_data = F.col("line_no") != 1
        return parsed_df.withColumns(
            {name: F.when(is_data, F.col(name)) for name in _PARSE_RESULT_COLUMNS}
        )


def _parse_policy_csv(lines: DataFrame, *, strict: bool) -> DataFrame:
    split_line = delimited.strict_values if strict else delimited.tolerant_values
    values = F.col("values")
    rejection_rules = {"BROKEN_QUOTE": values.isNull()}
    if strict:
        rejection_rules["TOO_FEW_FIELDS"] = F.size(values) < len(POLICY_FIELDS)
        rejection_rules["TOO_MANY_FIELDS"] = F.size(values) > len(POLICY_FIELDS)
    return _with_parse_result(
        with_column_no_pushdown(lines, "values", split_line(F.col("line_text"))),
        counts=is_present(F.col("line_text")),
        reason=first_matching_label(rejection_rules),
        fields=[
            F.get(values, index).alias(name) for index, name in enumerate(POLICY_FIELDS)
        ],
    ).select(*lines.columns, *_PARSE_RESULT_COLUMNS)


def _parse_claim_json(lines: DataFrame, *, flatten: bool) -> DataFrame:
    if flatten:
        parsed_df = with_json_fields(lines, "line_text", claim_paths("address"))
        fields = CLAIM_FIELDS
    else:
        parsed_df = with_json_object(lines, "raw_data", F.col("line_text"))
        fields = ["raw_data"]
    result_df = _with_parse_result(
        parsed_df, is_present(F.col("line_text")), F.col(DEFECT_COLUMN), fields
    )
    return result_df.select(*lines.columns, *_PARSE_RESULT_COLUMNS)


def _parse_claim_json_arrays(files: DataFrame) -> DataFrame:
    elements_df = _split_files(
        files, exact_json.array_objects, "string", exact_json.BAD_JSON
    )
    parsed_df = with_json_fields(elements_df, "element", claim_paths("address"))
    result_df = _with_parse_result(
        parsed_df, F.lit(True), F.coalesce("defect", DEFECT_COLUMN), CLAIM_FIELDS
    )
    return result_df.select(*files.columns, "line_no", *_PARSE_RESULT_COLUMNS)


def _parse_claim_xml(files: DataFrame) -> DataFrame:
    def extract_field(index: int, name: str) -> Column:
        trimmed = F.btrim(F.get("element", index), F.lit(" \t\r\n"))
        return F.nullif(trimmed, F.lit("")).alias(name)

    paths = list(claim_paths("address").values())
    split_file = partial(xml_records.child_records, name="claim", paths=paths)
    elements_df = _split_files(files, split_file, "array<string>", "BAD_XML")
    fields = [extract_field(index, name) for index, name in enumerate(CLAIM_FIELDS)]
    result_df = _with_parse_result(elements_df, F.lit(True), F.col("defect"), fields)
    return result_df.select(*files.columns, "line_no", *_PARSE_RESULT_COLUMNS)


def _parse_text_lines(lines: DataFrame) -> DataFrame:
    null_reason = F.lit(None).cast("string")
    return lines.withColumns({"reason": null_reason, "record": F.struct("line_text")})


def _split_files(
    files: DataFrame,
    split_file: Callable[[str], Iterable[tuple]],
    element_type: str,
    error_code: str,
) -> DataFrame:
    """Explode each file into ``line_no`` and ``element`` rows, then repartition them evenly.

    A file that ``split_file`` cannot parse yields a single row. Only these error rows keep their
    ``line_text`` and have a ``defect``.
    """

    def explode_file(file_row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        def build_batch(**overrides: Sequence) -> pa.RecordBatch:
            repeated_rows = file_row.drop_columns(list(overrides)).take(
                [0] * len(overrides["line_no"])
            )
            passthrough_columns = dict(
                zip(repeated_rows.column_names, repeated_rows.columns)
            )
            return pa.record_batch(
                passthrough_columns | overrides, schema=file_row.schema
            )

        try:
            elements = split_file(file_row["line_text"][0].as_py())
        except (ValueError, RecursionError) as error:
            is_too_deep = isinstance(error, RecursionError)
            yield build_batch(
                line_no=[1],
                defect=[exact_json.JSON_TOO_DEEP if is_too_deep else error_code],
            )
            return
        for chunk in batched(elements, _ELEMENT_BATCH_SIZE):
            line_numbers, values = zip(*chunk)
            yield build_batch(
                line_no=line_numbers, element=values, line_text=[None] * len(chunk)
            )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from explode_file(batch.slice(index, 1))

    new_columns = {"line_no": "bigint", "element": element_type, "defect": "string"}
    padded_df = files.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in new_columns.items()}
    )
    return padded_df.mapInArrow(split_batches, padded_df.schema).repartition(
        "position", "line_no"
    )


def _with_parse_result(
    df: DataFrame, counts: Column, reason: Column, fields: Sequence[Column | str]
) -> DataFrame:
    """Add ``reason`` and ``record``. Both are null unless the ``counts`` condition is true."""
    # Build the struct outside the conditional so Spark can eliminate common subexpressions.
    return with_column_no_pushdown(df, "fields", F.struct(*fields)).withColumns(
        {
            "reason": F.when(counts, reason),
            "record": F.when(counts & reason.isNull(), F.col("fields")),
        }
    )


# Pads short lines with nulls, drops extra fields and does not trim values.
POLICY_CSV_TOLERANT = FileFormat(
    "policies",
    "raw_policies",
    partial(_parse_policy_csv, strict=False),
    has_header=True,
)
# Trims values and rejects lines that do not have exactly 22 fields.
POLICY_CSV_STRICT = FileFormat(
    "policies", "raw_policies", partial(_parse_policy_csv, strict=True), has_header=True
)
# One JSON object per line, flattened into 13 string columns.
CLAIM_JSON_COLUMNS = FileFormat(
    "claims", "raw_claims", partial(_parse_claim_json, flatten=True)
)
# One JSON object per line, stored intact in the variant column ``raw_data``.
CLAIM_JSON_DOCUMENTS = FileFormat(
    "claims", "raw_claim_documents", partial(_parse_claim_json, flatten=False)
)
# One JSON array of claim objects per file.
CLAIM_JSON_ARRAYS = FileFormat(
    "claim_arrays", "raw_claims", _parse_claim_json_arrays, whole_file=True
)
# One XML document per file, with a ``claim`` element per record under its root.
CLAIM_XML = FileFormat("claim_xml", "raw_claims", _parse_claim_xml, whole_file=True)
# Lines whose schema is not yet known, stored as text.
FEED_TEXT = FileFormat("feeds", "feed_text", _parse_text_lines)

# Policy and claim formats for the tolerant and strict pipelines.
TOLERANT_FORMATS = (POLICY_CSV_TOLERANT, CLAIM_JSON_COLUMNS)
STRICT_FORMATS = (POLICY_CSV_STRICT, CLAIM_JSON_DOCUMENTS)
