"""Self-describing file formats: ORC, Parquet and Avro.

A new table uses the most common schema among the files of its first delivery. A file may omit
table columns, but one with an extra column or a mismatched type is rejected to avoid data loss.
Invalid UTF-8 bytes in string columns are replaced, and binary columns are left unchanged. Lineage
columns are populated as in any other load, unless the rows already have their own.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coverlake.functions.text import column_named
from coverlake.schemas import LINEAGE, LINEAGE_SCHEMA
from coverlake.sources import landing, readability
from coverlake.sources.formats import ReadPlan
from coverlake.sources.landing import LandedFile
from coverlake.storage import Table

DELIVERED_FILE_COLUMN = "_delivered_file"


@dataclass(frozen=True)
class BinaryFormat:
    """A Spark data source and its load options, such as whether to trim string values.

    With ``names_delivery``, each row also gets ``_delivered_file``, regardless of existing lineage.
    """

    stage: str
    source: str
    test: readability.Test
    trims_text: bool
    notices_cuts: bool = True
    table: str = ""
    names_delivery: bool = False

    def into(self, table: str, *, names_delivery: bool = False) -> "BinaryFormat":
        """Return a copy of this format that targets the raw table ``table``."""
        return replace(self, table=table, names_delivery=names_delivery)

    def examine(self, files: Sequence[LandedFile], table: Table) -> ReadPlan:
        """Check that ``files`` are readable and compatible with the schema of ``table``."""
        errors, schemas_by_path = readability.examine(table.spark, files, self.test)
        files_by_schema = defaultdict(list)
        for file in files:
            if file.size > readability.MAX_TESTED_BYTES and not self.notices_cuts:
                errors[file.path] = (
                    "The file is too large to be tested; deliver it in parts."
                )
            elif file.path in schemas_by_path:
                files_by_schema[schemas_by_path[file.path]].append(file)

        target_schema = table.read().schema if table.exists() else None
        for group in sorted(files_by_schema.values(), key=len, reverse=True):
            try:
                file_schema = table.spark.read.load(
                    landing.to_glob_patterns(group[:1]), self.source
                ).schema
                target_schema = target_schema or _with_lineage(file_schema)
                _require_compatible_schema(file_schema, target_schema)
            except (ValueError, PySparkException, Py4JJavaError) as error:
                errors |= {
                    file.path: str(error).partition("\n\tat ")[0] for file in group
                }

        def read(readable_files: Sequence[LandedFile]) -> DataFrame:
            record = F.struct(*map(self._tidy, target_schema)).alias("record")
            reader = table.spark.read.format(self.source).schema(target_schema)
            null_rejection_columns = dict.fromkeys(
                ("line_text", "reason"), F.lit(None).cast("string")
            )
            return landing.read_files(reader, readable_files, record).withColumns(
                null_rejection_columns
            )

        return ReadPlan(errors, read if target_schema else None)

    def finish(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``_delivered_file`` to each record if enabled. Requires the ``file_name`` column."""
        if not self.names_delivery:
            return parsed_df
        record_with_file = F.col("record").withField(
            DELIVERED_FILE_COLUMN, F.col("file_name")
        )
        return parsed_df.withColumn("record", record_with_file)

    def _tidy(self, field: StructField) -> Column:
        value = column_named(field.name)
        if isinstance(field.dataType, StringType) and field.name not in LINEAGE:
            value = F.make_valid_utf8(F.trim(value) if self.trims_text else value)
        return value.alias(field.name)


def _with_lineage(schema: StructType) -> StructType:
    fields = (field for field in schema.toNullable() if field.name not in LINEAGE)
    return StructType([*fields, *StructType.fromDDL(LINEAGE_SCHEMA)])


def _require_compatible_schema(
    file_schema: StructType, target_schema: StructType
) -> None:
    target_fields = {field.simpleString() for field in target_schema}
    if extra := [
        field.simpleString()
        for field in file_schema
        if field.simpleString() not in target_fields
    ]:
        raise ValueError(f"The table has no column {', '.join(extra)}.")


ORC = BinaryFormat("orc", "orc", readability.orc_file, trims_text=True)
PARQUET = BinaryFormat("parquet", "parquet", readability.parquet_file, trims_text=True)
# The short name "avro" requires an extra package, but the implementation class ships with Spark.
AVRO = BinaryFormat(
    "avro",
    "org.apache.spark.sql.avro.AvroFileFormat",
    readability.avro_file,
    trims_text=False,
    notices_cuts=False,
)
