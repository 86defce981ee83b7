"""Builders for small test tables and files. All names, SSNs and contact details are synthetic."""

import gzip
import json
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.schemas import INPUT_SCHEMAS, LINEAGE, LOCATION_FIELDS, POLICY_FIELDS

POLICY_HEADER = ",".join(POLICY_FIELDS)

VALID_POLICY = {
    "policy_number": "P1",
    "customer_id": "C1",
    "first_name": "Ada",
    "last_name": "Quill",
    "ssn": "900-11-2222",
    "email": "ada@example.org",
    "phone": "555-010-0100",
    "address": "1 Test Lane",
    "city": "Northby",
    "state": "ZZ",
    "zip": "12345",
    "policy_type": "AUTO",
    "effective_date": "2025-01-01",
    "expiration_date": "2026-01-01",
    "annual_premium": "1200.00",
    "payment_frequency": "Monthly",
    "renewal_flag": "Y",
    "policy_status": "Active",
    "marital_status": "Single",
    "agent_id": "A1",
    "agency_name": "Test Agency",
    "agency_region": "East",
}
VALID_CLAIM = {
    "claim_id": "K1",
    "policy_number": "P1",
    "customer_id": "C1",
    "state": "ZZ",
    "city": "Northby",
    "zip": "12345",
    "claim_type": "Theft",
    "incident_date": "2025-06-01",
    "fnol_datetime": "2025-06-02 10:30:00",
    "status": "Open",
    "report_channel": "Web",
    "total_incurred": "1000.00",
    "total_paid": "250.00",
}


def load_time(load: int) -> datetime:
    """Return the load timestamp, using the load number as the day in February 2026."""
    return datetime(2026, 2, load)


def policy(load: int = 1, row: int = 1, **changes: str | None) -> dict:
    """Build a raw policy row from valid defaults, overridden by ``changes``."""
    return VALID_POLICY | changes | _lineage(load, row)


def claim(load: int = 1, row: int = 1, **changes: str | None) -> dict:
    """Build a raw claim row from valid defaults, overridden by ``changes``."""
    return VALID_CLAIM | changes | _lineage(load, row)


def document(load: int = 1, row: int = 1, **changes: object) -> dict:
    """Build a raw claim document from valid defaults, overridden by ``changes``."""
    return {"raw_data": claim_json("structured_address", **changes)} | _lineage(
        load, row
    )


def claim_json(address: str = "address", **changes: object) -> str:
    """Serialize a claim as a JSON line. ``address`` names the key for the nested location."""
    fields = VALID_CLAIM | changes
    location = {name: fields.pop(name) for name in LOCATION_FIELDS}
    return json.dumps({address: location} | fields, ensure_ascii=False)


def policy_csv(**changes: str) -> str:
    """Serialize a policy as a CSV line. ``changes`` are inserted verbatim, without quoting."""
    return ",".join((VALID_POLICY | changes).values())


def write_landing_file(
    path: Path, content: Iterable[str] | bytes, mtime: datetime | None = None
) -> None:
    """Atomically write lines or bytes, gzipped for ``.gz`` paths, with optional UTC ``mtime``."""
    data = (
        content
        if isinstance(content, bytes)
        else "".join(f"{x}\n" for x in content).encode()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    if mtime:
        os.utime(temp_path, (mtime.replace(tzinfo=UTC).timestamp(),) * 2)
    temp_path.replace(path)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from a Spark DDL ``schema`` and named or positional ``rows``."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(
    input_dir: Path, tables: Mapping[str, list], added_to: Path | None = None
) -> str:
    """Write every input table to ``input_dir`` as Parquet and return the directory path.

    If the ``added_to`` directory is given, its rows precede those in ``tables``.
    """
    input_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        if added_to:
            base_table = pq.read_table(
                added_to / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def append_input(input_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append ``rows`` to the input table ``name`` as a new Parquet part file."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(INPUT_SCHEMAS[name], rows)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars if only one is given."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def apply(
    spark: SparkSession, transform: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply the column function ``transform`` to ``texts`` and return the results in order."""
    df = make_df(spark, "text string", ([text] for text in texts))
    return [row[0] for row in df.select(transform(F.col("text"))).collect()]


def _lineage(load: int, row: int) -> dict:
    return dict(zip(LINEAGE, (load_time(load), f"load_{load}", row), strict=True))
