"""Ingestion tests using files on disk. All data is synthetic, and some is deliberately corrupt."""

import gzip
import json
import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from coverlake.layers import validated
from coverlake.runtime import Run
from coverlake.schemas import LINEAGE
from coverlake.sources import formats, landing, loader
from coverlake.sources.binary_formats import AVRO, ORC, PARQUET
from coverlake.sources.claim_documents import describe_documents
from coverlake.storage import Warehouse
from tests.rows import (
    POLICY_HEADER,
    claim_json,
    document,
    make_df,
    write_landing_file,
    policy,
    policy_csv,
    values,
)

MONDAY = datetime(2026, 3, 30, 8, 0, 1)
TUESDAY = datetime(2026, 3, 31, 8)
POLICY_LINES = [
    POLICY_HEADER,
    policy_csv(policy_number=" P2 ", city="N/A"),
    "  ",
    "P4,C4",
    policy_csv(policy_number="P5") + ",",
    policy_csv(address='"cut off'),
    policy_csv(policy_number='"P,""7"""', city="\\N"),
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing area"


def read_rejected_lines(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.read(loader.REJECTED_LINES_TABLE), "file_name", "line_no", "reason"
    )


def outcomes(warehouse: Warehouse) -> dict[str, tuple]:
    """Map each file name to its outcome, loaded row count and whether it has an error message."""
    rows = warehouse.read(loader.HISTORY_TABLE).collect()
    assert len({row.file_name for row in rows}) == len(rows)
    return {
        row.file_name: (row.outcome, row.rows_loaded, bool(row.error_message))
        for row in rows
    }


def test_tolerant_csv_pads_missing_fields_and_drops_extra_fields(warehouse, folder):
    write_landing_file(folder / "a.csv", POLICY_LINES)
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "_row_number", "policy_number", "city") == [
        (2, " P2 ", "N/A"),
        (4, "P4", None),
        (5, "P5", "Northby"),
        (7, 'P,"7"', None),
    ]
    assert read_rejected_lines(warehouse) == [("a.csv", 6, "BROKEN_QUOTE")]


def test_strict_csv_trims_fields_and_reports_rejected_lines(warehouse, folder):
    write_landing_file(folder / "a.csv", POLICY_LINES, TUESDAY)
    write_landing_file(folder / "b.csv", [POLICY_HEADER, "x"], MONDAY)
    write_landing_file(folder / "c.csv", [POLICY_HEADER], TUESDAY)
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_STRICT)
    assert values(raw_df, "policy_number", "city") == [('P,"7"', "\\N"), ("P2", None)]
    assert [reason for _, _, reason in read_rejected_lines(warehouse)[:3]] == [
        "TOO_FEW_FIELDS",
        "TOO_MANY_FIELDS",
        "BROKEN_QUOTE",
    ]
    report_df = loader.load_report(
        warehouse.read(loader.HISTORY_TABLE), datetime(2026, 4, 1)
    )
    assert values(report_df.drop("stage")) == [
        ("a.csv", TUESDAY, 5, 2, 3, 4, "Partially loaded", True),
        ("b.csv", MONDAY, 1, 0, 1, 2, "Load failed", False),
        ("c.csv", TUESDAY, 0, 0, 0, None, "Loaded", False),
    ]


def test_load_handles_gzip_crlf_and_invalid_utf8(spark, warehouse, folder):
    write_landing_file(
        folder / "in 100%" / "a+b.csv.gz", b"header\r\nP\xff,C1\r\nP2", MONDAY
    )
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "_row_number", "policy_number", "customer_id") == [
        (2, "P�", "C1"),
        (3, "P2", None),
    ]
    landed_files = values(
        landing.list_landings(spark, str(folder)), "file_name", "landed_at"
    )
    assert (
        landed_files
        == values(raw_df, "_source_file", "_loaded_at")[:1]
        == [
            ("in 100%/a+b.csv.gz", MONDAY),
        ]
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_landing_file(
        folder / "big.csv",
        (f"{line_no},{'x' * (line_no % 17)}" for line_no in range(1, 2001)),
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "_row_number", "policy_number") == [
        (n, str(n)) for n in range(2, 2001)
    ]


def test_load_deduplicates_by_file_name_and_retains_source_files(
    spark, warehouse, folder
):
    file_format = formats.POLICY_CSV_TOLERANT
    loader.import_existing_rows(
        warehouse, make_df(spark, "raw_policies", [policy(load=1)]), file_format
    )
    write_landing_file(folder / "load_1", [POLICY_HEADER, "adopted before"], MONDAY)
    write_landing_file(folder / "a.csv", [POLICY_HEADER, "first"], MONDAY)
    loader.load_files(warehouse, str(folder), file_format)

    write_landing_file(
        folder / "landed_at=2026-03-31" / "file_name=a.csv" / "part-0",
        [POLICY_HEADER, "changed"],
    )
    write_landing_file(folder / "copy.csv", [POLICY_HEADER, "first"], TUESDAY)
    for _ in range(2):
        raw_df = loader.load_files(warehouse, str(folder), file_format)
        assert values(raw_df, "policy_number") == ["P1", "first", "first"]
    outcomes_df = loader.landing_outcomes(warehouse.read(loader.HISTORY_TABLE))
    assert values(outcomes_df, "file_name", "outcome", "rows_added") == [
        ("a.csv", "LOADED", 1),
        ("a.csv", "SENT_AGAIN", 0),
        ("copy.csv", "LOADED", 1),
        ("load_1", "ALREADY_LOADED", 0),
    ]
    assert (folder / "a.csv").exists()


def test_late_arriving_file_with_old_mtime_is_loaded(warehouse, folder):
    for name, modified_at in (("recent", TUESDAY), ("old", datetime(2020, 1, 1))):
        write_landing_file(folder / name, [POLICY_HEADER, name], modified_at)
        raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "policy_number") == ["old", "recent"]


def test_multiple_directories_load_into_one_table(warehouse, folder):
    for name in ("north", "south"):
        write_landing_file(folder / name / f"{name}.csv", [POLICY_HEADER, name])
        raw_df = loader.load_files(
            warehouse, str(folder / name), formats.POLICY_CSV_TOLERANT
        )
    assert values(raw_df, "policy_number") == ["north", "south"]


@pytest.mark.parametrize(
    "table", ["raw_policies", loader.REJECTED_LINES_TABLE, loader.HISTORY_TABLE]
)
def test_rows_load_exactly_once_after_any_write_failure(
    warehouse, folder, stop_before_writing, table
):
    write_landing_file(folder / "a.csv", [POLICY_HEADER, "P1", '"'])
    with stop_before_writing(table):
        loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    write_landing_file(folder / "b.csv", [POLICY_HEADER, "P2"])
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "policy_number") == ["P1", "P2"]
    assert read_rejected_lines(warehouse) == [("a.csv", 3, "BROKEN_QUOTE")]
    assert values(warehouse.read(loader.HISTORY_TABLE), "outcome") == [
        "LOADED",
        "LOADED",
    ]


@pytest.mark.parametrize("file_format", [formats.CLAIM_JSON_COLUMNS, formats.CLAIM_XML])
def test_empty_directory_produces_empty_table(warehouse, folder, file_format):
    assert (
        values(loader.load_files(warehouse, str(folder), file_format), "claim_id") == []
    )


def test_json_lines_flatten_only_address_field(warehouse, folder):
    lines = [
        claim_json(total_paid=12.5),
        claim_json()[:-1],
        "",
        claim_json("structured_address"),
    ]
    write_landing_file(folder / "a.json.gz", lines)
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_JSON_COLUMNS)
    assert values(raw_df, "_row_number", "zip", "total_paid") == [
        (1, "12345", "12.5"),
        (4, None, "250.00"),
    ]
    assert values(warehouse.read(loader.REJECTED_LINES_TABLE), "line_text") == [
        lines[1]
    ]


def test_full_json_documents_are_stored_as_variant(warehouse, folder):
    write_landing_file(
        folder / "a.json", ['{"z": null, "claim_id": " K1", "extra": {"a": [1]}}', "[]"]
    )
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_JSON_DOCUMENTS)
    assert raw_df.schema["raw_data"].dataType == VariantType()
    assert values(
        describe_documents(raw_df), "raw_data", "member_count", "claim_id"
    ) == [('{"claim_id":" K1","extra":{"a":[1]},"z":null}', 3, " K1")]


def test_json_array_file_loads_atomically(warehouse, folder):
    record = '{"claim_id": "K1"}'
    invalid_payloads = [
        f"[{record}",
        f"[{record}] x",
        f"[{record}],[1]",
        record,
        f'[{record}, {{"a": 1, "a": 2}}]',
        "null",
        " ",
    ]
    write_landing_file(
        folder / "good.json",
        ["[", f"{record},", "7, null, [],", claim_json(claim_id="K5"), ",{}]"],
    )
    write_landing_file(folder / "none.json", ["[ ]"])
    for i, payload in enumerate(invalid_payloads):
        write_landing_file(folder / f"bad{i}.json", [payload])
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_JSON_ARRAYS)
    assert values(raw_df, "_row_number", "claim_id", "city") == [
        (1, "K1", None),
        (5, "K5", "Northby"),
        (6, None, None),
    ]
    assert read_rejected_lines(warehouse) == [
        (f"bad{i}.json", 1, "BAD_JSON") for i in range(len(invalid_payloads))
    ]


def test_xml_loads_only_claims_directly_under_root(warehouse, folder):
    lines = [
        '<?xml version="1.0"?><!-- a batch --><claims batch="1">',
        "<claim id='x'><claim_id>\n 007 &amp;&#233; </claim_id><claim_id>second</claim_id>",
        '<address kind="loss"><zip unit="us">01234</zip></address><zip>outside</zip></claim>',
        "<other><claim><claim_id>nested</claim_id></claim></other>",
        "<claim/>",
        "<claim><claim_id/><claim_id>second</claim_id><address/></claim>",
        "<claim><notes><b>x</b></notes><claim_id><![CDATA[<K4>]]> b</claim_id></claim>",
        "<claim>stray<claim_id>null</claim_id><address>text only</address></claim>",
        "</claims>",
    ]
    write_landing_file(folder / "a.xml.gz", lines)
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_XML)
    assert values(raw_df, "_row_number", "claim_id", "zip") == [
        (1, "007 &é", "01234"),
        (2, None, None),
        (3, None, None),
        (4, "<K4> b", None),
        (5, "null", None),
    ]


def test_large_xml_preserves_order_with_closing_tags_in_comments(warehouse, folder):
    ids = [str(i) for i in range(1, 6001)]
    for name, comment in (
        ("plain.xml", ""),
        ("commented.xml", "<!-- </claim></claim></claim> -->"),
    ):
        claims = (
            f"<claim>{comment}<claim_id>{claim_id}</claim_id></claim>"
            for claim_id in ids
        )
        write_landing_file(folder / name, ["<claims>", *claims, "</claims>"])
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_XML)
    assert values(raw_df, "_row_number", "claim_id") == sorted(
        [*enumerate(ids, start=1)] * 2
    )


def test_malformed_xml_files_are_rejected(warehouse, folder):
    record = "<claim><claim_id>K1</claim_id></claim>"
    invalid_payloads = [
        f"<claims>{record}",
        f"<claims>{record}<claim></claims>",
        f"<claims>{record}</claims> trailing",
        f"<claims>{record}</claims><claims>{record}</claims>",
        f"<claims>{record}<claim>&unknown;</claim></claims>",
        f"<claims>{record}<other><a></b></other></claims>",
        "<claims broken/>",
        "no markup",
    ]
    for i, payload in enumerate(
        [*invalid_payloads, "<claims/>", "<claims>\n</claims>"]
    ):
        write_landing_file(folder / f"{i}.xml", [payload])
    assert loader.load_files(warehouse, str(folder), formats.CLAIM_XML).isEmpty()
    assert read_rejected_lines(warehouse) == [
        (f"{i}.xml", 1, "BAD_XML") for i in range(len(invalid_payloads))
    ]


@pytest.mark.parametrize(
    ("file_format", "text"),
    [(AVRO, " é\t "), (ORC, "é\t"), (PARQUET, "é\t")],
    ids=["avro", "orc", "parquet"],
)
def test_binary_formats_preserve_schema_and_load_once(
    spark, warehouse, folder, file_format, text
):
    schema = "n int, text string, blob binary, at timestamp_ntz"
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    second_batch = [(2, None, None, None), (3, "", b"", None)]
    for rows in ([(1, " é\t ", b" \xff ", timestamp)], second_batch):
        make_df(spark, schema, rows).coalesce(1).write.save(
            str(folder), file_format.source, "append"
        )
        raw_df = loader.load_files(warehouse, str(folder), file_format.into("raw"))
    assert values(raw_df.drop(*LINEAGE)) == [
        (1, text, b" \xff ", timestamp),
        *second_batch,
    ]
    assert values(raw_df, "n", "_row_number") == [(1, 1), (2, 1), (3, 2)]
    assert all((folder / name).exists() for name in values(raw_df, "_source_file"))


def test_binary_files_preserve_existing_lineage_columns(spark, warehouse, folder):
    source_df = make_df(
        spark, "raw_policies", [policy(3, 7) | {"_source_file": " padded "}]
    )
    source_df.write.orc(str(folder))
    assert values(loader.load_files(warehouse, str(folder), ORC.into("raw"))) == values(
        source_df
    )


def test_invalid_utf8_in_string_column_is_replaced(spark, warehouse, folder):
    spark.range(1).select(F.lit(b"a\xff").cast("string").alias("a.b")).write.parquet(
        str(folder)
    )
    raw_df = loader.load_files(warehouse, str(folder), PARQUET.into("raw"))
    assert values(raw_df, "`a.b`") == ["a�"]


def test_all_files_are_logged_and_corrupt_files_do_not_block_load(warehouse, folder):
    lines = [POLICY_HEADER, *(f"P{i}" for i in range(50_000))]
    for name in ("_late.csv", ".upload/a.csv", "cut.csv.gz", "odd [name]*.csv.gz"):
        write_landing_file(folder / name, lines)
    (folder / "cut.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode())[:-10])
    write_landing_file(folder / "corrupt.deflate", b"no zlib stream")
    write_landing_file(folder / "empty.csv", b"")
    loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    write_landing_file(folder / "later.csv", lines[:2])
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert raw_df.count() == 50_001
    assert outcomes(warehouse) == {
        "_late.csv": ("HIDDEN", 0, True),
        ".upload/a.csv": ("HIDDEN", 0, True),
        "cut.csv.gz": ("UNREADABLE", 0, True),
        "corrupt.deflate": ("UNREADABLE", 0, True),
        "empty.csv": ("EMPTY", 0, True),
        "odd [name]*.csv.gz": ("LOADED", 50_000, False),
        "later.csv": ("LOADED", 1, False),
    }


@pytest.mark.parametrize("file_format", [AVRO, ORC, PARQUET], ids=lambda fmt: fmt.stage)
def test_truncated_or_schema_incompatible_binary_files_are_logged(
    spark, warehouse, folder, tmp_path, file_format
):
    def make_file_bytes(*columns: str) -> bytes:
        output_dir = tmp_path / str(len(columns))
        df = spark.range(3, numPartitions=1).selectExpr(*columns)
        df.write.save(str(output_dir), file_format.source)
        return next(output_dir.glob("part-*")).read_bytes()

    valid_bytes = make_file_bytes("id", "'x' AS text")
    invalid_files = {
        "0 extra": make_file_bytes("id", "'x' AS text", "1 AS more"),
        "1 cut": valid_bytes[:-10],
    }
    for name, data in (
        invalid_files
        | {"2": valid_bytes, "3": valid_bytes, "4 fewer": make_file_bytes("id")}
    ).items():
        write_landing_file(folder / name, data)
    raw_df = loader.load_files(warehouse, str(folder), file_format.into("raw"))
    assert values(raw_df, "text") == [None] * 3 + ["x"] * 6
    assert outcomes(warehouse) == dict.fromkeys(
        invalid_files, ("UNREADABLE", 0, True)
    ) | dict.fromkeys(("2", "3", "4 fewer"), ("LOADED", 3, False))


def test_file_repaired_in_place_loads_exactly_once_after_failure(
    warehouse, folder, stop_before_writing
):
    def load() -> list[str]:
        raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
        return values(raw_df, "policy_number")

    write_landing_file(folder / "cut.csv.gz", [POLICY_HEADER], MONDAY)
    os.truncate(folder / "cut.csv.gz", 20)
    os.utime(folder / "cut.csv.gz", (MONDAY.timestamp(),) * 2)
    write_landing_file(folder / "empty.csv", b"", MONDAY)
    write_landing_file(folder / "whole.csv", [POLICY_HEADER, "P1"], MONDAY)
    assert load() == ["P1"]

    for name, policy_number in {
        "cut.csv.gz": "P2",
        "empty.csv": "P3",
        "whole.csv": "P4",
    }.items():
        write_landing_file(folder / name, [POLICY_HEADER, policy_number], TUESDAY)
    with stop_before_writing(loader.HISTORY_TABLE):
        load()
    assert load() == load() == ["P1", "P2", "P3"]
    assert values(warehouse.read(loader.HISTORY_TABLE), "file_name", "outcome") == [
        ("cut.csv.gz", "LOADED"),
        ("cut.csv.gz", "UNREADABLE"),
        ("empty.csv", "EMPTY"),
        ("empty.csv", "LOADED"),
        ("whole.csv", "LOADED"),
    ]


def test_repaired_file_loads_after_interrupted_load_resumes(
    warehouse, folder, stop_before_writing
):
    load = partial(
        loader.load_files, warehouse, str(folder), formats.POLICY_CSV_TOLERANT
    )
    write_landing_file(folder / "empty.csv", b"", MONDAY)
    load()
    write_landing_file(folder / "new.csv", [POLICY_HEADER, "P1"], TUESDAY)
    with stop_before_writing(loader.HISTORY_TABLE):
        load()
    write_landing_file(folder / "empty.csv", [POLICY_HEADER, "P2"], TUESDAY)
    assert values(load(), "policy_number") == ["P1", "P2"]


def test_backlog_is_batched_without_splitting_multipart_files(
    warehouse, folder, monkeypatch
):
    monkeypatch.setattr(landing, "DELIVERY_FILES", 1)
    for day, part in ((1, 0), (1, 1), (2, 0)):
        partition_dir = folder / f"landed_at=2026-03-0{day}" / "file_name=a.csv"
        write_landing_file(partition_dir / f"part-{part}", [f"{day}.{part}"] * 2)
    raw_df = loader.load_files(warehouse, str(folder), formats.POLICY_CSV_TOLERANT)
    assert values(raw_df, "_row_number", "policy_number") == [
        (2, "1.0"),
        (3, "1.1"),
        (4, "1.1"),
    ]
    assert len(warehouse.table(loader.HISTORY_TABLE).batch_ids()) == 2


def test_json_formats_preserve_large_or_nested_documents_and_precision(
    spark, folder, tmp_path
):
    long_integer = "1234567890" * 4
    nested_array = "[" * 1100 + "]" * 1100
    cases = {
        "huge": (f'"notes": "{"n" * 21_000_000}", "total_paid": 1.50', "1.5"),
        "deep": (f'"total_paid": {nested_array}', nested_array),
        "long": (f'"total_paid": {long_integer}', long_integer),
        "exponent": ('"total_paid": 1.2345678901234567891e5', "123456.78901234567891"),
    }
    payloads = [f'{{"claim_id": "{key}", {cases[key][0]}}}' for key in cases]
    expected = sorted((key, paid) for key, (_, paid) in cases.items())
    write_landing_file(
        folder / "lines" / "a.json",
        [*payloads, '{"a":' * 500_000 + "1" + "}" * 500_000],
    )
    write_landing_file(folder / "arrays" / "a.json", ["[", ",".join(payloads), "]"])

    def load(subdir: str, file_format: formats.FileFormat):
        warehouse = Warehouse(spark, str(tmp_path / f"{subdir} {file_format.table}"))
        raw_df = loader.load_files(warehouse, str(folder / subdir), file_format)
        assert read_rejected_lines(warehouse) == [("a.json", 5, "JSON_TOO_DEEP")] * (
            subdir == "lines"
        )
        return raw_df

    documents_df = load("lines", formats.CLAIM_JSON_DOCUMENTS)
    for claims_df in (
        load("lines", formats.CLAIM_JSON_COLUMNS),
        load("arrays", formats.CLAIM_JSON_ARRAYS),
        validated.flatten(documents_df),
    ):
        assert values(claims_df, "claim_id", "total_paid") == expected
    summary_df = describe_documents(documents_df).filter("claim_id IN ('huge', 'long')")
    assert [
        (json.loads(payload), n)
        for payload, n in values(summary_df, "raw_data", "member_count")
    ] == [
        (json.loads(payloads[0]), 3),
        (json.loads(payloads[2]), 2),
    ]


def test_large_revision_replaces_previous_claim(spark, warehouse):
    versions = [document(1), document(2, status="Closed", notes="n" * 21_000_000)]
    documents_df = make_df(spark, "raw_claim_documents", versions)
    validated.take_claims(
        warehouse, documents_df, make_df(spark, "raw_policies", []), Run.now()
    )
    assert values(warehouse.read(validated.CLAIMS), "status") == ["CLOSED"]
    assert warehouse.read(validated.CLAIM_QUARANTINE).isEmpty()


def test_xml_expands_only_internal_entities_matches_case_and_strips_tags(
    warehouse, folder, tmp_path
):
    internal_entity_dtd = '<!DOCTYPE claims [<!ELEMENT claims ANY><!ENTITY id "K1">]>'
    id_elements = "<CLAIM_ID>x</CLAIM_ID><claim_id>&id;</claim_id>"
    claim = f"<claim>{id_elements}<status>Op<b>e</b>n</status></claim>"
    write_landing_file(
        folder / "a.xml", [internal_entity_dtd, "<claims><Claim/>", claim, "</claims>"]
    )
    (tmp_path / "private").write_text("not to be read")
    external_entity_dtd = (
        f'<!DOCTYPE claims [<!ENTITY id SYSTEM "{(tmp_path / "private").as_uri()}">]>'
    )
    write_landing_file(
        folder / "b.xml", [external_entity_dtd, "<claims>", claim, "</claims>"]
    )
    raw_df = loader.load_files(warehouse, str(folder), formats.CLAIM_XML)
    assert values(raw_df, "_row_number", "claim_id", "status") == [(1, "K1", "Open")]
    assert read_rejected_lines(warehouse) == [("b.xml", 1, "BAD_XML")]
