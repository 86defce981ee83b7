"""Tests for incremental ingestion of feeds with unknown schemas, using real files."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from coverlake.layers import feeds as silver_feeds
from coverlake.sources import feeds, jobs
from tests.rows import write_landing_file, values

VISITS_TABLE = feeds.feed_table_name("visits")


def test_incremental_load_is_idempotent_and_evolves_schema(warehouse, tmp_path):
    feeds_dir = tmp_path / "feeds"
    write_landing_file(
        feeds_dir / "visits" / "1.csv", ["ID,Day", "007,2026-01-01", '8,"cut']
    )
    write_landing_file(feeds_dir / "notes" / "1.csv.gz", ["done", "TRUE"])
    assert values(feeds.onboard_folder(warehouse, str(feeds_dir))) == [
        ("notes", 1, "done boolean", 1, 0, 0),
        ("visits", 1, "day date, id bigint", 1, 1, 0),
    ]

    write_landing_file(feeds_dir / "visits" / "2.csv", ["id", "9"])
    feeds.onboard_folder(warehouse, str(feeds_dir))
    assert values(warehouse.read(VISITS_TABLE), "id", "day") == [
        (7, date(2026, 1, 1)),
        (9, None),
    ]
    assert warehouse.table(VISITS_TABLE).version() == 0

    write_landing_file(feeds_dir / "visits" / "3.csv", ["cost,id", "1.5,ten"])
    for _ in range(2):
        summary = feeds.onboard_folder(warehouse, str(feeds_dir))
        assert values(warehouse.read(VISITS_TABLE), "id") == ["007", "9", "ten"]
    assert values(summary)[1] == (
        "visits",
        3,
        "cost double, day date, id string",
        3,
        1,
        4,
    )
    assert values(warehouse.read(feeds.QUARANTINE_TABLE), "line_text") == ['8,"cut']


@pytest.mark.parametrize(
    "table", [feeds.LINES_TABLE, feeds.PROFILES_TABLE, VISITS_TABLE]
)
def test_recovers_from_interrupted_run(warehouse, tmp_path, stop_before_writing, table):
    feeds_dir = tmp_path / "feeds"
    write_landing_file(feeds_dir / "visits" / "1.csv", ["id", "1"])
    with stop_before_writing(table):
        feeds.onboard_folder(warehouse, str(feeds_dir))
    write_landing_file(feeds_dir / "visits" / "2.csv", ["id", "2"])
    feeds.onboard_folder(warehouse, str(feeds_dir))
    assert values(warehouse.read(VISITS_TABLE), "id") == [1, 2]


def test_json_and_csv_files_of_same_feed_load_into_one_table(warehouse, tmp_path):
    feeds_dir = tmp_path / "feeds"
    write_landing_file(
        feeds_dir / "visits" / "1.json.gz",
        ['{"ID": 1, "at": {"x": [2]}, "ok": null}', "{cut", "{}"],
    )
    write_landing_file(feeds_dir / "visits" / "2.csv", ["id,ok", "2,true"])
    summary = feeds.onboard_folder(warehouse, str(feeds_dir))
    assert values(summary) == [
        ("visits", 2, "at.x string, id bigint, ok boolean", 3, 1, 5)
    ]
    assert values(warehouse.read(VISITS_TABLE), "id", "`at.x`") == [
        (None, None),
        (1, "[2]"),
        (2, None),
    ]
    assert values(warehouse.read(feeds.QUARANTINE_TABLE), "reason") == ["BAD_JSON"]


def test_json_values_are_stored_losslessly(warehouse, tmp_path):
    lines = [
        '{"code": "00123", "big": 12345678901234567890, "x": 1e-7, "id": 1, "ID": "other"}',
        '{"ID": "more", "id": 2, "big": 12345678901234567891, "X": 2, "car": {"Make": "true"}}',
        '{"fine": 0.12345678901234567891, "car.make": "dot", "car": {"make": "nested"}, "": {}}',
    ]
    write_landing_file(tmp_path / "feeds" / "visits" / "1.json", lines)
    feeds.onboard_folder(warehouse, str(tmp_path / "feeds"))
    stored_df = (
        warehouse.read(VISITS_TABLE)
        .orderBy("_row_number")
        .drop("_source_file", "_row_number")
    )
    rows = [row.asDict() for row in stored_df.collect()]
    assert [
        {name: row[name] for name in row if row[name] is not None} for row in rows
    ] == [
        {
            "code": "00123",
            "big": 12345678901234567890,
            "x": 1e-7,
            "id": 1,
            "id_2": "other",
        },
        {
            "id_2": "more",
            "id": 2,
            "big": 12345678901234567891,
            "x": 2.0,
            "car.make": "true",
        },
        {
            "fine": "0.12345678901234567891",
            "car.make": "dot",
            "car.make_2": "nested",
            "_": "{}",
        },
    ]


def test_sample_json_feeds_load_without_data_loss(spark, data_dir, warehouse):
    def normalize(value: object) -> str:
        """Normalize numbers, arrays and timestamps so typed and string forms compare equal."""
        try:
            value = parse_json(value if isinstance(value, str) else str(value))
        except ValueError:
            pass
        return json.dumps(value, sort_keys=True, default=str).replace(" 00:00:00", "")

    def parse_json(text: str) -> object:
        def parse_number(digits: str) -> tuple:
            return Decimal(digits).as_integer_ratio()

        return json.loads(text, parse_int=parse_number, parse_float=parse_number)

    def get_leaf_values(value: object) -> list:
        is_nested = isinstance(value, dict) and value
        return sum(map(get_leaf_values, value.values()), []) if is_nested else [value]

    summary = jobs.onboard_json_feed(spark, str(data_dir / "sf0.01"), warehouse.root)
    lines = pq.read_table(data_dir / "sf0.01" / "json_feed_lines.parquet").to_pylist()
    unmatched_lines = {
        (line["file_name"], line["line_no"]): line["line_text"] for line in lines
    }
    for feed_name in values(summary, "feed_name"):
        for *stored_values, file_name, line_no in warehouse.read(
            feeds.feed_table_name(feed_name)
        ).collect():
            source_values = get_leaf_values(
                parse_json(unmatched_lines.pop((file_name, line_no))) or None
            )
            actual, expected = (
                Counter(normalize(value) for value in row if value is not None)
                for row in (stored_values, source_values)
            )
            assert actual == expected
    quarantined = values(warehouse.read(feeds.QUARANTINE_TABLE), "file_name", "line_no")
    assert (
        sorted(key for key, text in unmatched_lines.items() if text.strip(" "))
        == quarantined
    )


def test_cleaning_trims_deduplicates_and_flags_nulls_and_outliers(warehouse, tmp_path):
    # After deduplication, n is 1, 2, 3, 4, 7 (Q1=2, Q3=4), so 7 lies exactly on the upper IQR
    # bound. For x, Q1=1 and Q3=2.
    lines = [
        "n,x,_copies,c0",
        "1,1.0, a ,",
        "2,1,b,",
        "3,2, ,",
        "4,2,b,",
        "7,3.6,b,",
        ",,,",
    ]
    write_landing_file(tmp_path / "feeds" / "visits" / "b.csv", lines)
    write_landing_file(
        tmp_path / "feeds" / "visits" / "B.csv", ["_COPIES,x,n", "a,1,+01", '"",2,3']
    )
    feeds.onboard_folder(warehouse, str(tmp_path / "feeds"))
    assert values(silver_feeds.clean_feeds(warehouse).drop("feed_name")) == [
        ("visits/B.csv", 2, 2, "c0", ""),
        ("visits/B.csv", 3, 2, "_copies,c0", ""),
        ("visits/b.csv", 3, 1, "c0", ""),
        ("visits/b.csv", 5, 1, "c0", ""),
        ("visits/b.csv", 6, 1, "c0", "x"),
        ("visits/b.csv", 7, 1, "_copies,c0,n,x", ""),
    ]
    silver_df = warehouse.read(silver_feeds.silver_table_name("visits"))
    assert values(silver_df.filter("n = 1"), "x", "_copies", "__copies") == [
        (1.0, "a", 2)
    ]
    assert values(warehouse.read(silver_feeds.DUPLICATES_REPORT)) == [("visits", 6, 2)]
    assert values(warehouse.read(silver_feeds.COLUMN_REPORT).drop("feed_name")) == [
        ("_copies", 2, 0),
        ("c0", 6, 0),
        ("n", 1, 0),
        ("x", 1, 1),
    ]
