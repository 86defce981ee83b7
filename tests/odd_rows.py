"""Edge-case rows for each input table: nulls, duplicates, ties, near-valid values and bad syntax.

All values are synthetic, including the personal data and the corrupted text.
"""

from datetime import datetime
from itertools import product
from random import Random

from coverlake.schemas import CLAIM_FIELDS, POLICY_FIELDS
from tests.rows import POLICY_HEADER, claim, claim_json, document, policy, policy_csv

TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    "\t",
    "x\n",
    "\xa0y",
    "éCOLE d'été",
    "a-b  c",
    "東京 🙂",
    "N/A",
]
DATES = [
    "2024-02-29",
    "2025-02-29",
    "2025/03/04",
    "2025-3-4",
    "2025",
    " 2025-06-03 ",
    "9999-12-31",
]
AMOUNTS = [
    *(
        "0",
        "-0.004",
        "0.005",
        "-12.345",
        "+7",
        "1,234.50",
        ".5",
        "5.",
        "1e3",
        "12f",
        "NaN",
        "$5",
    ),
    *(
        "9999999999.994",
        "9999999999.995",
        "999999999999.995",
        "1" + "0" * 40,
        " -3 ",
        "4999.995",
    ),
]
NEAR_MISSES = {
    "ssn": [
        "900112222",
        " 900112222 ",
        "90011222",
        "900-11-2222\n",
        "\xa0900-11-2222",
        "123",
    ],
    "email": [
        "Adaexample.com",
        "example.com.example.com",
        "a@b",
        " a@b.cc",
        "a@b@c.dd",
        "@.",
        "a",
    ],
    "phone": [
        "15550100100",
        "25550100100",
        "+91 55501  00100",
        "1 555 010 0100 x9",
        "٥٥٥٠١٠٠١٠٠",
    ],
    "state": ["UP", " up ", "U.P."],
    "zip": [
        "2O13O1",
        "201-301",
        "12345-6789",
        "12345-",
        "7",
        "-",
        "1234567890",
        "\t12345",
        "o1234",
    ],
    "renewal_flag": ["yes", " No ", "1", "true"],
    "policy_type": ["home", " AUTO"],
    "status": ["closed", " Closed"],
    "agency_region": ["EAST", "West", "ALL", "all"],
    "fnol_datetime": [
        *("2025-06-01T00:00:00Z", "2025-05-31 23:59:59-08:00", "2025-06-01 24:00:00"),
        *(
            "2025-06-01",
            "2025-06-01 10:00",
            "2025-06-01 10:00:00.5",
            "2026-03-08 02:30:00",
        ),
    ],
    **dict.fromkeys(("effective_date", "expiration_date", "incident_date"), DATES),
    **dict.fromkeys(("annual_premium", "total_incurred", "total_paid"), AMOUNTS),
}

BAD_JSON = [
    *(
        "null",
        "7",
        '"text"',
        "[]",
        f"[{claim_json()}]",
        "{",
        "{'claim_id': 'K1'}",
        "log: retry",
    ),
    claim_json()[:-1],
    claim_json() + claim_json(),
    claim_json() + ",1",
    claim_json() + "]",
    '{"claim_id": "K1", "claim_id": "K2", "policy_number": "P1"}',
    '{"claim_id": "K1", "policy_number": "P1", "notes": [{"a": 1, "a": 1}]}',
]
EDGE_CASE_JSON = [
    "{}",
    f" \t{claim_json(claim_id='K-padded')} ",
    '{"claim_id": 17, "policy_number": true, "address": "here", "structured_address": null}',
    '{"Claim_ID": "K1", "claim_id": "K\\u00e9", "policy_number": "", "total_paid": 12.50}',
    '{"claim_id": "K-deep", "policy_number": "P1", "a": [[1, null], [], {"b": [{"c": "]"}]}]}',
]
CSV_LINES = [
    *(
        "",
        "   ",
        "\t",
        POLICY_HEADER,
        "P7",
        ",,,",
        policy_csv() + ",",
        policy_csv() + ",x,y",
    ),
    *(
        policy_csv(address=text)
        for text in ('"a, ""b"""', '""', 'a"b', '"open', '"a"b', ' "a"')
    ),
    *(
        policy_csv(city=text)
        for text in ("NULL", '"null"', "\\N", "N/A", " NULL ", "Null", "é\\")
    ),
    policy_csv().replace(",", ";"),
]
FEED_FILES = {
    ("odd", "a.csv"): [
        "Id, Flag ,id,,when,a.b",
        "1,TRUE,x,y,2025-01-01,`",
        "",
        '2,"open',
        "+3,false",
    ],
    ("odd", "b.csv"): [
        "WHEN,id,big",
        "2025-01-01 23:59:59,NULL,1234567890123456789,extra",
    ],
    ("odd", "c.csv"): ['"broken header', "9,9"],
    ("odd", "d.csv"): ["only_header"],
    ("headless", "e.csv"): ["", "1,2"],
    ("../strange name", "f.csv"): ["_source_file,day", "x,2025-02-30"],
}


def tables() -> dict[str, list]:
    """Return the edge-case rows, keyed by input table name."""
    return {
        "raw_policies": [policy(**row) for row in _make_edge_case_rows(POLICY_FIELDS)],
        "raw_claims": [claim(**row) for row in _make_edge_case_rows(CLAIM_FIELDS)],
        "raw_claim_documents": [
            document(**row) for row in _make_edge_case_rows(CLAIM_FIELDS)
        ]
        + [
            document(27, row_number) | {"raw_data": text}
            for row_number, text in enumerate([None, "", *BAD_JSON, *EDGE_CASE_JSON])
        ],
        "policy_file_lines": _make_landings([POLICY_HEADER, *CSV_LINES]),
        "claim_file_lines": _make_landings(["", " ", *BAD_JSON, *EDGE_CASE_JSON]),
        "feed_file_lines": [
            (file_name, feed, line_no, line)
            for (feed, file_name), lines in FEED_FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "user_role_mapping": [
            *product(
                ["BOSS"],
                ["MANAGER", "MANAGER", "AGENT", "CUSTOMER"],
                [None, "A1", "C1"],
            ),
            *product(["BOTH"], ["AGENT", "CUSTOMER"], ["A1", "A1", "A2", "C1", "C2"]),
            *product(["NOBODY"], ["AGENT", "CUSTOMER", "manager"], [None, "", " A1"]),
        ],
        "region_role_mapping": [
            *product(["ODD_ROLE"], ["", "EAST", "EAST"], [None]),
            *product(["WIDE_ROLE"], ["ALL", "ALL", "East"], [None]),
            ("EASTERN_ROLE", "East", None),
            ("BLIND_ROLE", "Nowhere", None),
        ],
        "audit_log": [
            {"log_id": -1},
            {
                "log_id": 10**12,
                "operation": "LOAD",
                "status": "FAILED",
                "error_message": " ",
            },
        ],
    }


def _make_edge_case_rows(fields: tuple[str, ...]) -> list[dict]:
    """Build two rows per field and edge-case value: one with unique keys, one as an update."""
    rng, rows = Random(7), []
    for field in fields:
        for value, is_update in product(
            TEXTS + NEAR_MISSES.get(field, []), (False, True)
        ):
            key_suffix = rng.randrange(25) if is_update else 100 + len(rows)
            keys = {
                "claim_id": f"K{key_suffix}",
                "policy_number": f"P{key_suffix}",
                "customer_id": f"C{rng.randrange(8) if is_update else key_suffix}",
                "agent_id": f"A{rng.randrange(3) if is_update else key_suffix}",
            }
            lineage = {"load": rng.choice([3, 14, 15, 20]), "row": len(rows)}
            rows.append(
                lineage
                | {key: keys[key] for key in fields if key in keys}
                | {field: value}
            )
    return rows


def _make_landings(lines: list[str]) -> list[tuple]:
    """Build file-line rows for new files, a modified redelivery and an already loaded file name."""
    deliveries = {
        ("odd/new file+1%.txt", datetime(2026, 4, 4, 0, 0, 0, 1)): lines,
        ("odd/new file+1%.txt", datetime(2026, 4, 4, 9)): lines[::-1],
        ("odd/first line only.txt", datetime(2026, 4, 2)): lines[:1],
        ("load_3", datetime(2026, 4, 2)): lines,
    }
    return [
        (*delivery_key, line_no, line)
        for delivery_key, content in deliveries.items()
        for line_no, line in enumerate(content, start=1)
    ]
