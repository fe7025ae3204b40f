"""Generate a synthetic gazetteer with a high rate of edge cases.

Values are drawn from small sets, so nulls, ties, duplicate keys and string collisions are common. Lines,
archives and manifests are deliberately corrupted for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from doorplate.layouts import FLATFILE_TABLES, LAYOUTS
from tests.builders import make_record_line, make_zip

_WORDS = [
    "MILL",
    "MILL",
    "FIRST",
    "KING'S",
    "KINGS",
    "mill",
    "1",
    "OLD  MILL",
    "TŶ GWYN",
    "'",
]
_ODD_WORDS = [
    "",
    " ",
    " MILL\u00a0",
    "\tMILL",
    "A\u2003B",
    'THE "A", B\\',
    "E\u0301",
    "\U0001d538’S",
]
_POSTCODES = ["AB1 2CD", "AB1 2CD", "ab12cd", "AB10 9ZZ", "B1", "", " ", None]
_DATES = [
    date(1, 1, 1),
    date(2015, 6, 29),
    date(2015, 6, 30),
    date(2015, 7, 1),
    date(9999, 12, 31),
]
_COORDINATES = [None, 0.0, 0.0, 60.0, 80.0, 100.0, -100.0, 150.5, 260.25, 1e7]
_STORED_ROWS = {
    "blpu": 150,
    "lpi": 330,
    "street_descriptor": 24,
    "organisation": 160,
    "delivery_point": 120,
    "classification": 200,
    "successor": 90,
}


def _record(rng: random.Random, table: str) -> dict:
    choice = rng.choice

    def value_or_null(value, keep_probability: float):
        return value if rng.random() < keep_probability else None

    def generate_value(name: str, data_type: str):
        if name in ("uprn", "successor"):
            return value_or_null(rng.randrange(1, 100), 0.95)
        if name == "parent_uprn":
            return value_or_null(rng.randrange(1, 100), 0.5)
        if name == "usrn":
            return value_or_null(rng.randrange(1, 12), 0.8)
        if name == "udprn":
            return value_or_null(rng.randrange(1, 80), 0.9)
        if name.endswith("_key"):
            return value_or_null(f"K/{rng.randrange(150)}", 0.95)
        if name in ("postcode", "postcode_locator"):
            return choice(_POSTCODES)
        if name in (
            "organisation",
            "legal_name",
            "pao_text",
            "building_name",
            "town_name",
        ):
            return value_or_null(choice(_WORDS + _ODD_WORDS), 0.8)
        values_by_name = {
            "record_identifier": [int(LAYOUTS[table].record_id)],
            "change_type": ["I", "I", "I", "U", "U", "D", "i", None],
            "language": ["ENG", "ENG", "CYM", "eng", None],
            "logical_status": [1, 3, 6, 6, 8, 8, 8, 2, None],
            "postal_address_code": ["D", "D", "C", "N", "n", None],
            "official_flag": ["Y", "N", None],
            "blpu_state": ["1", "2", None],
            "level": [None] * 6
            + ["1", "01", "-0", "-1", "-2", "2,3", "7", "+1", " 1", "9" * 11],
            "classification_code": ["RD", "RH", "C", "r", "", None],
            "class_scheme": ["Premium Classification Scheme", "Other", None],
        }
        values_by_type = {
            "string": [None] * 90 + _WORDS + _ODD_WORDS,
            "date": [
                None,
                None,
                *_DATES,
                date(2015, 1, 1) + timedelta(rng.randrange(400)),
            ],
            "double": _COORDINATES,
            "time": ["23:59:59", None],
        }
        return choice(
            values_by_name.get(name)
            or values_by_type.get(data_type)
            or [None] * 5 + [1, 2]
        )

    return {field.name: generate_value(*field) for field in LAYOUTS[table].fields}


def _generate_line(rng: random.Random, tables: list[str]) -> str:
    line = make_record_line(table := rng.choice(tables), **_record(rng, table))
    corrupted_lines = [
        line[: rng.randrange(len(line))],
        line + ",",
        " " + line,
        "\ufeff" + line,
        "\ufeff\ufeff" + line,
        line.replace(',"', ',  "'),
        line.replace('",', '" ,', 1),
        line.replace("-06-30", "-06-31"),
        line.replace(",1,", ',"+01",'),
        line.replace(",2,", ",2147483648,"),
        line.replace('"MILL"', ' MI""LL'),
        "77" + line[2:],
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.25 else line


def _generate_archives(rng: random.Random, tables: list[str]) -> dict[str, bytes]:
    def make_volume(line_ending: str) -> str:
        return line_ending.join(_generate_line(rng, tables) for _ in range(200))

    return {
        "one.zip": make_zip(
            ("a.csv", make_volume("\n") + "\n"), ("deep/er/b.csv", make_volume("\r\n"))
        ),
        "two [2].zip": make_zip(
            ("_c:%41.csv", "\ufeff" + make_volume("\r")), ("d.CSV", make_volume("\n"))
        ),
        "wrong sum.zip": make_zip(
            ("a.csv", make_volume("\n")),
            ("a.csv", make_volume("\n")),
            ("empty.csv", ""),
        ),
        "cut off.zip": make_zip(("a.csv", make_volume("\n")))[:-30],
        "old/one.zip": make_zip(("a.csv", make_volume("\n"))),
        "one.ZIP": make_zip(("a.csv", make_volume("\n"))),
        "hollow.zip": make_zip(),
        "nothing.zip": b"",
    }


def _generate_manifests(files: dict[str, bytes]) -> list[str]:
    def make_entry(name: str) -> dict:
        return {
            "fileName": name,
            "size": len(files[name]),
            "md5": hashlib.md5(files[name]).hexdigest(),
        }

    entries = [
        make_entry("one.zip"),
        make_entry("one.zip"),
        make_entry("wrong sum.zip"),
        make_entry("nothing.zip"),
    ]
    edge_case_entries = [
        {
            **make_entry("wrong sum.zip"),
            "md5": make_entry("wrong sum.zip")["md5"].upper(),
        },
        {"fileName": "two [2].zip", "md5": "", "url": "https://example.invalid/2"},
        {"fileName": "never landed.zip", "size": None},
        {},
    ]
    valid_json = json.dumps(
        {"format": "CSV", "downloads": entries, "dataPackage": {"name": "North"}}
    )
    edge_case_json = [
        valid_json.replace("{", '{"format": "CSV", ', 1),
        json.dumps({"downloads": ["a note", entries[0], 7]}),
    ]
    return [
        valid_json,
        valid_json[:-9],
        *edge_case_json,
        json.dumps({"downloads": edge_case_entries}, indent=2),
        "{}",
        '{"downloads": []}',
        "",
    ]


def _generate_change_feed(rng: random.Random) -> list[dict]:
    def random_timestamp() -> datetime:
        minutes = rng.choice([0, 0, 15, 30, 60, 61, 90])
        days = rng.choice([0, 0, 0, 1, 30])
        micros = rng.choice([0, 0, 0, 1])
        return datetime(2025, 3, 30, 0, 30) + timedelta(days, 0, micros, 0, minutes)

    changes = [
        (
            random_timestamp(),
            _generate_line(rng, [*FLATFILE_TABLES[:2], "delivery_point"]),
        )
        for _ in range(130)
    ]
    changes += [
        (random_timestamp(), _generate_line(rng, list(LAYOUTS))) for _ in range(50)
    ]
    for uprn in [3, 3, 3, *range(100, 110)]:
        changes.append((random_timestamp(), make_record_line("blpu", uprn=uprn)))
        changes += [
            (
                random_timestamp(),
                make_record_line("delivery_point", uprn=uprn, udprn=uprn * n),
            )
            for n in (7, 9)
        ]
    changes += rng.sample(changes, 30)
    rng.shuffle(changes)
    return [
        {
            "change_id": change_id,
            "issued_at": issued_at,
            "received_at": issued_at + timedelta(hours=rng.choice([1, 24, 25, 500])),
            "line": line,
        }
        for change_id, (issued_at, line) in enumerate(changes)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    def random_address() -> str | None:
        words = rng.choices(
            _WORDS + _ODD_WORDS + ["MIL", "KNGS"], k=rng.choice([0, 1, 1, 2, 3])
        )
        return ", ".join(words) if words else None

    coordinates = [*_COORDINATES, float("nan"), float("inf")]
    return [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 1, 1),
            "address_text": random_address(),
            "postcode": rng.choice([*_POSTCODES, "ZZ9 9ZZ"]),
            "x_coordinate": rng.choice(coordinates),
            "y_coordinate": rng.choice(coordinates),
            "confirmed_uprn": rng.choice(
                [None, rng.randrange(1, 100), rng.randrange(1, 100)]
            ),
        }
        for request_id in range(400)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for table, row_count in _STORED_ROWS.items():
        rows = [_record(rng, table) for _ in range(row_count)]
        tables[table] = rows + rng.sample(rows, row_count // 10)
    weighted_tables = [
        *LAYOUTS,
        *["blpu", "lpi", "lpi", "application_cross_reference"] * 2,
    ]
    paths = [
        "a/1.csv",
        "a/b/2.csv",
        "a/2.csv.bak",
        "3.CSV",
        *(f"c/{n}.csv" for n in range(30)),
    ]
    files = _generate_archives(rng, weighted_tables)
    return {
        **tables,
        "supply_lines": [
            {
                "line_id": line_id,
                "file_path": rng.choice(paths),
                "line": _generate_line(rng, weighted_tables),
            }
            for line_id in range(1000)
        ],
        "supply_files": [
            {"file_name": name, "payload": payload} for name, payload in files.items()
        ],
        "supply_manifests": [
            {"version_id": version_id, "manifest": text}
            for version_id, text in enumerate(_generate_manifests(files))
        ],
        "change_lines": _generate_change_feed(rng),
        "address_requests": _generate_requests(rng),
    }
