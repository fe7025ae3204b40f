"""Brute-force reference implementations of jobs that cannot be expressed as a single SQL statement."""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict

from tests.builders import make_arrow_table, read_rows
from tests.expected import connect, run_named_query, to_tuples


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def edit_similarity(a: str, b: str) -> float:
    return 1 - levenshtein(a, b) / max(len(a), len(b))


def jaccard(a, b) -> float:
    return len(set(a) & set(b)) / len(set(a) | set(b))


def extract_archives(
    data_dir: str, excluded_files: frozenset = frozenset()
) -> list[tuple]:
    rows = []
    for name, payload in (
        (row["file_name"], row["payload"])
        for row in read_rows(data_dir, "supply_files")
    ):
        if not name.endswith(".zip") or "/" in name or name in excluded_files:
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(payload))
            members = {member: archive.read(member) for member in archive.namelist()}
        except zipfile.BadZipFile:
            continue
        for member, content in members.items():
            if member.endswith(".csv"):
                lines = re.split("\r\n|\r|\n", content.decode())
                numbered_lines = enumerate(lines if lines[-1] else lines[:-1], 1)
                rows += [
                    (f"{name[:-4]}/{member}", line_number, line)
                    for line_number, line in numbered_lines
                ]
    return rows


def supply_to_flatfile(data_dir: str) -> list[tuple]:
    conn = connect(data_dir)
    audit = run_named_query(conn, "checksum_audit").to_pylist()
    rejected_files = frozenset(
        row["file_name"] for row in audit if row["status"] == "mismatch"
    )
    lines = (
        {"file_path": path, "line": line}
        for path, _, line in extract_archives(data_dir, rejected_files)
    )
    conn.from_arrow(make_arrow_table("supply_lines", lines)).create_view("supply_lines")
    return to_tuples(run_named_query(conn, "volumes_to_flatfile"))


def match_requests_fuzzy(data_dir: str) -> list[tuple]:
    conn = connect(data_dir)
    variants_by_postcode = defaultdict(set)
    for variant in run_named_query(conn, "keyed_variants").to_pylist():
        if variant["postcode_key"] and variant["match_text"]:
            variants_by_postcode[variant["postcode_key"]].add(
                (variant["uprn"], variant["match_text"])
            )
    rows = []
    for request in run_named_query(conn, "keyed_requests").to_pylist():
        candidates = (
            variants_by_postcode[request["postcode_key"]]
            if request["match_text"]
            else ()
        )
        scored = [
            (uprn, edit_similarity(request["match_text"], text))
            for uprn, text in candidates
        ]
        best_match = min(
            scored, key=lambda pair: (-pair[1], pair[0]), default=(None, None)
        )
        rows.append((request["request_id"], *best_match))
    return rows
