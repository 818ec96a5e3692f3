"""Joined entries, missing halves, account repairs and catalog versions against plain-Python statements of their rules."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

import bruteforce as bf
from ledgerlens.plans import batches, catalog, joint, worklists
from ledgerlens.schema import FILE_COLUMNS, PAYLOAD_COLUMNS, SLOTS
from ledgerlens.sources import drops
from ledgerlens.sources.tables import read_catalog, read_upload_batches


@pytest.fixture(scope="module")
def codes(spark, tiny_dir):
    rows = [r.asDict() for r in read_catalog(spark, tiny_dir).collect()]
    newest = max(r["fiscal_year"] for r in rows)
    return sorted((r for r in rows if r["fiscal_year"] == newest), key=lambda r: r["tc_pos"])


@pytest.fixture(scope="module")
def lines(spark, tiny_dir):
    return batches.batch_analysis(spark, tiny_dir).collect()


@pytest.fixture(scope="module")
def selected(spark, tiny_dir):
    return {r.batch_id: tuple("ABCDEFGH") if r.categories is None else tuple(r.categories) for r in read_upload_batches(spark, tiny_dir).collect()}


def _entry(rows, codes, categories):
    """Net all accounts of an entry's lines, then match what is left."""
    count = Counter()
    for r in rows:
        count.update(r[s] for s in SLOTS[:3])
        count.subtract(r[s] for s in SLOTS[3:])
    d, c = sorted(a for a, n in count.items() if n > 0 and a), sorted(a for a, n in count.items() if n < 0 and a)
    if not d and not c:
        return "No Matches", "No Matches", ""
    return bf.analyze_line([r[s] for r in rows for s in SLOTS], d, c, codes, categories)[:3]


def test_joint_entries(spark, tiny_dir, codes, lines, selected):
    entries = defaultdict(list)
    for r in lines:
        entries[r.batch_id, r.entry_ref, r.line_no if r.entry_ref is None else None].append(r)
    expected, known = {}, {}
    for (batch, ref, _), rows in entries.items():
        key = tuple(sorted(tuple(r[s] for s in SLOTS) for r in rows)), selected[batch]
        if key not in known:
            known[key] = _entry(rows, codes, selected[batch])
        expected[batch, min(r.line_no for r in rows)] = (ref, len(rows), *known[key])
    got = {(r[0], r[1]): tuple(r)[2:] for r in joint.joint_entry_analysis(spark, tiny_dir).collect()}
    assert got == expected


def test_entries_of_many_lines(spark, codes):
    """Made-up lines: twenty accounts of one code spread over lines, a cancelled entry, and a line without a reference."""
    accounts = [str(101000 + i) for i in range(20)]
    code = {**dict.fromkeys(PAYLOAD_COLUMNS, ""), "fiscal_year": 2025, "tc": "A1", "tc_pos": 0, "proprietary_debits": ", ".join(accounts)}
    edition = spark.createDataFrame([code], "fiscal_year int, tc string, tc_pos int, " + ", ".join(f"{c} string" for c in PAYLOAD_COLUMNS))
    rows = [(1, i + 1, "long", a, "", "", "", "", "") for i, a in enumerate(accounts)]
    rows += [(1, 30, "gone", "5", "", "", "6", "", ""), (1, 31, "gone", "6", "", "", "5", "", ""), (1, 32, None, "101000", "", "", "", "", ""),
             (1, 33, None, "999999", "", "", "", "", "")]
    frame = spark.createDataFrame(rows, "batch_id long, line_no int, entry_ref string, " + ", ".join(f"{s} string" for s in SLOTS))
    uploads = spark.createDataFrame([(1, None)], "batch_id long, categories array<string>")
    from pyspark.sql import functions as F

    out = joint.analyze_joint_entries(frame, uploads, edition, F.lit(2025)).collect()
    assert sorted((r.first_line_no, r.n_lines, r.matching_tcs, r.match_type) for r in out) == [
        (1, 20, "A1", "Exact Matches"), (30, 2, "No Matches", "No Matches"), (32, 1, "A1", "Exact Matches"), (33, 1, None, None)]


def test_missing_halves(spark, tiny_dir, codes, lines):
    by_tc = {c["tc"]: c for c in codes}
    half = []
    for r in lines:
        ledgers = {"budgetary" if r[s][:1] == "4" else "proprietary" for s in SLOTS if r[s][:1] in set("1234567")}
        if r.match_type == "Exact Matches" and len(ledgers) == 1:
            missing = ({"budgetary", "proprietary"} - ledgers).pop()
            half += [(r.batch_id, r.line_no, tc, missing) for tc in r.matching_tcs.split(", ") if bf.two_ledger(by_tc[tc])]
    n = Counter((b, tc, m) for b, _, tc, m in half)
    other = {"budgetary": "proprietary", "proprietary": "budgetary"}
    expected = sorted((b, i, tc, m, by_tc[tc][f"{m}_debits"], by_tc[tc][f"{m}_credits"], n[b, tc, other[m]]) for b, i, tc, m in half)
    assert expected and sorted(map(tuple, worklists.missing_half_worklist(spark, tiny_dir).collect())) == expected


def test_repairs(spark, tiny_dir, codes, lines, selected):
    from ledgerlens.operators.entries import with_offset_terms

    listed = {a for c in codes for cell in bf.DEBIT_CELLS + bf.CREDIT_CELLS for a in re.findall("[0-9]+", c[cell] or "") if len(a) == 6}
    tried = []
    for r in lines:
        if r.match_type in (None, "Close Matches"):
            slots = [r[s] for s in SLOTS]
            for i, old in enumerate(slots):
                if re.fullmatch("[0-9]{6}", old):
                    tried += [(r.batch_id, r.line_no, SLOTS[i], old, new, *slots[:i], new, *slots[i + 1 :]) for new in listed
                              if new not in slots and sum(a != b for a, b in zip(old, new, strict=True)) == 1]
    frame = spark.createDataFrame(tried, "batch_id long, line_no int, slot string, old string, new string, " + ", ".join(f"{s} string" for s in SLOTS))
    expected, known = [], {}
    for r in with_offset_terms(frame).collect():
        key = tuple(r.debit_terms), tuple(r.credit_terms), selected[r.batch_id]
        if key not in known:
            known[key] = bf.tiers([c for c in codes if c["tc"][:1] in key[2]], *map(list, key[:2]), depth=0)
        if known[key][0] == "exact":
            expected.append((r.batch_id, r.line_no, r.slot, r.old, r.new, ", ".join(tc for _, _, tc in known[key][1])))
    assert expected and sorted(map(tuple, worklists.account_repairs(spark, tiny_dir).collect())) == sorted(expected)


def test_versions_in_force_are_the_merged_catalog(spark, tiny_dir):
    history = catalog.catalog_revision_history(spark, tiny_dir)
    columns = ["fiscal_year", "tc", *PAYLOAD_COLUMNS]
    now, merged = history.where("valid_to is null").select(columns), catalog.catalog_ingest(spark, tiny_dir).select(columns).distinct()
    assert now.exceptAll(merged).count() == 0 and merged.exceptAll(now).count() == 0


def test_a_code_that_returns_starts_a_version(spark):
    day = [datetime(2025, 1, d) for d in range(1, 7)]
    body = lambda **codes: json.dumps({name: codes for name in FILE_COLUMNS})
    bodies = [body(A="x", B="y"), body(A="x"), body(A="x", B="y"), body(A="z", B="y"), body(A="z", B="y")]
    delivered = spark.createDataFrame([("tc_tool_2024.json", d, b) for d, b in zip(day, bodies)] + [("tc_tool_2024.json", day[5], "{'A': 1}")],
                                      "file_name string, received_at timestamp, body string")
    stored = spark.createDataFrame([(2024, "A", 0, *["x"] * 9)], "fiscal_year int, tc string, tc_pos int, " + ", ".join(f"{c} string" for c in PAYLOAD_COLUMNS))
    rows = drops.revision_history(stored, delivered).collect()
    assert sorted((r.tc, r.version, r.valid_from, r.valid_to, r.comment) for r in rows if r.tc == "A") == [("A", 1, None, day[3], "x"), ("A", 2, day[3], None, "z")]
    assert sorted((r.version, r.valid_from, r.valid_to) for r in rows if r.tc == "B") == [(1, day[0], day[1]), (2, day[2], None)]
