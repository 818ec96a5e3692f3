"""The Spark jobs against the plain-Python statement of the rules, over whole small tables."""

import duckdb
import pytest

from pyspark.sql import functions as F

from ledgerlens.operators.entries import normalize_accounts, with_offset_terms
from ledgerlens.plans import analysis, batches
from ledgerlens.schema import SLOTS

import bruteforce as bf


def _rows(path, sql):
    con = duckdb.connect()
    return con.execute(sql.format(path=path)).fetchall()


def _codes(tiny_dir, year=None):
    cols = ["fiscal_year", "tc", "tc_pos", *bf.PAYLOAD]
    where = f"where fiscal_year = {year}" if year else ""
    rows = _rows(tiny_dir, f"select {', '.join(cols)} from '{{path}}/tc_catalog.parquet' {where} order by tc_pos")
    return [dict(zip(cols, r)) for r in rows]


def _terms(spark, tiny_dir):
    """The offset terms of every combination of slots, as the engine has them (tested in test_offsets)."""
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet").select(*SLOTS).distinct()
    raw = lines.withColumns({f"raw_{s}": F.col(s) for s in SLOTS})
    rows = with_offset_terms(normalize_accounts(raw)).collect()
    return {tuple(r[f"raw_{s}"] for s in SLOTS): (r.debit_terms, r.credit_terms) for r in rows}


def _newest(tiny_dir):
    return _rows(tiny_dir, "select max(fiscal_year) from '{path}/tc_catalog.parquet'")[0][0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_analyze_entries_matches_bruteforce(spark, data_root, folder):
    tiny_dir = f"{data_root}/{folder}"
    year = _newest(tiny_dir)
    codes = _codes(tiny_dir, year)
    lines = _rows(
        tiny_dir,
        "select batch_id, line_no, loaded_at, debit1, debit2, debit3, credit1, credit2, credit3 "
        "from '{path}/entry_lines.parquet'",
    )
    expected = {}
    cache = {}
    terms = _terms(spark, tiny_dir)
    for r in lines:
        slots = tuple(r[3:])
        if slots not in cache:
            cache[slots] = bf.analyze_line(slots, *terms[slots], codes)[:3]
        key = (r[0], r[1])
        expected.setdefault(key, []).append(cache[slots])
    got = {}
    for r in analysis.analyze_entries(spark, tiny_dir).collect():
        got.setdefault((r.batch_id, r.line_no), []).append((r.matching_tcs, r.match_type, r.potential_concern))
    assert sum(len(v) for v in got.values()) == len(lines)
    mismatches = [(k, sorted(expected[k]), sorted(got.get(k, []), key=str)) for k in expected
                  if sorted(map(str, expected[k])) != sorted(map(str, got.get(k, [])))]
    assert not mismatches[:5]


def test_batch_analysis_one_row_per_current_line(spark, tiny_dir):
    df = batches.batch_analysis(spark, tiny_dir)
    n = df.count()
    assert n == df.select("batch_id", "line_no").distinct().count()
    cur = _rows(
        tiny_dir,
        "select count(*) from (select distinct e.batch_id, e.line_no from '{path}/entry_lines.parquet' e "
        "join '{path}/upload_batches.parquet' b using (batch_id))",
    )[0][0]
    assert n <= cur


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_analysis_matches_bruteforce(spark, data_root, folder):
    tiny_dir = f"{data_root}/{folder}"
    year = _newest(tiny_dir)
    codes = _codes(tiny_dir, year)
    lines = _rows(
        tiny_dir,
        "select batch_id, line_no, loaded_at, debit1, debit2, debit3, credit1, credit2, credit3 "
        "from '{path}/entry_lines.parquet'",
    )
    cats = {r[0]: r[1] for r in _rows(tiny_dir, "select batch_id, categories from '{path}/upload_batches.parquet'")}
    latest = {}
    for r in lines:
        key = (r[0], r[1])
        if key not in latest or r[2] > latest[key][2]:
            latest[key] = r
    expected = {}
    terms = _terms(spark, tiny_dir)
    for key, r in latest.items():
        if key[0] not in cats:
            continue
        slots = r[3:]
        norm = [bf.normalize(s) for s in slots]
        if not all(bf.compiles(t) for t in norm if t):
            continue
        selected = tuple("ABCDEFGH") if cats[key[0]] is None else tuple(cats[key[0]])
        tcs, mtype, concern, _ = bf.analyze_line(slots, *terms[tuple(slots)], codes, selected)
        expected[key] = (tuple(norm), tcs, mtype, concern, year)
    got = {
        (r.batch_id, r.line_no): ((r.debit1, r.debit2, r.debit3, r.credit1, r.credit2, r.credit3),
                                  r.matching_tcs, r.match_type, r.potential_concern, r.edition_year)
        for r in batches.batch_analysis(spark, tiny_dir).collect()
    }
    assert len(got) == len(expected)
    bad = [(k, expected[k], got.get(k)) for k in expected if got.get(k) != expected[k]]
    assert not bad[:5]
