"""Repeated files, versions of results, causes, precedents and joint reports against plain-Python statements of their rules."""

from datetime import datetime
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import bruteforce as bf
from ledgerlens.plans import causes, files, joint, precedents
from ledgerlens.plans.batches import batch_analysis_full
from ledgerlens.operators.entries import entries_ingest_split, normalize_accounts, with_signature
from ledgerlens.schema import CATALOG_COLUMNS, SLOTS
from ledgerlens.sources.tables import read_catalog, read_entry_lines, read_entry_reviews, read_table, read_upload_batches


@pytest.fixture(scope="module")
def codes(spark, tiny_dir):
    rows = [r.asDict() for r in read_catalog(spark, tiny_dir).collect()]
    newest = max(r["fiscal_year"] for r in rows)
    return sorted((r for r in rows if r["fiscal_year"] == newest), key=lambda r: r["tc_pos"])


def _loads(spark, data_dir, later):
    """Every distinct load by line and time; the later table wins."""
    found = {}
    for table in ("entry_lines", later):
        for r in read_table(spark, data_dir, table).collect():
            found[r.batch_id, r.line_no, r.loaded_at] = r
    return found


def _latest(loads):
    current = {}
    for (batch, line, at), r in sorted(loads.items(), key=lambda item: item[0]):
        current[batch, line] = r
    return current


def test_repeated_files(spark, tiny_dir):
    held = defaultdict(Counter)
    for (batch, _), r in _latest(_loads(spark, tiny_dir, "entry_arrivals")).items():
        held[batch][(r.entity_id, r.entry_ref, *[bf.normalize(r[s]) for s in SLOTS], r.amount, r.posted_on)] += 1
    expected = set()
    for a, b in combinations(sorted(held), 2):
        shared, n_a, n_b = (held[a] & held[b]).total(), held[a].total(), held[b].total()
        if 2 * shared > min(n_a, n_b):
            expected.add((a, b, n_a, n_b, shared))
    assert {tuple(r) for r in files.resubmitted_files(spark, tiny_dir).collect()} == expected


def test_repeated_lines_pair_one_to_one(spark):
    """Made-up files: repeats on both sides, exactly half in common, and null against ''."""
    held = {1: "aaab", 2: "aacd", 3: "aaabz", 4: "n", 5: "e", 6: "n", 7: "aaa"}
    refs = {"n": None, "e": ""}
    rows = [(batch, i, 1, refs.get(x, x), None, None) for batch, text in held.items() for i, x in enumerate(text)]
    lines = spark.createDataFrame(rows, "batch_id long, line_no int, entity_id long, entry_ref string, amount string, posted_on date")
    from pyspark.sql import functions as F

    out = files.repeated_files(lines.withColumns({s: F.lit("101000") for s in SLOTS})).collect()
    assert {tuple(r) for r in out} == {(1, 3, 4, 5, 4), (1, 7, 4, 3, 3), (2, 7, 4, 3, 2), (3, 7, 5, 3, 3), (4, 6, 1, 1, 1)}
    assert files.repeated_files(lines.limit(0).withColumns({s: F.lit("") for s in SLOTS})).count() == 0


def test_versions_of_files(spark, tiny_dir, out_dir):
    loads = _loads(spark, tiny_dir, "entry_arrivals")
    known = {r.batch_id for r in read_upload_batches(spark, tiny_dir).collect()}
    by_batch = defaultdict(list)
    for (batch, line, at), r in sorted(loads.items(), key=lambda item: item[0][2]):
        if batch in known:
            by_batch[batch].append((at, line, r))
    got = files.file_result_versions(spark, tiny_dir, out_dir).collect()
    histories, _ = files.read_file_versions(spark, out_dir)
    result = {(r.batch_id, r.line_no, r.valid_from): r for r in histories.collect()}
    assert len(result) == sum(map(len, by_batch.values()))
    expected = set()
    for batch, rows in by_batch.items():
        for version, time in enumerate(sorted({at for at, _, _ in rows}), 1):
            standing = {line: (at, r) for at, line, r in rows if at <= time}
            bad = [not all(bf.compiles(bf.normalize(r[s])) for s in SLOTS) for _, r in standing.values()]
            good = [result[batch, line, at] for (line, (at, _)), b in zip(standing.items(), bad) if not b]
            kinds = Counter(r.match_type for r in good)
            expected.add((batch, version, time, sum(bad), len(good), kinds["Exact Matches"], kinds["Close Matches"], kinds[None],
                          sum(r.potential_concern != "" for r in good)))
    assert {tuple(r) for r in got} == expected
    # The results of a version that is still the newest agree with the analysis of single lines.
    last = max(at for _, _, at in loads)
    assert files.lines_as_of(histories, last).count() == sum(b in known for b, _ in _latest(loads))


def test_a_run_that_stops_halfway_is_not_seen(spark, tiny_dir, out_dir, monkeypatch):
    files.write_file_versions(spark, tiny_dir, out_dir)
    before = files.read_file_versions(spark, out_dir)[1].inputFiles()

    def stop(histories):
        raise RuntimeError("stopped")

    monkeypatch.setattr(files, "version_counts", stop)
    with pytest.raises(RuntimeError):
        files.write_file_versions(spark, tiny_dir, out_dir)
    assert files.read_file_versions(spark, out_dir)[1].inputFiles() == before


def test_causes(spark, tiny_dir, codes):
    lines = batch_analysis_full(spark, tiny_dir).where("match_type is null or match_type = 'Close Matches'").collect()
    alone, known, n_lines, entities = {}, {}, Counter(), defaultdict(set)

    def listing(side, term):
        if (side, term) not in alone:
            terms = ([term], []) if side == "d" else ([], [term])
            alone[side, term] = {c["tc"] for c in codes if bf.account_match(c, *terms)}
        return alone[side, term]

    def find(debits, credits, categories):
        terms = [("d", t) for t in debits] + [("c", t) for t in credits]
        allowed = {c["tc"] for c in codes if c["tc"][:1] in categories}
        matched = lambda chosen: bool(allowed.intersection(*[listing(*t) for t in chosen]))
        return [(tuple(t for s, t in chosen if s == "d"), tuple(t for s, t in chosen if s == "c"))
                for size in range(len(terms) + 1) for chosen in combinations(terms, size)
                if not matched(chosen) and all(matched([t for t in chosen if t != left]) for left in chosen)]

    for r in lines:
        key = tuple(r.sig_debits), tuple(r.sig_credits), tuple(r._sig_categories)
        if key not in known:
            known[key] = find(*key)
            assert known[key]
        for cause in known[key]:
            n_lines[cause] += 1
            entities[cause].add(r.entity_id)
    got = {(tuple(r.debit_terms), tuple(r.credit_terms)): (r.n_lines, r.n_entities) for r in causes.unmatched_causes(spark, tiny_dir).collect()}
    assert got == {cause: (n, len(entities[cause])) for cause, n in n_lines.items()}


def _usual(codes):
    count = Counter(codes)
    code = min(count, key=lambda c: (-count[c], c is None, c or ""))
    return code, count[code], len(codes)


def _precedents(lines, reviews):
    alike, reviewed = defaultdict(list), defaultdict(list)
    for r in lines:
        alike[tuple(r.sig_debits), tuple(r.sig_credits)].append(r)
    for r in reviews:
        reviewed[r.batch_id, r.line_no].append((r.reviewed_at, r.assigned_tc))
    expected = {}
    for group in alike.values():
        known = [((r.batch_id, r.line_no), sorted(reviewed[r.batch_id, r.line_no], key=lambda x: x[0])) for r in group if (r.batch_id, r.line_no) in reviewed]
        for r in group:
            found = []
            for line, given in known:
                before = [tc for at, tc in given if at < r.loaded_at]
                if before and line != (r.batch_id, r.line_no):
                    found.append(before[-1])
            if found:
                expected[r.batch_id, r.line_no] = _usual(found)
    return expected


def test_precedents(spark, tiny_dir):
    accepted, _ = entries_ingest_split(read_entry_lines(spark, tiny_dir), read_upload_batches(spark, tiny_dir))
    lines = with_signature(normalize_accounts(accepted)).collect()
    got = {(r.batch_id, r.line_no): (r.usual_tc, r.n_usual, r.n_precedents) for r in precedents.review_precedents(spark, tiny_dir).collect()}
    assert got == _precedents(lines, read_entry_reviews(spark, tiny_dir).collect())


def test_precedents_of_made_up_reviews(spark):
    """Reviews at the moment of loading, changed codes, a line's own review, ties, and lines that no code fits."""
    from datetime import datetime, timedelta

    hour = lambda n: datetime(2025, 3, 1) + timedelta(hours=n)
    lines = spark.createDataFrame([(1, i, ["101000"], ["x"], hour(12 * i)) for i in range(1, 8)] + [(2, 1, [], [], hour(50))],
                                  "batch_id long, line_no int, sig_debits array<string>, sig_credits array<string>, loaded_at timestamp")
    reviews = spark.createDataFrame(
        [(1, 1, hour(24), "A1"), (1, 1, hour(60), "B1"), (1, 1, hour(60), "B1"), (1, 2, hour(30), None), (1, 5, hour(40), "A1"), (1, 3, hour(70), None),
         (9, 9, hour(1), "Z")], "batch_id long, line_no int, reviewed_at timestamp, assigned_tc string")
    got = {(r.batch_id, r.line_no): (r.usual_tc, r.n_usual, r.n_precedents) for r in precedents.precedents(lines, reviews).collect()}
    assert got == _precedents(lines.collect(), reviews.collect())
    assert (1, 2) not in got and got[1, 3] == ("A1", 1, 2) and got[1, 7] == (None, 2, 4)


def test_codes_are_counted_for_each_change_not_for_each_load(spark):
    """Made-up lines: 50 loads of like lines after two reviews need the counts of two moments only."""
    at = lambda minute: datetime(2024, 1, 1 + minute // 30, 0, minute % 30)
    alike = "sig_debits array<string>, sig_credits array<string>"
    times = spark.createDataFrame([(["100000"], ["200000"], at(m)) for m in range(50)], f"{alike}, time timestamp")
    changes = spark.createDataFrame([(["100000"], ["200000"], code, at(m), 1) for code, m in (("A1", 5), ("B1", 20))], f"{alike}, tc string, time timestamp, change int")
    since = {r.time: r.since for r in precedents.last_changes(times, changes).collect()}
    assert since == {at(m): at(20 if m > 20 else 5) for m in range(6, 50)}

def test_joint_report(spark, tiny_dir, out_dir, codes):
    paths = joint.write_joint_report(spark, tiny_dir, f"{out_dir}/report")
    current = _latest(_loads(spark, tiny_dir, "split_lines"))
    categories = {r.batch_id: "ABCDEFGH" if r.categories is None else r.categories for r in read_upload_batches(spark, tiny_dir).collect()}
    entries = defaultdict(list)
    for (batch, line), r in current.items():
        slots = [bf.normalize(r[s]) for s in SLOTS]
        if batch in categories and all(map(bf.compiles, slots)):
            entries[batch, r.entry_ref, line if r.entry_ref is None else None].append((line, slots))
    expected, found, known = {}, Counter(), {}
    for (batch, ref, _), rows in entries.items():
        count = Counter()
        for _, slots in rows:
            count.update(slots[:3])
            count.subtract(slots[3:])
        d, c = (tuple(sorted(a for a, n in count.items() if a and n * sign > 0)) for sign in (1, -1))
        four = any(s.startswith("4") for _, slots in rows for s in slots)
        key = d, c, four, tuple(categories[batch])
        if key not in known:
            known[key] = bf.analyze_line(["4"] if four else [""], list(d), list(c), codes, categories[batch])[:3] if d or c else ("No Matches", "No Matches", "")
        expected[batch, min(line for line, _ in rows)] = (ref, len(rows), *known[key])
        if known[key][0] not in (None, "No Matches"):
            found.update((batch, tc) for tc in known[key][0].split(", "))
    assert {(r[0], r[1]): tuple(r)[2:] for r in spark.read.parquet(paths["entries"]).collect()} == expected
    by_tc = {c["tc"]: tuple(c[x] for x in CATALOG_COLUMNS) for c in codes}
    got = {tuple(r) for r in spark.read.parquet(paths["cited_codes"]).collect()}
    assert got == {(batch, *by_tc[tc], n) for (batch, tc), n in found.items()}
