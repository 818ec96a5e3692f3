"""Pairs and levels from the term index against the plain-Python rules, on a whole small table."""

from collections import Counter

import pytest

import bruteforce as bf
from ledgerlens.plans import analysis, entries
from ledgerlens.sources.tables import read_catalog


@pytest.fixture(scope="module")
def codes(spark, tiny_dir):
    rows = [r.asDict() for r in read_catalog(spark, tiny_dir).collect()]
    newest = max(r["fiscal_year"] for r in rows)
    return sorted((r for r in rows if r["fiscal_year"] == newest and r["tc"][:1] in set("ABCDEFGH")), key=lambda r: r["tc_pos"])


def _valid(terms):
    return all(bf.compiles(t) for t in terms if t)


def test_pairs(spark, tiny_dir, codes):
    expected, known = Counter(), {}
    for r in entries.offset_common_accounts(spark, tiny_dir).collect():
        key = tuple(r.debit_terms), tuple(r.credit_terms)
        if key not in known:
            known[key] = bf.tiers(codes, *map(list, key)) if _valid(key[0] + key[1]) else (None, [])
        tier, found = known[key]
        expected.update((tier, r.batch_id, r.line_no, r.loaded_at, tc, pos, level) for level, pos, tc in found)
    exact = Counter(("exact", *r, 0) for r in analysis.exact_match_join(spark, tiny_dir).collect())
    close = Counter(("close", *r) for r in analysis.close_match_join(spark, tiny_dir).collect())
    assert exact and close and exact + close == expected


def test_deep_levels(spark, tiny_dir, codes):
    rows = entries.deep_relaxation_level(spark, tiny_dir).collect()
    assert len(rows) > 100
    for r in rows:
        expected = None, 0
        for level in range(7):
            d, c = ([bf.shorten(t, level) for t in side] for side in (r.debit_terms, r.credit_terms))
            n = sum(bf.account_match(code, d, c) for code in codes) if _valid(d + c) else 0
            if n:
                expected = level, n
                break
        assert (r.min_level, r.n_codes) == expected, r
