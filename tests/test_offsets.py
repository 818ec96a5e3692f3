"""Offsetting and netting: cases worked out by hand, and what must hold for any slots."""

import random
from collections import Counter

from ledgerlens.operators.entries import with_offset_terms, with_signature

A, B, C = "101000", "201000", "445000"
VALUES = ["", "", A, A, C, "4119", "(1"]


def _df(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_no int, debit1 string, debit2 string, "
                                 "debit3 string, credit1 string, credit2 string, credit3 string")


def _terms(spark, rows, **options):
    got = {r.line_no: r for r in with_offset_terms(_df(spark, rows), **options).collect()}
    return [(got[i].debit_terms, got[i].credit_terms) for i in range(len(rows))]


def _random_slots(n, seed):
    rng = random.Random(seed)
    return [tuple(rng.choice(VALUES) for _ in range(6)) for _ in range(n)]


def _in_order(part, whole):
    rest = iter(whole)
    return all(x in rest for x in part)


def test_offsetting_by_hand(spark):
    """Shared values are taken in ascending order: the first and third from the credits, the second from the debits."""
    cases = {
        (A, B, C, "1", "2", "3"): ([A, B, C], ["1", "2", "3"]),  # nothing shared
        (A, B, C, A, "2", "3"): ([A, B, C], ["2", "3"]),  # one shared value leaves the credits
        (A, "", "", A, "", ""): (["", ""], [A, ""]),  # '' goes first, from the credits, then the account from the debits
        (A, B, C, C, B, A): ([A, C], [B]),  # the first and third from the credits, the second from the debits
        (A, A, B, A, A, C): ([A, A, B], [A, C]),  # one copy of a repeated value
        ("", "", "", "", "", ""): (["", "", ""], ["", ""]),
    }
    assert _terms(spark, list(cases)) == list(cases.values())


def test_offsetting_takes_one_copy_of_each_shared_value(spark):
    rows = _random_slots(2000, 1)
    for slots, (debits, credits) in zip(rows, _terms(spark, rows), strict=True):
        shared = set(slots[:3]) & set(slots[3:])
        assert Counter(slots) - Counter(debits) - Counter(credits) == Counter(shared)
        assert _in_order(debits, slots[:3]) and _in_order(credits, slots[3:])
        assert len(debits) - len(credits) == len(shared) % 2


def test_signature_is_the_sorted_distinct_terms(spark):
    rows = _random_slots(2000, 3)
    for r in with_signature(with_offset_terms(_df(spark, rows))).collect():
        assert r.sig_debits == sorted(set(r.debit_terms) - {""})
        assert r.sig_credits == sorted(set(r.credit_terms) - {""})


def test_netting_by_hand(spark):
    cases = {
        (A, A, B, A, C, C): ([A, B], [C, C]),
        (A, B, "", B, A, ""): ([], []),
        (A, A, A, A, A, ""): ([A], [""]),
    }
    assert _terms(spark, list(cases), netting=True) == list(cases.values())


def test_netting_keeps_the_difference_and_leaves_nothing_shared(spark):
    rows = _random_slots(2000, 2)
    for slots, (debits, credits) in zip(rows, _terms(spark, rows, netting=True), strict=True):
        before, after = Counter(slots[:3]), Counter(debits)
        before.subtract(Counter(slots[3:]))
        after.subtract(Counter(credits))
        assert {k: v for k, v in before.items() if v} == {k: v for k, v in after.items() if v}
        assert not set(debits) & set(credits)
