"""Audit reports over a few analysed lines, with results worked out by hand."""

from datetime import date

import pytest

from ledgerlens.operators import audit

EXACT, CLOSE = "Exact Matches", "Close Matches"


@pytest.fixture(scope="module")
def analysis(spark):
    rows = [
        (1, 1, 10, "A1, B2R", EXACT, "Potentially missing Budgetary", 2, date(2024, 1, 5), "101000", "201000"),
        (1, 2, 10, "A1, B2R", EXACT, "", 2, date(2024, 1, 9), "101000", "201000"),
        (1, 3, 10, None, None, "", 0, date(2024, 2, 1), "999999", "101000"),
        (2, 1, 20, "A1", CLOSE, "Potentially missing Proprietary", 1, None, "411900", ""),
        (2, 2, 20, "A1, A2, A3R", CLOSE, "", 3, date(2024, 1, 1), "411900", ""),
    ]
    return spark.createDataFrame(
        [(*r[:8], r[8], "", "", r[9], "", "") for r in rows],
        "batch_id long, line_no int, entity_id long, matching_tcs string, match_type string, potential_concern string, "
        "n_codes int, posted_on date, debit1 string, debit2 string, debit3 string, credit1 string, credit2 string, credit3 string")


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_usage_of_codes(spark, analysis):
    edition = spark.createDataFrame([("A1", 0, ""), ("B2R", 1, ""), ("A3R", 2, ""), ("Q7", 3, "")], "tc string, tc_pos int, description string")
    assert _set(audit.tc_usage_counts(analysis, edition)) == {
        ("A1", 0, 2, 2, 1, 2), ("B2R", 1, 2, 0, 0, 1), ("A3R", 2, 0, 1, 0, 1), ("Q7", 3, 0, 0, 0, 0)}
    assert _set(audit.unused_codes(analysis, edition)) == {("Q7", 3, "", False)}


def test_categories_of_cited_codes(analysis):
    got = {r.category[:1]: (r.total_records, r.normal, r.reversed, r.n_lines) for r in audit.matched_category_summary(analysis).collect() if r.n_lines}
    assert sorted(got.values()) == [(2, 0, 2, 2), (6, 5, 1, 4)]
    assert _set(audit.entity_category_mix(analysis)) == {(10, "A", 2, 2 / 3), (10, None, 1, 1 / 3), (20, "A", 2, 1.0)}


def test_concerns_by_department_and_month(spark, analysis):
    entities = spark.createDataFrame([(10, "Roads"), (20, None)], "entity_id long, department string")
    assert _set(audit.department_concern_rollup(analysis, entities)) == {("Roads", 1, 3, 1, 1 / 3), (None, 1, 2, 1, 0.5)}
    assert _set(audit.concern_monthly_trend(analysis)) == {
        (10, date(2024, 1, 1), 2, 0, 1), (10, date(2024, 2, 1), 1, 1, 0), (20, None, 1, 0, 1), (20, date(2024, 1, 1), 1, 0, 0)}


def test_lines_that_need_a_person(spark, analysis):
    assert _set(audit.ambiguous_entries(analysis)) == {(2, 2, CLOSE, 3, "A1")}
    assert _set(audit.unmatched_account_top(analysis)) == {("debit", 1, "999999", 1), ("credit", 1, "101000", 1)}


def test_agreement_with_reviewers(spark, analysis):
    reviews = spark.createDataFrame(
        [(1, 1, date(2024, 3, 1), "C9"), (1, 1, date(2024, 3, 2), "B2R"), (1, 2, date(2024, 3, 1), "A1"), (2, 1, date(2024, 3, 1), None)],
        "batch_id long, line_no int, reviewed_at date, assigned_tc string")
    assert _set(audit.review_agreement(analysis, reviews)) == {(EXACT, 2, 2, 1, 0), (CLOSE, 1, 0, 0, 1)}
