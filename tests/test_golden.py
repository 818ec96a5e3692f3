"""Hand-derived cases over a ten-code catalog. All codes, texts and accounts are made up."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.analysis import analyze_lines, literal_categories
from ledgerlens.operators.catalog import category_summary
from ledgerlens.schema import CATALOG_COLUMNS

CATALOG_DDL = ", ".join(
    f"{c} {'int' if c in ('fiscal_year', 'tc_pos') else 'string'}" for c in CATALOG_COLUMNS
)

# (tc_pos, tc, description, comment, reference, B debits, B credits, P debits, P credits, M debits, M credits)
GOLDEN = [
    (0, "B102", "To record payroll", "", "r1", "490100", "490200", "221000", "101000", "", ""),
    (1, "A104", "To record an appropriation", "Warrant received", "r2", "411100, 411900", "445000", "101000", "310100", "", ""),
    (2, "A104R", "To reverse an appropriation", "", "r2", "445000", "411100, 411900", "310100", "101000", "", ""),
    (3, "A116", "To record an apportionment", "", "r3", "445000", "451000", "", "", "", ""),
    (4, "A117", "To record an apportionment", "", "r3", "445000", "451000", "", "", "", ""),
    (5, "E120", "To record depreciation", "", "r4", "", "", "671000", "175900", "", ""),
    (6, "G120", "To record a purchase memo", "", "r5", "", "", "", "", "880200", "880100"),
    (7, "C108", "To record a collection", None, "r6", "", "", "101000", "590000", "", ""),
    (8, "Z900", "Local entry", "", "r7", "", "", "199000", "299000", "", ""),
    (9, "A120", "To record an allotment", "", "r8", "445100", "451100", "", "", "", ""),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(2024, r[1], r[0], *r[2:]) for r in GOLDEN], CATALOG_DDL)


LOOKUPS = [
    ("L1", ["101000"], [], "", ["A104"], {"exact"}),
    ("L2", ["4119"], ["310100"], "", ["A104"], {"exact"}),
    ("L3", ["1190"], [], "", ["A104"], {"exact"}),
    ("L4", ["411[19]00"], [], "", ["A104"], {"exact"}),
    ("L5", [], [], "", ["B102", "A104", "A104R", "A116", "A117", "E120", "G120", "C108", "Z900", "A120"], {"exact"}),
    ("L6", [], [], "WARRANT", ["A104"], {"exact"}),
    ("L7", ["445000"], ["451000"], "", ["A116", "A117"], {"exact"}),
    ("L8", ["445101"], ["451101"], "", ["A120", "A116"], {"close"}),
    ("L9", ["777"], [], "", ["E120", "B102", "A104", "A104R", "A116", "G120", "C108", "Z900", "A120"], {"close"}),
    ("L10", ["445100"], [], "apportionment", ["A116"], {"close"}),
    ("L11", ["999999"], [], "", [], set()),
    ("L12", ["4111", "4119", "101", "411900", "1"], ["445", "3101", "000", "0"], "", ["A104"], {"exact"}),
    ("L13", ["4111", "4119", "101", "ZZZZZ"], [], "", [], set()),
]


def test_category_summary_golden(catalog):
    rows = {r.category: (r.total_records, r.normal, r.reversed) for r in category_summary(catalog).collect()}
    assert rows["A. Funding"] == (5, 4, 1)
    for label in ("B. Disb and Pbls", "C. Coll and Recvs", "E. Accr/Nonbudg Transfers", "G. Memo Entries"):
        assert rows[label] == (1, 1, 0)
    for label in ("D. Adj/Write-offs/Reclass", "F. Yearend", "H. Specialized Entries"):
        assert rows[label] == (0, 0, 0)
    assert len(rows) == 8


# (case, debits, credits, matching_tcs, match_type, potential_concern)
ENTRIES = [
    ("E1", ["411900", "101000"], ["445000", "310100"], "A104", "Exact Matches", "Potentially missing Proprietary"),
    ("E2", ["101000.01"], ["310100"], "A104", "Exact Matches", "Potentially missing Budgetary"),
    ("E3", ["880200"], ["880100"], "G120", "Exact Matches", ""),
    ("E4", ["445101"], ["451101"], "A120, A116", "Close Matches", ""),
    ("E5", ["999999"], [], None, None, ""),
    ("E6", [], [], "B102, A104, A104R, A116, A117, E120, G120, C108, A120", "Exact Matches",
     "Potentially missing Budgetary"),
    ("E7", ["199000"], ["299000"], None, None, ""),
    ("E8", ["411100", "411900", "101000"], ["101000", "445000", "310100"], "A104", "Exact Matches",
     "Potentially missing Proprietary"),
    ("E9", ["101000"], ["101000"], "B102, A104R", "Exact Matches", "Potentially missing Budgetary"),
    ("X1", ["4[1"], [], None, "Invalid Pattern", ""),
]


def _entries(spark, cases):
    rows = []
    for i, (case, d, c, *_rest) in enumerate(cases):
        d = (d + [None] * 3)[:3]
        c = (c + [None] * 3)[:3]
        rows.append((1, i + 1, case, *d, *c))
    ddl = "batch_id bigint, line_no int, entry_ref string, debit1 string, debit2 string, debit3 string, " \
          "credit1 string, credit2 string, credit3 string"
    return spark.createDataFrame(rows, ddl)


def test_entries_golden(spark, catalog):
    lines = _entries(spark, ENTRIES)
    out = analyze_lines(lines, catalog, F.lit(2024), literal_categories(None))
    got = {r.entry_ref: (r.matching_tcs, r.match_type, r.potential_concern) for r in out.collect()}
    for case, _d, _c, tcs, mtype, concern in ENTRIES:
        assert got[case] == (tcs, mtype, concern), case


def test_no_category_selected_matches_nothing(spark, catalog):
    lines = _entries(spark, ENTRIES[:9])
    out = analyze_lines(lines, catalog, F.lit(2024), literal_categories([]))
    assert {(r.matching_tcs, r.match_type) for r in out.collect()} == {(None, None)}


def test_repeated_lines_keep_their_rows(spark, catalog):
    lines = _entries(spark, ENTRIES[:2]).unionByName(_entries(spark, ENTRIES[:2]))
    out = analyze_lines(lines, catalog, F.lit(2024), literal_categories(None))
    assert out.count() == 4
