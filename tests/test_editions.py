"""Edition choice: the folded old-versus-new plan equals two separate analyses."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.entries import entries_ingest_split
from ledgerlens.plans import editions
from ledgerlens.plans.batches import LINE_COLUMNS, analyze_batches
from ledgerlens.sources.tables import read_catalog, read_entry_lines, read_upload_batches


def test_edition_change_impact_equals_two_analyses(spark, tiny_dir):
    catalog = read_catalog(spark, tiny_dir)
    batches = read_upload_batches(spark, tiny_dir)
    accepted, _ = entries_ingest_split(read_entry_lines(spark, tiny_dir).select(*LINE_COLUMNS), batches)
    cols = ["batch_id", "line_no", "matching_tcs", "match_type", "potential_concern"]
    old = {(r[0], r[1]): tuple(r[2:]) for r in
           analyze_batches(accepted, batches, catalog, F.lit(2024)).select(*cols).collect()}
    new = {(r[0], r[1]): tuple(r[2:]) for r in
           analyze_batches(accepted, batches, catalog, F.lit(2025)).select(*cols).collect()}
    expected = {k: old[k] + new[k] for k in old if old[k] != new[k]}
    got = {
        (r.batch_id, r.line_no): (r.old_matching_tcs, r.old_match_type, r.old_concern,
                                  r.new_matching_tcs, r.new_match_type, r.new_concern)
        for r in editions.edition_change_impact(spark, tiny_dir, 2024, 2025).collect()
    }
    assert got == expected


def test_absent_edition_is_an_error(spark, tiny_dir):
    with pytest.raises(ValueError):
        editions.edition_change_impact(spark, tiny_dir, 1990, 2025)


def test_posting_year_picks_an_existing_edition(spark, tiny_dir):
    years = {r[0] for r in read_catalog(spark, tiny_dir).select("fiscal_year").distinct().collect()}
    out = editions.analyze_by_posting_year(spark, tiny_dir)
    assert {r.edition_year for r in out.select("edition_year").distinct().collect()} <= years
    assert out.count() == out.select("batch_id", "line_no").distinct().count()
