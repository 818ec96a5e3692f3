"""Audit reports agree with the analysed lines they summarise."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import audit
from ledgerlens.plans.batches import batch_analysis_full
from ledgerlens.sources.tables import read_reporting_entities, read_upload_batches


@pytest.fixture(scope="module")
def analysis(spark, tiny_dir):
    return batch_analysis_full(spark, tiny_dir).cache()


def test_entity_and_batch_counts_add_up(analysis, spark, tiny_dir):
    n = analysis.count()
    by_entity = audit.concern_by_entity(analysis, read_reporting_entities(spark, tiny_dir))
    by_batch = audit.concern_by_batch(analysis, read_upload_batches(spark, tiny_dir))
    assert by_entity.count() == read_reporting_entities(spark, tiny_dir).count()
    assert by_batch.count() == read_upload_batches(spark, tiny_dir).count()
    for df in (by_entity, by_batch):
        row = df.agg(*[F.sum(c).alias(c) for c in ("n_lines", "n_exact", "n_close", "n_unmatched")]).first()
        assert row.n_lines == n
        assert row.n_exact + row.n_close + row.n_unmatched <= n


def test_usage_and_unused_codes_partition_the_edition(analysis, spark, tiny_dir):
    from ledgerlens.plans.audit import _latest_edition

    edition = _latest_edition(spark, tiny_dir)
    usage = audit.tc_usage_counts(analysis, edition)
    unused = audit.unused_codes(analysis, edition)
    used = usage.where((F.col("n_exact") + F.col("n_close")) > 0).count()
    assert used + unused.count() == edition.count()


def test_matched_category_summary_has_eight_rows(analysis):
    rows = audit.matched_category_summary(analysis).collect()
    assert len(rows) == 8
    assert all(r.total_records == r.normal + r.reversed for r in rows)


def test_review_sample_takes_at_most_k_per_match_type(analysis):
    sample = audit.review_sample(analysis, k=5, seed=3)
    sizes = {r.match_type: r["count"] for r in analysis.groupBy("match_type").count().collect()}
    got = {r.match_type: r["count"] for r in sample.groupBy("match_type").count().collect()}
    assert got == {m: min(5, n) for m, n in sizes.items()}
    assert sample.select("batch_id", "line_no").distinct().count() == sample.count()


def test_quantiles_are_observed_values(analysis):
    values = {float(r.n_codes) for r in analysis.select("n_codes").distinct().collect()}
    rows = audit.approx_codes_per_line_quantiles(analysis).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99, 0.999]
    assert all(r.value in values for r in rows)
