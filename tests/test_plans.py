"""Physical plan checks: no Python in the hot path, no cartesian products, catalog broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.analysis import literal_categories, prepare_lines, signature_results
from ledgerlens.operators.entries import current_lines
from ledgerlens.plans import analysis, audit, batches, causes
from ledgerlens.plans.joint import joined_entries
from ledgerlens.sources.tables import read_catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_plan_is_jvm_only_and_broadcasts_catalog(spark, tiny_dir):
    plan = _plan(analysis.analyze_entries(spark, tiny_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan


def test_the_catalog_is_joined_once_for_plain_terms_and_once_a_tier_for_patterns(spark, tiny_dir):
    out = analysis.analyze_entries(spark, tiny_dir)
    joins = [line for line in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert sum("c_text" in line for line in joins) == 1  # the joined cells that plain terms are looked up in
    assert sum("c_budgetary_debits" in line for line in joins) == 2
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    out.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) == before


def _read_schemas(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_scans_read_only_needed_columns(spark, tiny_dir):
    for df in (analysis.analyze_entries(spark, tiny_dir), batches.batch_analysis(spark, tiny_dir)):
        schemas = [s for s in _read_schemas(df) if "debit1" in s]
        assert schemas and all("memo" not in s and "amount" not in s for s in schemas)


def test_lines_travel_once_to_become_entries(spark, tiny_dir):
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")
    assert _plan(joined_entries(lines)).count("Exchange") == 1


def test_signature_results_dont_read_the_lines_again(spark, tiny_dir):
    """Neither the matching nor the search for invalid patterns goes back to the lines."""
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")
    prepared = prepare_lines(lines, F.lit(2025), literal_categories(None))
    plan = _plan(signature_results(prepared, read_catalog(spark, tiny_dir)))
    assert "tc_catalog" in plan and "entry_lines" not in plan


def test_the_latest_load_takes_one_sort(spark, tiny_dir):
    """Tasks that scan several files don't sort them."""
    plan = _plan(current_lines(spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")))
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1


@pytest.mark.parametrize("query", [
    audit.review_sample,
    batches.batch_analysis_full,
    audit.unmatched_account_top,
    audit.ambiguous_entries,
    audit.concern_monthly_trend,
])
def test_lines_are_not_sorted_to_get_their_results(spark, tiny_dir, query):
    """So a very common signature takes no more memory than a rare one."""
    joins = [line for line in _plan(query(spark, tiny_dir)).splitlines() if "Join" in line and "sig_debits" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_requests_are_not_sorted_to_look_up_their_terms(spark, tiny_dir):
    """So an account that very many requests name takes no more memory than a rare one."""
    joins = [line for line in _plan(analysis.analyze_entries(spark, tiny_dir)).splitlines() if "Join" in line and re.search(r"\[fiscal_year#\d+, side#\d+, term#\d+\]", line)]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


@pytest.mark.parametrize("query", [audit.ambiguous_entries, audit.unmatched_account_top])
def test_reports_leave_line_columns_they_dont_use_in_storage(spark, tiny_dir, query):
    schemas = [s for s in _read_schemas(query(spark, tiny_dir)) if "debit1" in s]
    assert schemas and all("entry_ref" not in s and "posted_on" not in s for s in schemas)


def test_the_monthly_trend_leaves_entry_references_in_storage(spark, tiny_dir):
    schemas = [s for s in _read_schemas(audit.concern_monthly_trend(spark, tiny_dir)) if "debit1" in s]
    assert schemas and all("entry_ref" not in s for s in schemas)


def test_causes_dont_need_a_row_for_each_code_of_a_signature(spark, tiny_dir):
    """Codes are bits, so what a signature brings doesn't grow with the codes that its terms match."""
    grouped = [line for line in _plan(causes.unmatched_causes(spark, tiny_dir)).splitlines() if "Aggregate(keys=[_sig_categories" in line]
    assert grouped and not any(re.search(r"\btc#", line.split("functions=")[0]) for line in grouped)
