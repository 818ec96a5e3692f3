"""Analyses that choose or compare catalog editions: by posting year, old against new, and a
full re-analysis after delivered catalog files are merged."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import posting_fiscal_year
from ..operators.analysis import categories_or_default, prepare_lines, result_columns, signature_results
from ..operators.catalog import newest_year
from ..operators.entries import entries_ingest_split
from ..schema import SLOTS
from ..sources.drops import merged_catalog
from ..sources.tables import read_catalog, read_catalog_drops, read_entry_lines, read_upload_batches
from .batches import LINE_COLUMNS, analyze_batches, write_batch_analysis

LINE_SIGNATURE = ["_sig_categories", "sig_debits", "sig_credits"]

OUT = ["batch_id", "line_no", "edition_year", "matching_tcs", "match_type", "potential_concern"]


def _accepted(spark: SparkSession, data_dir: str):
    batches = read_upload_batches(spark, data_dir)
    accepted, _ = entries_ingest_split(read_entry_lines(spark, data_dir).select(*LINE_COLUMNS), batches)
    return accepted, batches


def analyze_by_posting_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line analysed with the edition of its posting fiscal year, else the newest."""
    catalog = read_catalog(spark, data_dir)
    latest = newest_year(catalog)
    accepted, batches = _accepted(spark, data_dir)
    years = catalog.select(F.col("fiscal_year").alias("_fy")).distinct().withColumn("_has", F.lit(True))
    fy = posting_fiscal_year(F.col("posted_on"))
    lines = accepted.withColumn("_fy", fy).join(F.broadcast(years), "_fy", "left")
    lines = lines.withColumn("_edition", F.when(F.col("_has"), F.col("_fy")).otherwise(F.lit(latest)))
    out = analyze_batches(lines.drop("_fy", "_has"), batches, catalog, F.col("_edition"))
    return out.select(*OUT)


def edition_change_impact(spark: SparkSession, data_dir: str, old_year: int = 2024, new_year: int = 2025) -> DataFrame:
    """Current lines whose result differs between the old and the new edition.

    What a line finds in an edition depends on its signature alone, so the editions are compared signature by
    signature; only lines whose signature finds something else now are joined to the two results.
    """
    catalog = read_catalog(spark, data_dir)
    present = {r[0] for r in catalog.select("fiscal_year").distinct().collect()}
    missing = [y for y in (old_year, new_year) if y not in present]
    if missing:
        raise ValueError(f"the catalog has no edition for fiscal years {missing}")
    accepted, batches = _accepted(spark, data_dir)
    selected = batches.select("batch_id", categories_or_default(F.col("categories")).alias("_categories"))
    loads = read_entry_lines(spark, data_dir).select("batch_id", *SLOTS).join(selected, "batch_id").drop("batch_id").distinct()
    once = prepare_lines(loads, F.lit(old_year), F.col("_categories")).select(*LINE_SIGNATURE).distinct()
    both = once.withColumn("_sig_year", F.explode(F.array(F.lit(old_year), F.lit(new_year))))

    names = {"matching_tcs": "matching_tcs", "match_type": "match_type", "concern": "potential_concern"}
    found = signature_results(both, catalog).withColumnsRenamed(
        {"categories": "_sig_categories", "debit_terms": "sig_debits", "credit_terms": "sig_credits"})
    result = F.struct("valid", "code_list", "code_count", "tier", "best_level", "two_ledger", "single_ledger")
    of_year = lambda year: F.max(F.when(F.col("fiscal_year") == year, result))
    changed = (found.groupBy(*LINE_SIGNATURE).agg(of_year(old_year).alias("_old"), of_year(new_year).alias("_new"))
               .where(~F.col("_old").eqNullSafe(F.col("_new"))))

    lines = prepare_lines(accepted.join(selected, "batch_id"), F.lit(new_year), F.col("_categories"))
    out = lines.join(changed.hint("shuffle_hash"), LINE_SIGNATURE)
    out = out.select("batch_id", "line_no", *[result_columns(f"_{age}.")[source].alias(f"{age}_{name}")
                                              for age in ("old", "new") for name, source in names.items()])
    differs = reduce(or_, [~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in names])
    return out.where(differs).select(
        "batch_id", "line_no", "old_matching_tcs", "new_matching_tcs", "old_match_type", "new_match_type",
        "old_concern", "new_concern",
    )


def reanalyze_after_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch analysis of every current line against the catalog merged with delivered files."""
    merged = merged_catalog(read_catalog(spark, data_dir), read_catalog_drops(spark, data_dir))
    accepted, batches = _accepted(spark, data_dir)
    out = analyze_batches(accepted, batches, merged, F.lit(newest_year(merged)))
    return out.select(*OUT)


def write_reanalysis(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Merge delivered catalog files, then rewrite the stored results with the new edition."""
    merged = merged_catalog(read_catalog(spark, data_dir), read_catalog_drops(spark, data_dir))
    return write_batch_analysis(spark, data_dir, out_dir, catalog=merged)
