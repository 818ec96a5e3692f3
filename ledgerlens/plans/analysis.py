"""End-to-end entry analysis against the newest catalog edition (categories given as a parameter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analysis import analyze_lines, line_pairs, literal_categories
from ..operators.catalog import newest_year
from ..schema import CATEGORY_LETTERS, DEFAULT_DEPTH, SLOTS
from ..sources.tables import read_catalog, read_entry_lines

LINE_ID = ["batch_id", "line_no", "loaded_at"]


def _inputs(spark: SparkSession, data_dir: str):
    catalog = read_catalog(spark, data_dir)
    return read_entry_lines(spark, data_dir), catalog, newest_year(catalog)


def analyzed_entries(
    spark: SparkSession, data_dir: str, categories=CATEGORY_LETTERS, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """All analysis columns for every entry line, newest edition, the given categories."""
    lines, catalog, year = _inputs(spark, data_dir)
    return analyze_lines(lines, catalog, F.lit(year), literal_categories(categories), depth)


def analyze_entries(spark: SparkSession, data_dir: str, categories=CATEGORY_LETTERS) -> DataFrame:
    """Every entry line with normalised slots, its matching codes, match type and concern."""
    out = analyzed_entries(spark, data_dir, categories)
    return out.select(
        "batch_id", "line_no", "loaded_at", "entity_id", "entry_ref", *SLOTS,
        "matching_tcs", "match_type", "potential_concern",
    )


def exact_match_join(spark: SparkSession, data_dir: str, categories=CATEGORY_LETTERS) -> DataFrame:
    """One row per (line, code) that the line's offset terms match exactly."""
    lines, catalog, year = _inputs(spark, data_dir)
    pairs = line_pairs(lines, catalog, F.lit(year), literal_categories(categories), "exact")
    return pairs.select(*LINE_ID, "tc", "tc_pos")


def close_match_join(spark: SparkSession, data_dir: str, categories=CATEGORY_LETTERS) -> DataFrame:
    """One row per (line without exact match, kept code) with the code's lowest level."""
    lines, catalog, year = _inputs(spark, data_dir)
    pairs = line_pairs(lines, catalog, F.lit(year), literal_categories(categories), "close")
    return pairs.select(*LINE_ID, "tc", "tc_pos", F.col("level").cast("int"))


def collect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: its codes joined in (level, tc_pos) order, the match type and the code count."""
    out = analyzed_entries(spark, data_dir)
    tcs = F.when(F.col("match_type") != "Invalid Pattern", F.col("matching_tcs"))
    mtype = F.when(F.col("match_type") != "Invalid Pattern", F.col("match_type"))
    return out.select(*LINE_ID, tcs.alias("matching_tcs"), mtype.alias("match_type"), F.col("n_codes").cast("int"))


def flag_concerns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: the possibly missing ledger half, or ''."""
    return analyzed_entries(spark, data_dir).select(*LINE_ID, "potential_concern")


def single_ledger_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: 'Yes' when an exactly matched code uses only one of budgetary and proprietary."""
    out = analyzed_entries(spark, data_dir)
    flag = F.when(F.col("match_type") == "Exact Matches", F.col("single_ledger"))
    return out.select(*LINE_ID, flag.alias("single_ledger"))


def referenced_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of every newest-edition code cited by an analysed line, with citing lines."""
    out = analyzed_entries(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    year = newest_year(catalog)
    lists = out.where(F.col("matching_tcs").isNotNull()).groupBy("matching_tcs").agg(F.count(F.lit(1)).alias("n"))
    cited = (
        lists.select(F.explode(F.split("matching_tcs", ", ")).alias("tc"), "n")
        .groupBy("tc")
        .agg(F.sum("n").alias("cited_lines"))
    )
    latest = catalog.where(F.col("fiscal_year") == year)
    return latest.join(cited, "tc", "inner").select(*latest.columns, "cited_lines")


def match_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, listed codes and concerns per best matching level, all six tiers present."""
    out = analyzed_entries(spark, data_dir)
    tier = (
        F.when(F.col("match_type") == "Exact Matches", F.lit("exact"))
        .when(F.col("match_type") == "Close Matches", F.concat(F.lit("close_"), F.col("best_level").cast("string")))
        .when(F.col("match_type") == "Invalid Pattern", F.lit("invalid_pattern"))
        .otherwise(F.lit("unmatched"))
    )
    counts = out.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_codes").cast("bigint").alias("n_codes"),
        F.count_if(F.col("potential_concern") == "Potentially missing Proprietary").alias("n_missing_proprietary"),
        F.count_if(F.col("potential_concern") == "Potentially missing Budgetary").alias("n_missing_budgetary"),
    )
    tiers = spark.createDataFrame(
        [(t,) for t in ("exact", "close_1", "close_2", "close_3", "invalid_pattern", "unmatched")], "tier string"
    )
    j = tiers.join(counts, "tier", "left")
    return j.select(
        "tier",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_codes", "n_missing_proprietary", "n_missing_budgetary")],
    )
