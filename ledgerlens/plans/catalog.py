"""Catalog jobs: editions, account indexes and account families, and delivered-file ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accounts import all_cell_accounts, digit_runs
from ..operators import catalog as ops
from ..schema import CELL_LEDGER_SIDE
from ..session import settle
from ..sources import drops as drop_ops
from ..sources.tables import read_catalog, read_catalog_drops


def catalog_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_project(read_catalog(spark, data_dir))


def catalog_for_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return ops.catalog_for_year(read_catalog(spark, data_dir), year)


def catalog_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_fiscal_years(read_catalog(spark, data_dir))


def catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_latest(read_catalog(spark, data_dir))


def category_filter(spark: SparkSession, data_dir: str, year: int = 2025, letters=("A", "C")) -> DataFrame:
    edition = ops.catalog_for_year(read_catalog(spark, data_dir), year)
    return ops.category_filter(edition, letters).select("fiscal_year", "tc", "tc_pos")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_summary(read_catalog(spark, data_dir))


def catalog_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_twins(read_catalog(spark, data_dir))


def reversal_mirror_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reversal_mirror_check(read_catalog(spark, data_dir))


def edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.edition_diff(read_catalog(spark, data_dir))


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catalog_quality_report(read_catalog(spark, data_dir))


def code_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.code_history(read_catalog(spark, data_dir))


def account_code_index_of(catalog: DataFrame) -> DataFrame:
    """Per (fiscal_year, account, ledger, side): the codes whose cell lists it, in tc_pos order."""
    cells = F.array(
        *[F.struct(F.lit(l).alias("ledger"), F.lit(s).alias("side"), F.col(c).alias("cell")) for l, s, c in CELL_LEDGER_SIDE]
    )
    per_cell = catalog.select("fiscal_year", "tc", "tc_pos", F.inline(cells))
    accounts = per_cell.select(
        "fiscal_year", "tc", "tc_pos", "ledger", "side", F.explode(F.array_distinct(digit_runs(F.col("cell")))).alias("account")
    )
    grouped = accounts.groupBy("fiscal_year", "account", "ledger", "side").agg(
        F.array_sort(F.collect_list(F.struct("tc_pos", "tc"))).alias("_c")
    )
    return grouped.select(
        "fiscal_year", "account", "ledger", "side",
        F.col("_c.tc").alias("codes"), F.size("_c").cast("int").alias("n_codes"),
    )


def account_code_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_code_index_of(read_catalog(spark, data_dir))


def account_families_of(catalog: DataFrame) -> DataFrame:
    """Connected components of the account co-listing graph of each edition.

    Label propagation: every account starts labelled with itself and repeatedly takes the
    smallest label among its neighbours until no label changes (at most one round per step of
    the longest shortest path, so the loop always ends). Each code contributes a star
    from its smallest account to the others, which connects the same accounts as all pairs.
    Each round is written to the session's shared folder, which also cuts the lineage.
    """
    per_code = catalog.select("fiscal_year", all_cell_accounts().alias("accts")).where(F.size("accts") > 0)
    star = per_code.select("fiscal_year", F.array_min("accts").alias("hub"), F.explode("accts").alias("acct"))
    edges = star.where(F.col("hub") != F.col("acct")).select("fiscal_year", F.col("hub").alias("a"), F.col("acct").alias("b"))
    edges = edges.unionByName(edges.select("fiscal_year", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    nodes = star.select("fiscal_year", F.col("acct").alias("a")).distinct()
    labels = nodes.withColumn("label", F.col("a"))
    edges = settle(edges)
    while True:
        incoming = edges.join(labels.withColumnRenamed("a", "b"), ["fiscal_year", "b"]).groupBy("fiscal_year", "a").agg(
            F.min("label").alias("nbr")
        )
        new = labels.join(incoming, ["fiscal_year", "a"], "left").select(
            "fiscal_year", "a", F.least("label", F.coalesce("nbr", "label")).alias("label"), F.col("label").alias("_old")
        )
        new = settle(new)
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if not changed:
            break
    sizes = labels.groupBy("fiscal_year", "label").agg(F.count(F.lit(1)).cast("int").alias("family_size"))
    return labels.join(sizes, ["fiscal_year", "label"]).select(
        "fiscal_year", F.col("a").alias("account"), F.col("label").alias("family"), "family_size"
    )


def account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_families_of(read_catalog(spark, data_dir))


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_ops.catalog_scan(read_catalog_drops(spark, data_dir))


def catalog_drop_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_ops.catalog_drop_validation(read_catalog_drops(spark, data_dir))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_ops.merged_catalog(read_catalog(spark, data_dir), read_catalog_drops(spark, data_dir))


def catalog_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every code with the time it was in force, so that past analyses can be traced."""
    return drop_ops.revision_history(read_catalog(spark, data_dir), read_catalog_drops(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above whose result plain SQL states exactly;
# each reads the stored tables as views under their own names.
CATALOG_PROJECT_SQL = """
SELECT fiscal_year, tc, tc_pos, description, comment, reference, budgetary_debits, budgetary_credits,
       proprietary_debits, proprietary_credits, memo_debits, memo_credits
FROM tc_catalog
"""

CATALOG_FOR_YEAR_SQL = "SELECT * FROM tc_catalog WHERE fiscal_year = 2024"

CATALOG_FISCAL_YEARS_SQL = """
SELECT fiscal_year, CAST(dense_rank() OVER (ORDER BY fiscal_year DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT fiscal_year FROM tc_catalog)
"""

CATALOG_LATEST_SQL = "SELECT * FROM tc_catalog WHERE fiscal_year = (SELECT max(fiscal_year) FROM tc_catalog)"

CATEGORY_FILTER_SQL = """
SELECT fiscal_year, tc, tc_pos FROM tc_catalog
WHERE fiscal_year = 2025 AND substr(tc, 1, 1) IN ('A', 'C')
"""

CATEGORY_SUMMARY_SQL = """
WITH cats(letter, category) AS (VALUES
  ('A', 'A. Funding'), ('B', 'B. Disb and Pbls'), ('C', 'C. Coll and Recvs'),
  ('D', 'D. Adj/Write-offs/Reclass'), ('E', 'E. Accr/Nonbudg Transfers'), ('F', 'F. Yearend'),
  ('G', 'G. Memo Entries'), ('H', 'H. Specialized Entries')),
years AS (SELECT DISTINCT fiscal_year FROM tc_catalog),
counts AS (
  SELECT fiscal_year, substr(tc, 1, 1) AS letter, count(*) AS total_records,
         count(*) FILTER (WHERE suffix(tc, 'R')) AS reversed
  FROM tc_catalog GROUP BY ALL)
SELECT y.fiscal_year, c.category,
       coalesce(n.total_records, 0) AS total_records,
       coalesce(n.total_records, 0) - coalesce(n.reversed, 0) AS normal,
       coalesce(n.reversed, 0) AS reversed
FROM years y CROSS JOIN cats c
LEFT JOIN counts n ON n.fiscal_year = y.fiscal_year AND n.letter = c.letter
"""

CATALOG_TWINS_SQL = """
SELECT fiscal_year, tc, group_first, CAST(group_size AS INTEGER) AS group_size FROM (
  SELECT fiscal_year, tc,
         first(tc ORDER BY tc_pos) OVER w AS group_first,
         count(*) OVER w AS group_size
  FROM tc_catalog
  WINDOW w AS (PARTITION BY fiscal_year, description, comment, reference, budgetary_debits, budgetary_credits,
                            proprietary_debits, proprietary_credits, memo_debits, memo_credits))
WHERE group_size >= 2
"""

REVERSAL_MIRROR_CHECK_SQL = """
SELECT r.fiscal_year, r.tc, substr(r.tc, 1, length(r.tc) - 1) AS base_tc,
       b.tc IS NOT NULL AS has_base,
       CASE WHEN b.tc IS NULL THEN NULL ELSE
         r.budgetary_debits IS NOT DISTINCT FROM b.budgetary_credits
         AND r.budgetary_credits IS NOT DISTINCT FROM b.budgetary_debits
         AND r.proprietary_debits IS NOT DISTINCT FROM b.proprietary_credits
         AND r.proprietary_credits IS NOT DISTINCT FROM b.proprietary_debits
         AND r.memo_debits IS NOT DISTINCT FROM b.memo_credits
         AND r.memo_credits IS NOT DISTINCT FROM b.memo_debits END AS mirrored
FROM tc_catalog r
LEFT JOIN tc_catalog b ON b.fiscal_year = r.fiscal_year AND b.tc = substr(r.tc, 1, length(r.tc) - 1)
WHERE suffix(r.tc, 'R')
"""

CATALOG_QUALITY_REPORT_SQL = """
SELECT fiscal_year, tc,
  (description IS NULL OR comment IS NULL OR reference IS NULL OR budgetary_debits IS NULL
   OR budgetary_credits IS NULL OR proprietary_debits IS NULL OR proprietary_credits IS NULL
   OR memo_debits IS NULL OR memo_credits IS NULL) AS null_payload,
  substr(tc, 1, 1) NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H') AS outside_categories,
  coalesce(budgetary_debits, '') = '' AND coalesce(budgetary_credits, '') = ''
   AND coalesce(proprietary_debits, '') = '' AND coalesce(proprietary_credits, '') = ''
   AND coalesce(memo_debits, '') = '' AND coalesce(memo_credits, '') = '' AS no_accounts,
  coalesce(budgetary_debits, '') <> '' OR coalesce(budgetary_credits, '') <> '' AS budgetary_side,
  coalesce(proprietary_debits, '') <> '' OR coalesce(proprietary_credits, '') <> '' AS proprietary_side,
  suffix(tc, 'R') AS is_reversal
FROM tc_catalog
"""

EDITION_DIFF_SQL = """
WITH years AS (SELECT fiscal_year, lag(fiscal_year) OVER (ORDER BY fiscal_year) AS prev_year
               FROM (SELECT DISTINCT fiscal_year FROM tc_catalog)),
pairs AS (SELECT * FROM years WHERE prev_year IS NOT NULL),
n AS (SELECT c.*, p.prev_year FROM tc_catalog c JOIN pairs p USING (fiscal_year)),
o AS (SELECT c.*, p.fiscal_year AS next_year FROM tc_catalog c JOIN pairs p ON c.fiscal_year = p.prev_year),
j AS (
  SELECT coalesce(n.fiscal_year, o.next_year) AS fiscal_year, coalesce(n.prev_year, o.fiscal_year) AS prev_year,
         coalesce(n.tc, o.tc) AS tc, n.tc IS NOT NULL AS in_new, o.tc IS NOT NULL AS in_old,
         list_filter([
           CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END,
           CASE WHEN n.comment IS DISTINCT FROM o.comment THEN 'comment' END,
           CASE WHEN n.reference IS DISTINCT FROM o.reference THEN 'reference' END,
           CASE WHEN n.budgetary_debits IS DISTINCT FROM o.budgetary_debits THEN 'budgetary_debits' END,
           CASE WHEN n.budgetary_credits IS DISTINCT FROM o.budgetary_credits THEN 'budgetary_credits' END,
           CASE WHEN n.proprietary_debits IS DISTINCT FROM o.proprietary_debits THEN 'proprietary_debits' END,
           CASE WHEN n.proprietary_credits IS DISTINCT FROM o.proprietary_credits THEN 'proprietary_credits' END,
           CASE WHEN n.memo_debits IS DISTINCT FROM o.memo_debits THEN 'memo_debits' END,
           CASE WHEN n.memo_credits IS DISTINCT FROM o.memo_credits THEN 'memo_credits' END], lambda x: x IS NOT NULL) AS diffs
  FROM n FULL OUTER JOIN o ON n.fiscal_year = o.next_year AND n.tc = o.tc)
SELECT fiscal_year, prev_year, tc,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diffs) > 0
"""

ACCOUNT_CODE_INDEX_SQL = """
WITH cells AS (
  SELECT fiscal_year, tc, tc_pos, 'budgetary' AS ledger, 'debit' AS side, budgetary_debits AS cell FROM tc_catalog
  UNION ALL SELECT fiscal_year, tc, tc_pos, 'budgetary', 'credit', budgetary_credits FROM tc_catalog
  UNION ALL SELECT fiscal_year, tc, tc_pos, 'proprietary', 'debit', proprietary_debits FROM tc_catalog
  UNION ALL SELECT fiscal_year, tc, tc_pos, 'proprietary', 'credit', proprietary_credits FROM tc_catalog
  UNION ALL SELECT fiscal_year, tc, tc_pos, 'memo', 'debit', memo_debits FROM tc_catalog
  UNION ALL SELECT fiscal_year, tc, tc_pos, 'memo', 'credit', memo_credits FROM tc_catalog),
acc AS (
  SELECT DISTINCT fiscal_year, tc, tc_pos, ledger, side, unnest(regexp_extract_all(cell, '[0-9]+')) AS account
  FROM cells WHERE cell IS NOT NULL)
SELECT fiscal_year, account, ledger, side, list(tc ORDER BY tc_pos) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM acc GROUP BY ALL
"""
