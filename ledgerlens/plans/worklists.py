"""Lists of what people still have to mend: missing halves of transactions, and mistyped accounts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accounts import all_cell_accounts
from ..operators.analysis import analyze_lines, categories_or_default, signature_results
from ..operators.catalog import budgetary_side, newest_year, proprietary_side
from ..operators.entries import entries_ingest_split, normalize_accounts, with_signature
from ..schema import CLOSE_MATCHES, EXACT_MATCHES, SLOT_WIDTH, SLOTS
from ..session import settle_if_shared
from ..sources.tables import read_catalog, read_entry_lines, read_upload_batches
from .batches import LINE_COLUMNS, batch_analysis


def _any_slot(first_digits: str) -> Column:
    return reduce(or_, [F.substring(s, 1, 1).isin(*first_digits) for s in SLOTS])


def missing_halves(results: DataFrame, edition: DataFrame) -> DataFrame:
    """Lines that post one ledger's half of a code they match exactly, with the accounts of the other half.

    ``n_counterparts`` counts the lines of the same file that post just that other half. Halves are counted
    by file, code and ledger, so lines never meet each other.
    """
    budgetary, proprietary = _any_slot("4"), _any_slot("123567")
    half = results.where((F.col("match_type") == EXACT_MATCHES) & (budgetary != proprietary)).select(
        "batch_id", "line_no", F.when(budgetary, F.lit("proprietary")).otherwise(F.lit("budgetary")).alias("missing_ledger"),
        F.explode(F.split("matching_tcs", ", ")).alias("tc"))
    cell = lambda side: F.when(F.col("missing_ledger") == "budgetary", F.col(f"budgetary_{side}")).otherwise(F.col(f"proprietary_{side}"))
    both = edition.where(budgetary_side() & proprietary_side())
    named = half.join(both.select("tc", *[f"{ledger}_{side}" for ledger in ("budgetary", "proprietary") for side in ("debits", "credits")]), "tc")
    posted = named.groupBy("batch_id", "tc", "missing_ledger").agg(F.count(F.lit(1)).alias("n_counterparts")).withColumn(
        "missing_ledger", F.when(F.col("missing_ledger") == "budgetary", F.lit("proprietary")).otherwise(F.lit("budgetary")))
    return named.join(posted, ["batch_id", "tc", "missing_ledger"], "left").select(
        "batch_id", "line_no", "tc", "missing_ledger", cell("debits").alias("missing_debits"), cell("credits").alias("missing_credits"),
        F.coalesce("n_counterparts", F.lit(0)).alias("n_counterparts"))


def missing_half_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each line with half a transaction: the other half's accounts, and how many lines of the file post it."""
    catalog = read_catalog(spark, data_dir)
    edition = catalog.where(F.col("fiscal_year") == newest_year(catalog))
    return missing_halves(batch_analysis(spark, data_dir), edition)


def _masked(account: str) -> Column:
    """An account as often as it has digits, each time with one digit left open."""
    position = F.sequence(F.lit(1), F.lit(SLOT_WIDTH))
    return F.transform(position, lambda p: F.concat(F.substring(F.col(account), F.lit(1), p - 1), F.lit("_"), F.substring(F.col(account), p + 1, F.lit(SLOT_WIDTH))))


#: Lines that are equal in these have the same matches and the same repairs.
ALIKE = [*SLOTS, "_sig_year", "_sig_categories"]


def repairs(analyzed: DataFrame, catalog: DataFrame, year: int) -> DataFrame:
    """One-digit corrections of a slot that give analysed slots exact matches, once for all lines that are ``ALIKE``.

    Typed and listed accounts meet in an index of accounts with one digit left open, so each is only compared with
    those it differs from in that digit.
    """
    digits = f"^[0-9]{{{SLOT_WIDTH}}}$"
    listed = (catalog.where(F.col("fiscal_year") == year).select(F.explode(all_cell_accounts()).alias("new_account")).distinct()
              .where(F.col("new_account").rlike(digits)).select("new_account", F.explode(_masked("new_account")).alias("open")))
    unsettled = analyzed.where(F.col("match_type").isNull() | (F.col("match_type") == CLOSE_MATCHES))
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(s).alias("old_account")) for s in SLOTS])
    typed = settle_if_shared(unsettled.select(*ALIKE).distinct()).select("*", F.inline(slots)).where(F.col("old_account").rlike(digits))
    tried = typed.select("*", F.explode(_masked("old_account")).alias("open")).join(listed, "open").where(
        ~F.array_contains(F.array(*SLOTS), F.col("new_account"))).drop("open")
    before = {f"_{s}": F.col(s) for s in SLOTS}
    changed = {s: F.when(F.col("slot") == s, F.col("new_account")).otherwise(F.col(s)) for s in SLOTS}
    prepared = with_signature(tried.withColumns(before).withColumns(changed))
    exact = signature_results(prepared, catalog, depth=0).where("tier = 'exact'").select(
        F.col("fiscal_year").alias("_sig_year"), F.col("categories").alias("_sig_categories"), F.col("debit_terms").alias("sig_debits"),
        F.col("credit_terms").alias("sig_credits"), F.col("code_list").alias("matching_tcs"))
    return prepared.join(exact, ["_sig_year", "_sig_categories", "sig_debits", "sig_credits"]).select(
        *[F.col(f"_{s}").alias(s) for s in SLOTS], "_sig_year", "_sig_categories", "slot", "old_account", "new_account", "matching_tcs")


def account_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lines without an exact match: every one-digit correction of an account that would give them one.

    Slots are analysed and repaired once for each set of categories they were loaded with. The current lines are only
    settled to look up their repairs.
    """
    catalog, batches = read_catalog(spark, data_dir), read_upload_batches(spark, data_dir)
    year = newest_year(catalog)
    selected = batches.select("batch_id", categories_or_default(F.col("categories")).alias("_categories"))
    loads = read_entry_lines(spark, data_dir).select(*LINE_COLUMNS)
    slots = loads.join(selected, "batch_id").select(*SLOTS, "_categories").distinct()
    mended = repairs(analyze_lines(slots, catalog, F.lit(year), F.col("_categories")), catalog, year)
    accepted, _ = entries_ingest_split(loads, batches)
    lines = normalize_accounts(accepted.join(selected, "batch_id")).withColumns({"_sig_year": F.lit(year), "_sig_categories": F.col("_categories")})
    return lines.select("batch_id", "line_no", *ALIKE).join(mended.hint("shuffle_hash"), ALIKE).select(
        "batch_id", "line_no", "slot", "old_account", "new_account", "matching_tcs")
