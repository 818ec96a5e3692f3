"""Analysis of journal entries that a file spreads over several lines."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analysis import categories_or_default, join_signature, result_columns, signature_results
from ..operators.catalog import newest_year
from ..operators.entries import entries_ingest_split, normalize_accounts, with_later_loads
from ..schema import CATALOG_COLUMNS, CREDIT_SLOTS, DEBIT_SLOTS, DEFAULT_DEPTH, NO_MATCHES, SLOTS
from ..session import shared_folder
from ..sources.tables import read_catalog, read_entry_lines, read_split_lines, read_upload_batches

# Line columns that entries are made of.
LINE_COLUMNS = ["batch_id", "line_no", "entry_ref", *SLOTS, "loaded_at"]


def joined_entries(lines: DataFrame) -> DataFrame:
    """One row for each entry, with the accounts that are left on each side after netting over all its lines.

    Lines of one file with the same reference form an entry; a line without one is an entry of its own. Each
    account is counted up for a debit and down for a credit. Lines are brought together by entry before their slots are
    taken apart, so each travels once, as one row. Sums are taken by account first, so a reference that very many
    lines share takes up no more memory than its accounts.
    """
    one = lambda slot, sign: F.struct(F.col(slot).alias("account"), F.lit(sign).alias("sign"))
    slots = [one(s, 1) for s in DEBIT_SLOTS] + [one(s, -1) for s in CREDIT_SLOTS]
    line = F.struct(F.lit("").alias("account"), F.lit(0).alias("sign"))  # counts the line itself
    posted = F.concat(F.filter(F.array(*slots), lambda x: x["account"] != ""), F.array(line))
    alone = F.when(F.col("entry_ref").isNull(), F.col("line_no"))
    entry = ["batch_id", "entry_ref", "_alone"]
    together = normalize_accounts(lines).select("batch_id", "entry_ref", alone.alias("_alone"), "line_no", *SLOTS).repartition(*entry)
    sums = (together.select(*entry, "line_no", F.inline(posted))
            .groupBy(*entry, "account").agg(F.sum("sign").alias("net"), F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n")))
    side = lambda left: F.array_sort(F.collect_list(F.when(left, F.col("account"))))
    whole = F.col("account") == ""
    return sums.groupBy(*entry).agg(
        F.min(F.when(whole, F.col("first"))).alias("first_line_no"), F.max(F.when(whole, F.col("n"))).alias("n_lines"),
        side(F.col("net") > 0).alias("sig_debits"), side(F.col("net") < 0).alias("sig_credits"),
        F.bool_or(F.col("account").startswith("4")).alias("starts_with_4")).drop("_alone")


def analyze_joint_entries(accepted: DataFrame, batches: DataFrame, catalog: DataFrame, edition_year: Column, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Entries joined from ``accepted`` lines, matched with all their terms in their file's categories."""
    selected = batches.select("batch_id", categories_or_default(F.col("categories")).alias("_sig_categories"))
    prepared = joined_entries(accepted).join(selected, "batch_id").withColumn("_sig_year", edition_year.cast("int"))
    emptied = (F.size("sig_debits") == 0) & (F.size("sig_credits") == 0)
    found = signature_results(prepared.where(~emptied), catalog, depth, n_terms=None)
    out = join_signature(prepared, found).withColumns(result_columns())
    return out.withColumns({c: F.when(emptied, F.lit(NO_MATCHES)).otherwise(F.col(c)) for c in ("matching_tcs", "match_type")})


ENTRY_COLUMNS = ["batch_id", "first_line_no", "entry_ref", "n_lines", "matching_tcs", "match_type", "potential_concern"]


def joint_entry_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each uploaded file's entries with their codes, match type and possibly missing half, joined from all their lines."""
    catalog, batches = read_catalog(spark, data_dir), read_upload_batches(spark, data_dir)
    accepted, _ = entries_ingest_split(read_entry_lines(spark, data_dir).select(*LINE_COLUMNS), batches)
    out = analyze_joint_entries(accepted, batches, catalog, F.lit(newest_year(catalog)))
    return out.select(*ENTRY_COLUMNS)


def codes_of_entries(entries: DataFrame, edition: DataFrame) -> DataFrame:
    """The catalog rows of the codes that each file's entries cite, with the number of entries behind each.

    Entries with the same list of codes are counted before the lists are taken apart.
    """
    lists = (entries.where(F.col("matching_tcs") != NO_MATCHES).groupBy("batch_id", "matching_tcs").agg(F.count(F.lit(1)).alias("n")))
    cited = lists.select("batch_id", "n", F.explode(F.split("matching_tcs", ", ")).alias("tc")).groupBy("batch_id", "tc").agg(F.sum("n").alias("n_entries"))
    return cited.join(edition.select(*CATALOG_COLUMNS), "tc").select("batch_id", *CATALOG_COLUMNS, "n_entries")


def write_joint_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write each file's entries, and the codes that they cite, as two tables in the new folder ``out_dir``.

    Lines of ``entry_lines`` and ``split_lines`` are taken together, so an entry may have lines in both.
    """
    catalog, batches = read_catalog(spark, data_dir), read_upload_batches(spark, data_dir)
    year = F.lit(newest_year(catalog))
    lines = with_later_loads(read_entry_lines(spark, data_dir).select(*LINE_COLUMNS), read_split_lines(spark, data_dir))
    accepted, _ = entries_ingest_split(lines, batches)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("entries", "cited_codes")}
    analyze_joint_entries(accepted, batches, catalog, year).select(*ENTRY_COLUMNS).write.parquet(paths["entries"])
    codes_of_entries(spark.read.parquet(paths["entries"]), catalog.where(F.col("fiscal_year") == year)).write.parquet(paths["cited_codes"])
    return paths


def joint_entry_analysis_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each uploaded file, the codes that its entries cite when joined from all their lines, as written."""
    out = out_dir or f"{shared_folder(spark)}/joint-report-{uuid.uuid4().hex}"
    return spark.read.parquet(write_joint_report(spark, data_dir, out)["cited_codes"])
