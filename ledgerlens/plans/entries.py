"""Jobs over journal-entry lines that do not need the catalog, or only its account numbers:
slot reading, offsetting, signatures, ingest quality and reload history."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.accounts import all_cell_accounts, normalize_slot
from ..functions.dates import month_start, utc_date
from ..operators.analysis import SIG_KEY, literal_categories, prepare_lines, signatures_of
from ..operators.catalog import newest_year
from ..operators.entries import (
    classify_current,
    current_lines,
    entries_ingest_split,
    entries_scan as scan_slots,
    normalize_accounts as normalize,
    with_offset_terms,
    with_signature,
)
from ..operators.matching import join_rules, level_rows, prepare_catalog, rules_of, split_requests, spread_requests
from ..operators.term_index import code_bitmaps, level_names, numbered
from ..schema import CATEGORY_LETTERS, NO_MATCHES, SLOTS
from ..sources.tables import read_catalog, read_entry_lines, read_upload_batches

LINE_ID = ["batch_id", "line_no", "loaded_at"]


def entries_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_entry_lines(spark, data_dir)
    return scan_slots(lines).select(*LINE_ID, "entry_ref", *SLOTS)


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(read_entry_lines(spark, data_dir)).select(*LINE_ID, *SLOTS)


def offset_common_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = normalize(read_entry_lines(spark, data_dir))
    return with_offset_terms(norm).select(*LINE_ID, "debit_terms", "credit_terms")


def net_common_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = normalize(read_entry_lines(spark, data_dir))
    return with_offset_terms(norm, netting=True).select(*LINE_ID, "debit_terms", "credit_terms")


def fully_offset_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that netting empties on both sides report 'No Matches' instead of being matched."""
    netted = with_offset_terms(normalize(read_entry_lines(spark, data_dir)), netting=True)
    full = (F.size("debit_terms") + F.size("credit_terms")) == 0
    label = F.when(full, F.lit(NO_MATCHES))
    return netted.select(*LINE_ID, full.alias("fully_offset"), label.alias("matching_tcs"), label.alias("match_type"))


def signature_lines(lines: DataFrame) -> DataFrame:
    """Lines with their signature (sig_debits, sig_credits) from the normalised slots."""
    return with_signature(normalize(lines))


def entry_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    sig = signature_lines(read_entry_lines(spark, data_dir))
    return sig.groupBy(F.col("sig_debits").alias("debit_terms"), F.col("sig_credits").alias("credit_terms")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("entity_id").alias("n_entities")
    )


def approx_distinct_signatures(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per entity and for the whole table (entity_id NULL): HyperLogLog++ signature estimate."""
    sig = signature_lines(read_entry_lines(spark, data_dir))
    key = F.xxhash64("sig_debits", "sig_credits")
    out = sig.rollup("entity_id").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_signatures"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return out.select("entity_id", "approx_signatures", "n_lines")


def approx_top_accounts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """(side, account) values on more than ``share`` of all lines, with their line counts.

    Counts are exact partial-aggregated sums (the distinct account values are few, so the
    aggregation state per partition is small); they meet any approximation bound.
    """
    from ..operators.audit import side_values

    lines = normalize(read_entry_lines(spark, data_dir))
    vals = side_values(lines, [])
    counts = vals.groupBy("side", "account").agg(F.count(F.lit(1)).alias("n"))
    total = lines.agg(F.count(F.lit(1)).alias("_total"))
    j = counts.join(F.broadcast(total), F.col("n") > F.col("_total") * F.lit(share))
    return j.select("side", "account", F.col("n").cast("double").alias("approx_lines"))


def entries_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = entries_ingest_split(read_entry_lines(spark, data_dir), read_upload_batches(spark, data_dir))
    return accepted


def write_entries_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the current-lines table (bucketed by batch) and the quarantined lines.

    The current table is rebuilt from all loads and replaced as a whole, which is an upsert by
    (batch_id, line_no): a rerun or a restart after a failure writes the same table.
    """
    accepted, quarantined = entries_ingest_split(read_entry_lines(spark, data_dir), read_upload_batches(spark, data_dir))
    root = out_dir.rstrip("/")
    paths = {"current": f"{root}/current", "quarantine": f"{root}/quarantine"}
    accepted.repartition("batch_id").sortWithinPartitions("batch_id", "line_no").write.mode("overwrite").parquet(
        paths["current"]
    )
    quarantined.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def entry_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_entry_lines(spark, data_dir)
    batches = read_upload_batches(spark, data_dir)
    # Raw rows: total, and rows identical to an earlier one.
    copies = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    raw = copies.groupBy("batch_id").agg(
        F.sum("_n").alias("n_rows"), F.sum(F.col("_n") - 1).alias("n_repeated")
    )
    loads = lines.select("batch_id", "line_no", "loaded_at").distinct()
    sup = loads.groupBy("batch_id", "line_no").agg((F.count(F.lit(1)) - 1).alias("_s")).groupBy("batch_id").agg(
        F.sum("_s").alias("n_superseded")
    )
    cur = classify_current(current_lines(lines), batches)
    norm = [normalize_slot(F.col(s)) for s in SLOTS]
    blank = reduce(lambda a, b: a & b, [n == "" for n in norm])
    non_numeric = reduce(or_, [(n != "") & n.rlike("[^0-9]") for n in norm])
    quality = cur.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(non_numeric).alias("n_non_numeric"),
        F.count_if(F.col("quarantine_reason") == "invalid_pattern").alias("n_invalid_pattern"),
    )
    out = batches.select("batch_id", "entity_id").join(raw, "batch_id", "left").join(sup, "batch_id", "left").join(
        quality, "batch_id", "left"
    )
    cols = ["n_rows", "n_repeated", "n_superseded", "n_lines", "n_blank", "n_non_numeric", "n_invalid_pattern"]
    return out.select("batch_id", "entity_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def entry_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_entry_lines(spark, data_dir).select("batch_id", "line_no", "loaded_at", *SLOTS).distinct()
    w = Window.partitionBy("batch_id", "line_no").orderBy("loaded_at")
    nxt = lines.select(
        "batch_id",
        "line_no",
        F.col("loaded_at").alias("loaded_at_old"),
        F.lead("loaded_at").over(w).alias("loaded_at_new"),
        *[F.col(s).alias("o_" + s) for s in SLOTS],
        *[F.lead(s).over(w).alias("n_" + s) for s in SLOTS],
    ).where(F.col("loaded_at_new").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col("o_" + s).eqNullSafe(F.col("n_" + s)), F.lit(s)) for s in SLOTS]),
        lambda x: x.isNotNull(),
    )
    return nxt.select("batch_id", "line_no", "loaded_at_old", "loaded_at_new", changed.alias("changed_slots")).where(
        F.size("changed_slots") > 0
    )


def duplicate_entry_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = signature_lines(current_lines(read_entry_lines(spark, data_dir)))
    return (
        cur.where(F.col("entry_ref").isNotNull())
        .groupBy("entity_id", "entry_ref")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.count_distinct("sig_debits", "sig_credits").alias("n_signatures"),
        )
        .where(F.col("n_lines") >= 2)
    )


def late_lines_report(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    cur = current_lines(read_entry_lines(spark, data_dir))
    load_day = utc_date(F.col("loaded_at"))
    lag = F.datediff(load_day, F.col("posted_on"))
    return cur.groupBy("entity_id", month_start(load_day).alias("load_month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(lag > days).alias("n_late"),
        F.count_if(F.col("posted_on").isNull()).alias("n_no_post_date"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    year = newest_year(catalog)
    known = (
        catalog.where(F.col("fiscal_year") == year)
        .select(F.explode(all_cell_accounts()).alias("account"))
        .distinct()
    )
    cur = normalize(current_lines(read_entry_lines(spark, data_dir)))
    vals = cur.select(
        "batch_id", "line_no", "entity_id", "loaded_at",
        F.explode(F.array_distinct(F.array(*[F.col(s) for s in SLOTS]))).alias("account"),
    ).where(F.col("account").rlike("^[0-9]{6}$"))
    unknown = vals.join(F.broadcast(known), "account", "left_anti")
    return unknown.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def deep_relaxation_level(spark: SparkSession, data_dir: str, max_level: int = 6) -> DataFrame:
    """Per signature: the fewest trailing characters to drop (0..max_level) before a code matches.

    Signatures of plain terms take all levels from one look-up in the term index; those with patterns
    are theta-joined to the catalog.
    """
    catalog = read_catalog(spark, data_dir)
    year = newest_year(catalog)
    prepared = prepare_lines(read_entry_lines(spark, data_dir), F.lit(year), literal_categories(CATEGORY_LETTERS))
    plain, patterns = split_requests(signatures_of(prepared), SIG_KEY)
    levels = range(max_level + 1)
    words = code_bitmaps(plain, numbered(prepare_catalog(catalog, with_text=False)), SIG_KEY, max_level)
    counts = words.groupBy(*SIG_KEY).agg(*[F.sum(F.bit_count(m)).alias(m) for m in level_names(max_level)])
    first = F.coalesce(*[F.when(F.col(m) > 0, F.struct(F.lit(i).alias("_level"), F.col(m).alias("_n"))) for i, m in enumerate(level_names(max_level))])
    rows = level_rows(spread_requests(patterns, SIG_KEY), SIG_KEY, F.array(*[F.lit(i) for i in levels]))
    matched = join_rules(rows, rules_of(catalog, with_text=False)).groupBy(*SIG_KEY, F.col("level").alias("_level")).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.select(*SIG_KEY, first.alias("_best")).unionByName(
        matched.groupBy(*SIG_KEY).agg(F.min(F.struct("_level", "_n")).alias("_best"))).select("debit_terms", "credit_terms", "_best.*")
    counts = prepared.groupBy(
        F.col("sig_debits").alias("debit_terms"), F.col("sig_credits").alias("credit_terms")
    ).agg(F.count(F.lit(1)).alias("n_lines"))
    j = counts.join(best, ["debit_terms", "credit_terms"], "left")
    return j.select(
        "debit_terms",
        "credit_terms",
        F.col("_level").alias("min_level"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("n_codes"),
        "n_lines",
    )


# Reference SQL (DuckDB dialect) for the jobs above whose result plain SQL states exactly;
# each reads the stored tables as views under their own names.
_MISSING = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', "
    "'-NaN', '-nan', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN'"
)


def _scan(c: str) -> str:
    return f"CASE WHEN {c} IN ({_MISSING}) THEN NULL ELSE {c} END AS {c}"


def _norm(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_MISSING}) THEN '' ELSE substr({c}, 1, 6) END AS {c}"


_SLOTS = ("debit1", "debit2", "debit3", "credit1", "credit2", "credit3")

ENTRIES_SCAN_SQL = (
    "SELECT batch_id, line_no, loaded_at, entry_ref, " + ", ".join(_scan(c) for c in _SLOTS) + " FROM entry_lines"
)

NORMALIZE_ACCOUNTS_SQL = "SELECT batch_id, line_no, loaded_at, " + ", ".join(_norm(c) for c in _SLOTS) + " FROM entry_lines"

ENTRY_RELOAD_CHANGES_SQL = """
WITH loads AS (SELECT DISTINCT batch_id, line_no, loaded_at, debit1, debit2, debit3, credit1, credit2, credit3
               FROM entry_lines),
pairs AS (
  SELECT batch_id, line_no, loaded_at AS loaded_at_old,
         lead(loaded_at) OVER w AS loaded_at_new,
         debit1 AS o1, lead(debit1) OVER w AS n1, debit2 AS o2, lead(debit2) OVER w AS n2,
         debit3 AS o3, lead(debit3) OVER w AS n3, credit1 AS o4, lead(credit1) OVER w AS n4,
         credit2 AS o5, lead(credit2) OVER w AS n5, credit3 AS o6, lead(credit3) OVER w AS n6
  FROM loads WINDOW w AS (PARTITION BY batch_id, line_no ORDER BY loaded_at)),
d AS (
  SELECT batch_id, line_no, loaded_at_old, loaded_at_new, list_filter([
    CASE WHEN o1 IS DISTINCT FROM n1 THEN 'debit1' END, CASE WHEN o2 IS DISTINCT FROM n2 THEN 'debit2' END,
    CASE WHEN o3 IS DISTINCT FROM n3 THEN 'debit3' END, CASE WHEN o4 IS DISTINCT FROM n4 THEN 'credit1' END,
    CASE WHEN o5 IS DISTINCT FROM n5 THEN 'credit2' END, CASE WHEN o6 IS DISTINCT FROM n6 THEN 'credit3' END],
    lambda x: x IS NOT NULL) AS changed_slots
  FROM pairs WHERE loaded_at_new IS NOT NULL)
SELECT * FROM d WHERE len(changed_slots) > 0
"""

LATE_LINES_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY loaded_at DESC) AS r
                 FROM entry_lines) WHERE r = 1),
d AS (SELECT entity_id, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, posted_on FROM cur)
SELECT entity_id, date_trunc('month', load_day)::DATE AS load_month, count(*) AS n_lines,
       count(*) FILTER (WHERE date_diff('day', posted_on, load_day) > 90) AS n_late,
       count(*) FILTER (WHERE posted_on IS NULL) AS n_no_post_date,
       CAST(max(date_diff('day', posted_on, load_day)) AS INTEGER) AS max_lag_days
FROM d GROUP BY ALL
"""
