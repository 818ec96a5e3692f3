"""Batch analysis of uploaded journal-entry files, and its written results.

Each upload's current, non-quarantined lines are analysed with that upload's selected
categories against the newest edition. Results and each file's cited codes are written as
Parquet tables partitioned by upload day with dynamic partition overwrite: a rerun of some
batches replaces exactly their rows, and a job restarted after a failure rewrites the same
partitions, so no row is lost or written twice. The tables hold results only and can be read as they are.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.dates import utc_date
from ..operators.analysis import analyze_lines, categories_or_default
from ..operators.catalog import newest_year
from ..operators.entries import entries_ingest_split
from ..schema import CATALOG_COLUMNS, DEFAULT_DEPTH, NO_MATCHES, SLOTS
from ..session import settle, shared_folder
from ..sources.tables import read_catalog, read_entry_lines, read_upload_batches

# Line columns the analysis needs; the wide free-text columns are left in storage.
LINE_COLUMNS = ["batch_id", "line_no", "entity_id", "entry_ref", *SLOTS, "posted_on", "loaded_at"]

# The folder of rows without an upload day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

RESULT_COLUMNS = [
    "batch_id", "line_no", "entity_id", "entry_ref", *SLOTS,
    "matching_tcs", "match_type", "potential_concern", "edition_year",
]


def analyze_batches(
    accepted: DataFrame,
    batches: DataFrame,
    catalog: DataFrame,
    edition_year: Column,
    depth: int = DEFAULT_DEPTH,
    netting: bool = False,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Accepted current lines analysed with their batch's categories against ``edition_year``.

    ``loads`` are the stored rows that ``accepted`` was settled from, to read signatures from without settling them again.

    Returns every analysis column (including n_codes, best_level and the line's posted_on and
    loaded_at) so that reports can be derived without recomputing the matching.
    """
    cats = batches.select("batch_id", categories_or_default(F.col("categories")).alias("_batch_categories"), "uploaded_at")
    lines = accepted.join(cats, "batch_id", "inner")
    loads = None if loads is None else loads.select("batch_id", *SLOTS).join(cats, "batch_id")
    out = analyze_lines(lines, catalog, edition_year, F.col("_batch_categories"), depth, netting, loads)
    return out.withColumn("edition_year", edition_year.cast("int"))


def batch_analysis_full(spark: SparkSession, data_dir: str, netting: bool = False, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Batch analysis with all analysis columns, from the stored tables.

    Reports that need few columns of the lines name them in ``columns``. Keys, load times and slots are always there; other
    columns stay in storage, since all columns of a line are sorted and shuffled with it to find its latest load.
    """
    catalog = read_catalog(spark, data_dir)
    batches = read_upload_batches(spark, data_dir)
    needed = LINE_COLUMNS if columns is None else ["batch_id", "line_no", *columns, *SLOTS, "loaded_at"]
    lines = read_entry_lines(spark, data_dir).select(*needed)
    accepted, _ = entries_ingest_split(lines, batches)
    return analyze_batches(accepted, batches, catalog, F.lit(newest_year(catalog)), netting=netting, loads=lines)


def batch_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current line: normalised slots, codes, match type, concern, edition year."""
    return batch_analysis_full(spark, data_dir).select(*RESULT_COLUMNS)


def netted_batch_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch analysis with shared accounts netted in full; lines that cancel out report 'No Matches'."""
    return batch_analysis_full(spark, data_dir, netting=True).select(*RESULT_COLUMNS)


def cited_pairs(results: DataFrame) -> DataFrame:
    """Each (batch_id, tc) named by a line of the batch, once."""
    lists = results.where(F.col("matching_tcs") != NO_MATCHES).select("batch_id", "matching_tcs").distinct()
    return lists.select("batch_id", F.explode(F.split("matching_tcs", ", ")).alias("tc")).distinct()


def cited_codes(results: DataFrame, catalog: DataFrame, edition_year: Column) -> DataFrame:
    """Per (batch_id, tc) named by a line of the batch: the code's full catalog row."""
    edition = catalog.where(F.col("fiscal_year") == edition_year).select(*CATALOG_COLUMNS)
    return cited_pairs(results).join(edition, "tc", "inner").select("batch_id", *CATALOG_COLUMNS)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uploaded file, the catalog rows of the codes its analysed lines cite."""
    catalog = read_catalog(spark, data_dir)
    return cited_codes(batch_analysis(spark, data_dir), catalog, F.lit(newest_year(catalog)))


def _by_day(rows: DataFrame) -> DataFrame:
    """Bring the rows of an upload day together, so that a day is written as few files; large days are split."""
    return rows.hint("rebalance", "upload_day")


def _of_days(days: list[date | None]) -> Column:
    """True for the rows of these upload days; Spark then reads only their folders."""
    dated = F.col("upload_day").isin([day for day in days if day is not None])
    return F.coalesce(dated, F.lit(False)) | F.col("upload_day").isNull() if None in days else dated


def _files_by_day(stored: DataFrame | None, days: list[date | None]) -> dict[str, str]:
    """The files that a written table holds of the given upload days, each with the folder of its day."""
    folders = {f"upload_day={NO_DAY if day is None else day.isoformat()}" for day in days}
    files = [] if stored is None else stored.inputFiles()
    return {f: folder for f in files if (folder := f.split("/")[-2]) in folders}


def _replace_days(rows: DataFrame, path: str, days: list[date | None], rerun: list[int] | None) -> None:
    """Replace what the table at ``path`` holds of the given upload days by ``rows``.

    With ``rerun`` other batches of these days keep the rows that they have. A partition overwrite only touches
    days that it has rows for: a day whose files are still there afterwards has no rows left and gets an empty file.
    """
    spark = rows.sparkSession
    stored = read_written(spark, path)
    if rerun is not None and stored is not None:
        kept = stored.where(_of_days(days) & ~F.col("batch_id").isin(rerun))
        rows = settle(rows.unionByName(kept.select(*rows.columns)))  # the files that this reads are replaced
    before = _files_by_day(stored, days)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upload_day").parquet(path)
    now = read_written(spark, path)
    emptied = {folder for f, folder in _files_by_day(now, days).items() if f in before}
    if now is None:  # a table without any rows can be read too
        emptied = {f"upload_day={NO_DAY}"}
    for folder in emptied:  # at most the days of the calendar
        rows.drop("upload_day").limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def write_batch_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    batch_ids: list[int] | None = None,
    catalog: DataFrame | None = None,
    netting: bool = False,
) -> dict[str, str]:
    """Analyse uploads and write results, cited codes and quarantined lines under ``out_dir``.

    With ``batch_ids`` only these batches are analysed and have their earlier rows replaced; all
    others keep theirs, those of the same upload day too. Each
    result row records the edition year it was computed with; ``catalog`` replaces the stored
    catalog (e.g. one merged with newly delivered files).
    """
    catalog = read_catalog(spark, data_dir) if catalog is None else catalog
    year = F.lit(newest_year(catalog))
    batches = read_upload_batches(spark, data_dir).withColumn("upload_day", utc_date(F.col("uploaded_at")))
    lines = read_entry_lines(spark, data_dir).select(*LINE_COLUMNS)
    if batch_ids is not None:
        batches = batches.where(F.col("batch_id").isin(list(batch_ids)))
        lines = lines.where(F.col("batch_id").isin(list(batch_ids)))
    accepted, quarantined = entries_ingest_split(lines, batches)
    of_day = batches.select("batch_id", "upload_day")
    root = out_dir.rstrip("/")
    paths = {name: f"{root}/{name}" for name in ("results", "cited_codes", "quarantine")}
    days = [r.upload_day for r in batches.select("upload_day").distinct().collect()]
    if batch_ids is None and None not in days:  # lines of unknown uploads have no day
        days.append(None)
    rerun = None if batch_ids is None else list(batch_ids)
    results = analyze_batches(accepted, batches, catalog, year, netting=netting, loads=lines).withColumn("upload_day", utc_date(F.col("uploaded_at")))
    _replace_days(_by_day(results.select(*RESULT_COLUMNS, "upload_day")), paths["results"], days, rerun)

    # Codes are cited by the written results, and get their long catalog rows last.
    written = read_written(spark, paths["results"]).where(_of_days(days))
    if rerun is not None:
        written = written.where(F.col("batch_id").isin(rerun))
    edition = catalog.where(F.col("fiscal_year") == year).select(*CATALOG_COLUMNS)
    codes = _by_day(cited_pairs(written).join(of_day, "batch_id")).join(F.broadcast(edition), "tc").select("batch_id", *CATALOG_COLUMNS, "upload_day")
    _replace_days(codes, paths["cited_codes"], days, rerun)
    _replace_days(_by_day(quarantined.join(of_day, "batch_id", "left")), paths["quarantine"], days, rerun)
    return paths


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A table written by ``write_batch_analysis``; None if there is none yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.withColumn("upload_day", F.col("upload_day").cast("date"))


def cited_codes_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cited codes as written by upload day, after two single uploads have been run again."""
    out = out_dir or f"{shared_folder(spark)}/batches-{uuid.uuid4().hex}"
    paths = write_batch_analysis(spark, data_dir, out)
    ends = read_upload_batches(spark, data_dir).agg(F.min("batch_id"), F.max("batch_id")).first()
    write_batch_analysis(spark, data_dir, out, batch_ids=[b for b in ends if b is not None])
    codes = read_written(spark, paths["cited_codes"])
    return codes.select(F.col("upload_day").alias("uploaded_on"), "batch_id", *CATALOG_COLUMNS)
