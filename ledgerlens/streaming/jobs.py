"""Structured Streaming jobs over arriving journal-entry lines and lookup requests.

Every job reads a file stream and stores what each micro-batch yields as a part of its tables (see
``part_table``). The stream's checkpoint lies beside the tables, so a job started again with the
same ``out_dir`` goes on where it stopped. Only lines that arrive are analysed; the state of the whole
table is settled when it is read. Static inputs (upload batches, the catalog) are read once per job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analysis import literal_categories, prepare_lines, result_columns, signature_results
from ..operators.catalog import newest_year
from ..operators.entries import classify_current
from ..plans.batches import RESULT_COLUMNS, analyze_batches
from ..plans.lookups import PAIR_COLUMNS, answer_requests, logged_requests
from ..schema import CATEGORY_LETTERS
from ..session import settle, shared_folder
from ..sources.tables import read_catalog, read_upload_batches
from .part_table import latest_rows, read_parts, write_part

LINE_KEY = ["batch_id", "line_no"]
# A later load supersedes an earlier one; of loads of the same time the later table's counts.
LOAD_ORDER = ["loaded_at", "_table"]
COUNTS = ["n_lines", "n_exact", "n_close", "n_unmatched", "n_concern"]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's tables and checkpoint, in the folder that all executors share."""
    return f"{shared_folder(spark)}/streams/{name}-{uuid.uuid4().hex}"


def _table_stream(spark: SparkSession, data_dir: str, tables: tuple[str, ...], max_files: int | None) -> DataFrame:
    """The rows of one or more tables with equal columns as one stream; ``_table`` numbers the tables."""
    stream = None
    for number, name in enumerate(tables):
        root = data_dir.rstrip("/")
        reader = spark.readStream.schema(spark.read.parquet(f"{root}/{name}.parquet").schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        rows = reader.parquet(f"{root}/{name}*.parquet").withColumn("_table", F.lit(number))
        stream = rows if stream is None else stream.unionByName(rows)
    return stream


def _run(stream: DataFrame, handler, out_dir: str) -> None:
    """Process what has arrived and is not yet in the tables under ``out_dir``, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


# --- Loaded lines -----------------------------------------------------------------------------


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, tables: tuple[str, ...] = ("entry_lines",),
                  max_files: int | None = None) -> str:
    """Store arriving loads, sound and quarantined ones in folders of their own; returns the path."""
    batches = read_upload_batches(spark, data_dir)
    path = f"{out_dir.rstrip('/')}/loads"

    def handle(rows: DataFrame, part: int) -> None:
        loads = classify_current(latest_rows(rows, LINE_KEY, LOAD_ORDER), batches)
        state = F.when(F.col("quarantine_reason").isNull(), "current").otherwise("quarantine")
        write_part(loads.withColumn("state", state), path, part, by="state")

    _run(_table_stream(spark, data_dir, tables, max_files), handle, out_dir.rstrip("/"))
    return path


def stored_lines(spark: SparkSession, path: str, state: str) -> DataFrame:
    """The lines whose latest load is ``current`` or in ``quarantine``."""
    settled = latest_rows(read_parts(spark, path), LINE_KEY, LOAD_ORDER)
    return settled.where(F.col("state") == state).drop("_table", "state")


def streaming_entries_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over all loaded lines and return the current lines."""
    path = ingest_stream(spark, data_dir, out_dir or work_dir(spark, "entries_ingest"))
    return stored_lines(spark, path, "current").drop("quarantine_reason")


def streaming_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest over stored and newly arrived loads; return the lines now in quarantine."""
    tables = ("entry_lines", "entry_arrivals")
    path = ingest_stream(spark, data_dir, out_dir or work_dir(spark, "quarantine"), tables)
    return stored_lines(spark, path, "quarantine").withColumnRenamed("quarantine_reason", "reason")


# --- Analysis ---------------------------------------------------------------------------------


def concern_counts_of(results: DataFrame) -> DataFrame:
    """Daily counts per entity by match type and concern, from analysis results."""
    mt = F.col("match_type")
    return results.groupBy("entity_id", F.col("posted_on").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(mt == "Exact Matches").alias("n_exact"),
        F.count_if(mt == "Close Matches").alias("n_close"),
        F.count_if(mt.isNull()).alias("n_unmatched"),
        F.count_if(F.col("potential_concern") != "").alias("n_concern"),
    )


def _standing(results: DataFrame) -> DataFrame:
    return latest_rows(results, LINE_KEY, LOAD_ORDER).where(F.col("state") == "current")


def analysis_stream(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None,
                    counts: bool = False) -> dict[str, str]:
    """Analyse arriving lines and store their results; quarantined lines are stored apart.

    With ``counts`` each micro-batch also stores by how much it changes the daily counts: the counts
    of the lines it carries as they stand after it, less those before it.
    """
    root = out_dir.rstrip("/")
    paths = {"results": f"{root}/results", "counts": f"{root}/counts"}
    batches = read_upload_batches(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    columns = [*RESULT_COLUMNS, "posted_on", *LOAD_ORDER]

    def handle(rows: DataFrame, part: int) -> None:
        loads = classify_current(latest_rows(rows, LINE_KEY, LOAD_ORDER), batches)
        sound = loads.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
        results = analyze_batches(sound, batches, catalog, F.lit(newest_year(catalog)), loads=rows).select(*columns)
        held = loads.where(F.col("quarantine_reason").isNotNull())
        held = held.select(*[c for c in columns if c in held.columns], "quarantine_reason")
        both = results.withColumn("state", F.lit("current")).unionByName(
            held.withColumn("state", F.lit("quarantine")), allowMissingColumns=True)
        write_part(both, paths["results"], part, by="state")
        if not counts:
            return
        counted = [*LINE_KEY, *LOAD_ORDER, "state", "entity_id", "posted_on", "match_type", "potential_concern"]
        arrived = read_parts(spark, f"{paths['results']}/part_no={part}").select(*counted)
        earlier = read_parts(spark, paths["results"], before=part).select(*counted)
        before = earlier.join(arrived.select(*LINE_KEY), LINE_KEY, "left_semi")
        less = [(-F.col(c)).alias(c) for c in COUNTS]
        change = concern_counts_of(_standing(before.unionByName(arrived.select(*before.columns)))).unionByName(
            concern_counts_of(_standing(before)).select("entity_id", "day", *less))
        write_part(change, paths["counts"], part)

    _run(_table_stream(spark, data_dir, ("entry_lines",), max_files), handle, root)
    return paths


def stored_results(spark: SparkSession, path: str) -> DataFrame:
    """The results of the current lines."""
    return _standing(read_parts(spark, path)).select(*RESULT_COLUMNS)


def stored_counts(spark: SparkSession, path: str) -> DataFrame:
    """The daily counts, summed over all changes."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in COUNTS]
    return read_parts(spark, path).groupBy("entity_id", "day").agg(*sums).where(F.col("n_lines") > 0)


def streaming_batch_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the analysis stream over all loaded lines and return the results table."""
    return stored_results(spark, analysis_stream(spark, data_dir, out_dir or work_dir(spark, "analysis"))["results"])


def streaming_concern_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the analysis stream with its running counts and return the counts."""
    paths = analysis_stream(spark, data_dir, out_dir or work_dir(spark, "concern_counts"), counts=True)
    return stored_counts(spark, paths["counts"])


# --- Lookups and signatures -------------------------------------------------------------------


def streaming_lookup_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Answer logged lookup requests as they arrive; the answers of each request are stored once."""
    root = (out_dir or work_dir(spark, "lookups")).rstrip("/")
    catalog = read_catalog(spark, data_dir)

    def handle(rows: DataFrame, part: int) -> None:
        answers = answer_requests(logged_requests(rows), catalog, ["request_id"])
        write_part(answers.select("request_id", *PAIR_COLUMNS), f"{root}/answers", part)

    _run(_table_stream(spark, data_dir, ("lookup_requests",), max_files), handle, root)
    return read_parts(spark, f"{root}/answers")


def incremental_signature_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """A stored table of results per distinct signature, matching only signatures not seen before.

    Signatures whose results come from another edition than the newest count as not seen, so a new
    edition is matched with all of them. When each signature was first loaded is kept apart.
    """
    root = (out_dir or work_dir(spark, "signatures")).rstrip("/")
    catalog = read_catalog(spark, data_dir)
    key = ["debit_terms", "credit_terms"]
    cats = literal_categories(CATEGORY_LETTERS)

    def results_for(signatures: DataFrame, year: int) -> DataFrame:
        prepared = signatures.select(F.lit(year).alias("_sig_year"), cats.alias("_sig_categories"),
                                     F.col("debit_terms").alias("sig_debits"), F.col("credit_terms").alias("sig_credits"))
        found = signature_results(prepared, catalog).drop("fiscal_year", "categories")
        out = signatures.join(found, key, "left").withColumn("starts_with_4", F.lit(False)).withColumns(result_columns())
        return out.select(*key, F.struct(F.lit(year).alias("edition_year"), "matching_tcs", "match_type",
                                         F.coalesce("two_ledger", F.lit(False)).alias("two_ledger")).alias("result"))

    def handle(rows: DataFrame, part: int) -> None:
        year = newest_year(catalog)
        lines = prepare_lines(rows, F.lit(year), cats)
        arrived = settle(lines.groupBy(F.col("sig_debits").alias("debit_terms"), F.col("sig_credits").alias("credit_terms"))
                         .agg(F.min("loaded_at").alias("first_loaded_at")))
        wanted = arrived.select(*key)
        earlier = read_parts(spark, f"{root}/signatures", before=part)
        if earlier is not None:
            known = earlier.where(F.col("result.edition_year") == year).select(*key)
            wanted = wanted.unionByName(earlier.select(*key)).distinct().join(known, key, "left_anti")
        write_part(results_for(wanted, year), f"{root}/signatures", part)
        write_part(arrived, f"{root}/times", part)

    _run(_table_stream(spark, data_dir, ("entry_lines",), max_files), handle, root)
    # A new edition is matched at the next start, whether or not lines have arrived.
    year, stored = newest_year(catalog), read_parts(spark, f"{root}/signatures")
    known = stored.where(F.col("result.edition_year") == year).select(*key)
    stale = settle(stored.select(*key).distinct().join(known, key, "left_anti"))
    if not stale.isEmpty():
        write_part(results_for(stale, year), f"{root}/signatures", -year)
    results = read_parts(spark, f"{root}/signatures").groupBy(*key).agg(F.max("result").alias("result"))
    times = read_parts(spark, f"{root}/times").groupBy(*key).agg(F.min("first_loaded_at").alias("first_loaded_at"))
    return results.join(times, key).select(*key, "result.matching_tcs", "result.match_type", "result.two_ledger", "first_loaded_at")
