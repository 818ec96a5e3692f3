"""Uploaded files as wholes: files handed in twice, and every version of a file's results."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.catalog import newest_year
from ..operators.entries import current_lines, normalize_accounts, slots_valid, with_later_loads
from ..schema import CLOSE_MATCHES, EXACT_MATCHES, SLOTS
from ..session import settle_if_shared, shared_folder
from ..sources.tables import read_catalog, read_entry_arrivals, read_entry_lines, read_upload_batches
from .batches import LINE_COLUMNS, RESULT_COLUMNS, analyze_batches

#: What two lines must have in common to be the same posting.
POSTING = ["entity_id", "entry_ref", *SLOTS, "amount", "posted_on"]


def repeated_files(lines: DataFrame) -> DataFrame:
    """Pairs of files that share more than half the lines of the smaller one.

    ``lines`` holds each line once. Equal lines of a file are counted first. If a file shares more than half its
    lines with another, then it can't be that all its rarest lines, up to half of the file, are missing there. So only
    these lines look for partners, and a file whose lines are mostly its own is never compared with any.
    How rare a line is, is the number of files that hold it.
    """
    posting = F.sha2(F.to_json(F.struct(*POSTING)), 256)  # null fields are left out, so null and '' differ
    held = settle_if_shared(normalize_accounts(lines).groupBy("batch_id", posting.alias("posting")).agg(F.count(F.lit(1)).alias("k")))
    sizes = held.groupBy("batch_id").agg(F.sum("k").alias("size"))
    spread = held.groupBy("posting").agg(F.count(F.lit(1)).alias("files"))
    held = settle_if_shared(held.join(spread, "posting"))

    rarer = Window.partitionBy("batch_id").orderBy("files").rowsBetween(Window.unboundedPreceding, -1)
    looking = (held.groupBy("batch_id", "files").agg(F.sum("k").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(rarer), F.lit(0)))
               .join(sizes, "batch_id").where((F.col("files") > 1) & (2 * F.col("before") < F.col("size"))))
    shared = held.where("files > 1")
    small = shared.join(looking.select("batch_id", "files", "size"), ["batch_id", "files"]).select(
        "posting", F.col("batch_id").alias("small"), F.col("size").alias("small_size"))
    large = shared.join(sizes, "batch_id").select("posting", F.col("batch_id").alias("large"), F.col("size").alias("large_size"))
    ordered = (F.col("small_size") < F.col("large_size")) | ((F.col("small_size") == F.col("large_size")) & (F.col("small") < F.col("large")))
    pairs = small.join(large, "posting").where(ordered).select("small", "large", "small_size", "large_size").distinct()

    ours = shared.select(F.col("batch_id").alias("small"), "posting", F.col("k").alias("k_small"))
    theirs = shared.select(F.col("batch_id").alias("large"), "posting", F.col("k").alias("k_large"))
    counted = (pairs.join(ours, "small").join(theirs, ["large", "posting"]).groupBy("small", "large", "small_size", "large_size")
               .agg(F.sum(F.least("k_small", "k_large")).alias("n_shared")).where(2 * F.col("n_shared") > F.col("small_size")))
    first = F.col("small") < F.col("large")
    return counted.select(
        F.least("small", "large").alias("batch_a"), F.greatest("small", "large").alias("batch_b"),
        F.when(first, F.col("small_size")).otherwise(F.col("large_size")).alias("lines_a"),
        F.when(first, F.col("large_size")).otherwise(F.col("small_size")).alias("lines_b"), "n_shared")


def resubmitted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat most lines of another file under a new batch."""
    columns = ["batch_id", "line_no", "loaded_at", *POSTING]
    loads = with_later_loads(read_entry_lines(spark, data_dir).select(*columns), read_entry_arrivals(spark, data_dir))
    return repeated_files(current_lines(loads))


def line_histories(loads: DataFrame, batches: DataFrame, catalog: DataFrame, edition_year: Column) -> DataFrame:
    """Every load of every line of the known files, analysed, with the time it stood: ``valid_from`` to ``valid_to``.

    ``loads`` comes from ``with_later_loads``. A load is quarantined if one of its slots is no valid pattern; it then has no results.
    """
    rest = [c for c in loads.columns if c not in ("batch_id", "line_no", "loaded_at", "_later")]
    once = loads.groupBy("batch_id", "line_no", "loaded_at").agg(F.max(F.struct("_later", *rest)).alias("_m")).select(
        "batch_id", "line_no", "loaded_at", *[F.col(f"_m.{c}").alias(c) for c in rest])
    until = F.lead("loaded_at").over(Window.partitionBy("batch_id", "line_no").orderBy("loaded_at"))
    analyzed = analyze_batches(once, batches, catalog, edition_year)
    analyzed = analyzed.withColumns({"quarantined": ~slots_valid(analyzed), "valid_to": until})
    blank = {c: F.when(~F.col("quarantined"), F.col(c)) for c in ("matching_tcs", "match_type", "potential_concern")}
    return analyzed.withColumns(blank).select(*RESULT_COLUMNS, "quarantined", F.col("loaded_at").alias("valid_from"), "valid_to")


def version_counts(histories: DataFrame) -> DataFrame:
    """One row for each version of each file, with its lines by outcome.

    A load counts up when it begins to stand and down when the next load of its line replaces it. The changes are
    summed up by time, so a file's lines aren't repeated for each of its versions.
    """
    good, kind = ~F.col("quarantined"), F.col("match_type")
    outcomes = {
        "n_quarantined": F.col("quarantined"), "n_lines": good, "n_exact": kind == EXACT_MATCHES, "n_close": kind == CLOSE_MATCHES,
        "n_unmatched": good & kind.isNull(), "n_concern": F.col("potential_concern") != "",
    }
    changes = lambda time, sign: histories.where(F.col(time).isNotNull()).select(
        "batch_id", F.col(time).alias("valid_from"), *[F.when(c, F.lit(sign)).otherwise(F.lit(0)).alias(n) for n, c in outcomes.items()])
    by_time = changes("valid_from", 1).unionByName(changes("valid_to", -1)).groupBy("batch_id", "valid_from").agg(*[F.sum(n).alias(n) for n in outcomes])
    order = Window.partitionBy("batch_id").orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_time.select("batch_id", F.row_number().over(order).alias("version"), "valid_from", *[F.sum(n).over(so_far).alias(n) for n in outcomes])


def write_file_versions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Analyse all loads of all files and publish the results under ``out_dir``.

    Each run writes folders of its own. Readers find them by a row in ``published``, which is added once both are
    complete, so a run that stops halfway is never seen.
    """
    catalog, batches = read_catalog(spark, data_dir), read_upload_batches(spark, data_dir)
    loads = with_later_loads(read_entry_lines(spark, data_dir).select(*LINE_COLUMNS), read_entry_arrivals(spark, data_dir))
    run, root = uuid.uuid4().hex, out_dir.rstrip("/")
    line_histories(loads, batches, catalog, F.lit(newest_year(catalog))).write.parquet(f"{root}/lines-{run}")
    version_counts(spark.read.parquet(f"{root}/lines-{run}")).write.parquet(f"{root}/versions-{run}")
    done = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    done.coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_file_versions(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The newest published results: all analysed loads, and the versions of each file."""
    root = out_dir.rstrip("/")
    run = spark.read.parquet(f"{root}/published").orderBy(F.desc("published_at")).first().run
    return spark.read.parquet(f"{root}/lines-{run}"), spark.read.parquet(f"{root}/versions-{run}")


def lines_as_of(histories: DataFrame, time: Column | datetime) -> DataFrame:
    """The analysed lines as they stood at ``time``."""
    return histories.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def file_result_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every file's results, from the tables that hold the analysed lines behind them."""
    out = out_dir or f"{shared_folder(spark)}/file-versions-{uuid.uuid4().hex}"
    write_file_versions(spark, data_dir, out)
    return read_file_versions(spark, out)[1]
