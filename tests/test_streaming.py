"""Streaming jobs: final tables equal the batch jobs, however the input arrives and whatever stops."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import batches, entries
from ledgerlens.plans.analysis import analyzed_entries
from ledgerlens.streaming import jobs

SMALL = ("upload_batches", "tc_catalog")


def _same(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arriving(spark, tiny_dir, tmp_path_factory):
    """The tables of the smallest folder with the loaded lines in four files, later loads first."""
    folder = str(tmp_path_factory.mktemp("arriving"))
    for name in SMALL:
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")
    # Made up for the test: one line is loaded with a stray sign, then corrected, another the other way round.
    first = lines.orderBy("batch_id", "line_no").limit(1).drop("debit1")
    second = lines.orderBy(F.desc("batch_id"), "line_no").limit(1).drop("debit1")
    loads = [(first, "(101000", 1), (first, "101000", 2), (second, "101000", 1), (second, "(101000", 2)]
    for frame, slot, day in loads:
        later = F.lit("2030-01-01").cast("timestamp") + F.make_dt_interval(F.lit(day))
        lines = lines.unionByName(frame.withColumn("debit1", F.lit(slot)).withColumn("loaded_at", later))
    for part in range(4):
        name = "entry_lines" if part == 0 else f"entry_lines_{part}"
        lines.where(F.pmod(F.xxhash64("loaded_at"), F.lit(4)) == part).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    lines.coalesce(1).write.parquet(f"{folder}/whole/entry_lines.parquet")
    for name in SMALL:
        os.symlink(f"{tiny_dir}/{name}.parquet", f"{folder}/whole/{name}.parquet")
    return folder


def test_lines_arriving_in_parts(spark, arriving, out_dir):
    path = jobs.ingest_stream(spark, arriving, out_dir, max_files=1)
    whole = f"{arriving}/whole"
    current = jobs.stored_lines(spark, path, "current")
    assert len(os.listdir(path)) >= 4
    assert _same(current, entries.entries_ingest(spark, whole))
    held = jobs.stored_lines(spark, path, "quarantine")
    assert held.join(current, jobs.LINE_KEY).count() == 0
    assert held.where("year(loaded_at) = 2030").count() == 1


def test_results_and_counts_after_a_stop(spark, arriving, out_dir, monkeypatch):
    """The stream breaks off after writing results but before the counts of the same micro-batch."""
    write, calls = jobs.write_part, []

    def breaks(rows, path, part, by=None):
        if path.endswith("counts") and part == 1 and not calls:
            calls.append(part)
            raise RuntimeError("stopped for the test")
        write(rows, path, part, by)

    monkeypatch.setattr(jobs, "write_part", breaks)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.analysis_stream(spark, arriving, out_dir, max_files=1, counts=True)
    paths = jobs.analysis_stream(spark, arriving, out_dir, max_files=1, counts=True)
    whole = f"{arriving}/whole"
    assert _same(jobs.stored_results(spark, paths["results"]), batches.batch_analysis(spark, whole))
    expected = jobs.concern_counts_of(batches.batch_analysis_full(spark, whole))
    assert _same(jobs.stored_counts(spark, paths["counts"]), expected)
    # Started once more, it finds nothing new and changes nothing.
    jobs.analysis_stream(spark, arriving, out_dir, max_files=1, counts=True)
    assert _same(jobs.stored_counts(spark, paths["counts"]), expected)


def test_signatures_are_matched_once(spark, arriving, out_dir):
    got = jobs.incremental_signature_matches(spark, arriving, out_dir, max_files=1)
    key = ["debit_terms", "credit_terms"]
    assert spark.read.parquet(f"{out_dir}/signatures").groupBy(*key).count().where("count > 1").count() == 0
    lines = analyzed_entries(spark, f"{arriving}/whole").groupBy(
        F.col("sig_debits").alias("debit_terms"), F.col("sig_credits").alias("credit_terms"), "matching_tcs", "match_type",
    ).agg(F.min("loaded_at").alias("first_loaded_at"))
    assert _same(got.drop("two_ledger"), lines)


def test_no_rows_yet(spark, tiny_dir, tmp_path, out_dir):
    for name in SMALL:
        os.symlink(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{tiny_dir}/entry_lines.parquet").limit(0).coalesce(1).write.parquet(str(tmp_path / "entry_lines.parquet"))
    folder = str(tmp_path)
    assert jobs.streaming_entries_ingest(spark, folder, f"{out_dir}/a").count() == 0
    assert jobs.streaming_concern_counts(spark, folder, f"{out_dir}/b").count() == 0
    assert jobs.incremental_signature_matches(spark, folder, f"{out_dir}/c").count() == 0


def test_a_new_edition_is_matched_without_new_lines(spark, tiny_dir, tmp_path, out_dir):
    folder = str(tmp_path)
    catalog = spark.read.parquet(f"{tiny_dir}/tc_catalog.parquet")
    for name in ("upload_batches", "entry_lines"):
        os.symlink(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    newest = catalog.agg(F.max("fiscal_year")).first()[0]
    catalog.where(F.col("fiscal_year") < newest).write.parquet(f"{folder}/tc_catalog.parquet")
    before = jobs.incremental_signature_matches(spark, folder, out_dir).collect()
    catalog.write.mode("overwrite").parquet(f"{folder}/tc_catalog.parquet")
    after = jobs.incremental_signature_matches(spark, folder, out_dir)
    assert sorted(map(str, before)) != sorted(map(str, after.collect()))
    assert _same(after, jobs.incremental_signature_matches(spark, tiny_dir, f"{out_dir}/new"))
