"""Written results after uploads are run again, and stored lookup answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import batches


@pytest.fixture()
def changing(spark, tiny_dir, tmp_path):
    """A copy of the smallest tables in which the lines of one upload can be replaced."""
    for name in ("upload_batches", "tc_catalog"):
        os.symlink(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{tiny_dir}/entry_lines.parquet").write.parquet(str(tmp_path / "entry_lines.parquet"))
    return str(tmp_path)


def test_an_upload_whose_lines_all_fail_leaves_no_old_rows(spark, tiny_dir, changing, out_dir):
    paths = batches.write_batch_analysis(spark, changing, out_dir)
    cited = batches.read_written(spark, paths["cited_codes"])
    days = cited.groupBy("upload_day").agg(F.count_distinct("batch_id").alias("n"), F.min("batch_id").alias("batch_id"))
    chosen = days.orderBy("n", "batch_id").first()
    uploads = spark.read.parquet(f"{tiny_dir}/upload_batches.parquet").where(F.to_date("uploaded_at") == chosen.upload_day)
    of_day = [r.batch_id for r in uploads.collect()]
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")
    # Made up for the test: every line of that day now holds an invalid pattern.
    broken = F.when(F.col("batch_id").isin(of_day), F.lit("(1")).otherwise(F.col("debit1"))
    lines.withColumn("debit1", broken).write.mode("overwrite").parquet(f"{changing}/entry_lines.parquet")
    batches.write_batch_analysis(spark, changing, out_dir, batch_ids=of_day)

    gone = F.col("batch_id").isin(of_day)
    for name in ("results", "cited_codes"):
        assert batches.read_written(spark, paths[name]).where(gone).count() == 0
    assert batches.read_written(spark, paths["quarantine"]).where(gone).count() > 0
    whole = batches.batch_analysis(spark, changing)
    assert batches.read_written(spark, paths["results"]).count() == whole.count()


def test_a_neighbour_of_the_same_day_keeps_its_rows(spark, tiny_dir, changing, out_dir):
    """All lines change, but only one upload is run again."""
    paths = batches.write_batch_analysis(spark, changing, out_dir)
    results = batches.read_written(spark, paths["results"])
    day = results.groupBy("upload_day").agg(F.sort_array(F.collect_set("batch_id")).alias("ids")).orderBy(F.desc(F.size("ids"))).first().ids
    before = {i: results.where(F.col("batch_id") == i).count() for i in day[:2]}
    lines = spark.read.parquet(f"{tiny_dir}/entry_lines.parquet")
    lines.withColumn("debit1", F.lit("(1")).write.mode("overwrite").parquet(f"{changing}/entry_lines.parquet")
    batches.write_batch_analysis(spark, changing, out_dir, batch_ids=[day[0]])
    after = spark.read.parquet(paths["results"])
    assert len(before) == 2 and all(before.values())
    assert after.where(F.col("batch_id") == day[0]).count() == 0
    assert after.where(F.col("batch_id") == day[1]).count() == before[day[1]]


def test_rerunning_uploads_keeps_the_cited_codes(spark, tiny_dir, out_dir):
    got = batches.cited_codes_by_day(spark, tiny_dir, out_dir).drop("uploaded_on")
    report = batches.analysis_report(spark, tiny_dir).select(*got.columns)
    assert got.exceptAll(report).count() == 0 and report.exceptAll(got).count() == 0


def test_netting_changes_only_lines_with_shared_accounts(spark, tiny_dir):
    slots = [f"{side}{k}" for side in ("debit", "credit") for k in (1, 2, 3)]
    debits, credits = (F.filter(F.array(*part), lambda v: v != "") for part in (slots[:3], slots[3:]))
    plain, netted = batches.batch_analysis(spark, tiny_dir), batches.netted_batch_analysis(spark, tiny_dir)
    same = ~F.arrays_overlap(debits, credits) & (F.size(F.concat(debits, credits)) > 0)
    assert plain.where(same).exceptAll(netted).count() == 0
    blank = netted.where(F.size(F.concat(debits, credits)) == 0)
    assert blank.where("matching_tcs <> 'No Matches' or match_type <> 'No Matches' or potential_concern <> ''").count() == 0
    assert netted.count() == plain.count() and blank.count() > 0


def test_an_upload_day_is_written_as_few_files(spark, tiny_dir, out_dir):
    """However many tasks write, a day's rows come together first; the long catalog rows aren't kept in between."""
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        paths = batches.write_batch_analysis(spark, tiny_dir, out_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    for name in ("results", "cited_codes"):
        stored = batches.read_written(spark, paths[name])
        assert len(stored.inputFiles()) == stored.select("upload_day").distinct().count()
