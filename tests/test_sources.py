"""Round trips through files: catalog JSON folders, CSV uploads, written reports.

Every file here is written by the test into a fresh folder; the catalog texts are made up.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.entries import normalize_accounts
from ledgerlens.schema import FILE_COLUMNS
from ledgerlens.sources.drops import catalog_drop_validation, catalog_scan, merged_catalog, read_catalog_files
from ledgerlens.sources.entries_csv import read_entries_csv


def _catalog_file(codes, drop=None, extra=False, absent=None):
    doc = {}
    for col in FILE_COLUMNS:
        if col == drop:
            continue
        doc[col] = {tc: f"{col.lower()} of {tc}" for tc in codes if (col, tc) != absent}
    if extra:
        doc["Notes"] = {tc: "x" for tc in codes}
    return json.dumps(doc)


def test_catalog_folder_scan(spark, out_dir):
    with open(os.path.join(out_dir, "tc_tool_2023.json"), "w") as f:
        f.write(_catalog_file(["B2", "A1"]))
    with open(os.path.join(out_dir, "tc_tool_2024.json"), "w") as f:
        f.write(_catalog_file(["Z9", "A1", "C3"], extra=True, absent=("Comment", "C3")))
    with open(os.path.join(out_dir, "notes.txt"), "w") as f:
        f.write("not a catalog")
    drops = read_catalog_files(spark, out_dir)
    status = {r.file_name: (r.status, r.reason) for r in catalog_drop_validation(drops).collect()}
    assert status["notes.txt"] == ("rejected", "bad_name")
    rows = catalog_scan(drops).orderBy("fiscal_year", "tc_pos").collect()
    assert [(r.fiscal_year, r.tc, r.tc_pos) for r in rows] == [
        (2023, "B2", 0), (2023, "A1", 1), (2024, "Z9", 0), (2024, "A1", 1), (2024, "C3", 2)]
    c3 = [r for r in rows if r.tc == "C3"][0]
    assert c3.comment is None and c3.description == "description of C3"
    assert "notes" not in catalog_scan(drops).columns


def test_drop_validation_reasons(spark):
    rows = [
        ("tc_tool_2024.json", _catalog_file(["A1"])),
        ("tc_tool_2025.json", _catalog_file(["A1"], drop="Memo_Credits")),
        ("tc_tool_2026.json", _catalog_file(["A1"])[:-5]),
        ("TC_TOOL_2027.JSON", _catalog_file(["A1"])),
        ("archive/tc_tool_2020.json", _catalog_file(["A1"])),
        ("tc_tool_final.json", _catalog_file(["A1"])),
        ("tc_tool_2021.json", "[1, 2]"),
    ]
    drops = spark.createDataFrame(
        [(n, b) for n, b in rows], "file_name string, body string"
    ).withColumn("received_at", F.current_timestamp())
    got = {r.file_name: (r.status, r.reason, r.fiscal_year, r.n_codes) for r in catalog_drop_validation(drops).collect()}
    assert got["tc_tool_2024.json"] == ("accepted", None, 2024, 1)
    assert got["tc_tool_2025.json"][1] == "missing_column"
    assert got["tc_tool_2026.json"][1] == "bad_json"
    assert got["TC_TOOL_2027.JSON"][1] == "bad_name"
    assert got["archive/tc_tool_2020.json"][1] == "bad_name"
    assert got["tc_tool_final.json"][1] == "bad_name"
    assert got["tc_tool_2021.json"][1] == "bad_json"


def test_merge_replaces_whole_editions(spark):
    base = spark.createDataFrame(
        [(2023, "OLD", 0), (2024, "KEEP", 0)], "fiscal_year int, tc string, tc_pos int"
    ).select("fiscal_year", "tc", "tc_pos", *[F.lit("").alias(c) for c in (
        "description", "comment", "reference", "budgetary_debits", "budgetary_credits", "proprietary_debits",
        "proprietary_credits", "memo_debits", "memo_credits")])
    drops = spark.createDataFrame(
        [("tc_tool_2023.json", _catalog_file(["N1", "N2"]), 1), ("tc_tool_2023.json", _catalog_file(["N3"]), 2)],
        "file_name string, body string, t int",
    ).withColumn("received_at", F.timestamp_seconds("t")).drop("t")
    out = {(r.fiscal_year, r.tc) for r in merged_catalog(base, drops).collect()}
    assert out == {(2023, "N3"), (2024, "KEEP")}


def _csv(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_binds_by_name_and_keeps_text(spark, out_dir):
    # Made-up upload with reordered columns, an extra note, missing-value tokens and leading zeros.
    p = _csv(os.path.join(out_dir, "upload.csv"),
             "Credit1,ID,Debit1,Debit2,Debit3,Credit2,Credit3,Note,DebitAmount\n"
             "445000,E1,411900,NA,N/A,null,,first,1234567.89\n"
             "010100,E2,1010,,,,,second,\n"
             "010100,E2,1010,,,,,second,\n")
    df = read_entries_csv(spark, p)
    rows = df.orderBy("entry_ref").collect()
    assert len(rows) == 3
    assert rows[0].debit1 == "411900" and rows[0].credit1 == "445000" and rows[0].Note == "first"
    assert rows[0].debit2 is None and rows[0].debit3 is None and rows[0].credit2 is None
    assert rows[0].DebitAmount == "123456"
    assert rows[1].debit1 == "1010" and rows[1].credit1 == "010100"
    norm = normalize_accounts(df).orderBy("entry_ref").first()
    assert (norm.debit2, norm.credit3) == ("", "")


def test_csv_without_a_slot_is_an_error(spark, out_dir):
    p = _csv(os.path.join(out_dir, "bad.csv"), "ID,Debit1,Debit2,Debit3,Credit1,Credit2\nE1,1,2,3,4,5\n")
    with pytest.raises(ValueError):
        read_entries_csv(spark, p)


def test_written_reports_round_trip(spark, tiny_dir, out_dir):
    from ledgerlens.plans.batches import write_batch_analysis

    paths = write_batch_analysis(spark, tiny_dir, out_dir)
    results = spark.read.parquet(paths["results"])
    from ledgerlens.plans.batches import batch_analysis

    expected = batch_analysis(spark, tiny_dir)
    cols = expected.columns
    assert results.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(results.select(*cols)).count() == 0
    assert results.where(F.col("potential_concern") == "").count() > 0
    assert results.where(F.col("matching_tcs").isNull()).count() > 0
    # A rerun of some batches replaces their day partitions and leaves the table equal.
    some = [r.batch_id for r in results.select("batch_id").distinct().limit(3).collect()]
    write_batch_analysis(spark, tiny_dir, out_dir, batch_ids=some)
    again = spark.read.parquet(paths["results"]).select(*cols)
    assert again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0
    cited = spark.read.parquet(paths["cited_codes"])
    assert cited.select("batch_id", "tc").distinct().count() == cited.count()
