"""Delivered catalog files that are repeated, malformed or oddly named."""

import json
from datetime import datetime

from ledgerlens.schema import CATALOG_COLUMNS, FILE_COLUMNS
from ledgerlens.sources import drops

DAY = datetime(2025, 1, 1)


def _body(codes, **more):
    return json.dumps({name: {tc: f"{name} {tc}" for tc in codes} | more.get(name, {}) for name in FILE_COLUMNS})


def _drops(spark, *rows):
    return spark.createDataFrame([(n, at, b) for n, at, b in rows], "file_name string, received_at timestamp, body string")


def _catalog(spark, *rows):
    columns = ", ".join(f"{c} {'int' if c in ('fiscal_year', 'tc_pos') else 'string'}" for c in CATALOG_COLUMNS)
    return spark.createDataFrame([tuple({"fiscal_year": y, "tc": tc, "tc_pos": p}.get(c, "") for c in CATALOG_COLUMNS) for y, tc, p in rows], columns)


def test_a_drop_delivered_twice_counts_once(spark):
    drop = ("tc_tool_2024.json", DAY, _body(["A100", "B200"]))
    stored = _catalog(spark, (2023, "A100", 0), (2024, "Z999", 0))
    merged = drops.merged_catalog(stored, _drops(spark, drop, drop))
    assert sorted((r.fiscal_year, r.tc, r.tc_pos) for r in merged.collect()) == [(2023, "A100", 0), (2024, "A100", 0), (2024, "B200", 1)]
    assert drops.catalog_scan(_drops(spark, drop, drop)).count() == 4


def test_only_whole_objects_and_whole_names_are_accepted(spark):
    good = _body(["A100"])
    rows = {
        "tc_tool_2020.json": good,
        "tc_tool_2021.json": good + " and more",
        "tc_tool_2022.json": good + ", {}",
        "tc_tool_2023.json": good + "] [1",
        "tc_tool_2024.json": good + "}",
        "tc_tool_2025.json\n": good,
        "tc_tool_2026.json": "\n " + good + "\n",
        "tc_tool_2027.json": "[1, 2]",
        "tc_tool_2028.json": None,
    }
    got = {r.file_name: r.reason for r in drops.catalog_drop_validation(_drops(spark, *((n, DAY, b) for n, b in rows.items()))).collect()}
    assert got == {n: None if n[8:12] in ("2020", "2026") else "bad_name" if n.endswith("\n") else "bad_json" for n in rows}


def test_codes_missing_from_description_follow_in_file_order(spark):
    parts = {name: {"A100": name} for name in FILE_COLUMNS}
    parts[FILE_COLUMNS[2]]["C300"] = "first in the file"
    parts[FILE_COLUMNS[1]]["B200"] = "later in the file"
    order = [FILE_COLUMNS[2], FILE_COLUMNS[0], FILE_COLUMNS[1], *FILE_COLUMNS[3:]]
    body = json.dumps({name: parts[name] for name in order})
    rows = drops.catalog_scan(_drops(spark, ("tc_tool_2024.json", DAY, body))).orderBy("tc_pos").collect()
    assert [r.tc for r in rows] == ["A100", "C300", "B200"]


def test_written_catalog_and_quarantine(spark, out_dir):
    table = _drops(spark, ("tc_tool_2024.json", DAY, _body(["A100"])), ("notes.txt", DAY, "no catalog"))
    for _ in range(2):
        paths = drops.write_catalog_ingest(_catalog(spark, (2024, "Z999", 0)), table, out_dir)
    assert [r.tc for r in spark.read.parquet(paths["catalog"]).collect()] == ["A100"]
    assert [(r.file_name, r.reason) for r in spark.read.parquet(paths["quarantine"]).collect()] == [("notes.txt", "bad_name")]
