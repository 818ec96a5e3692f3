"""Delivered catalog files: validation, scanning into rows, and merging into the catalog.

A delivered file is a row (file_name, received_at, body). Files on disk are read into the
same shape with ``read_catalog_files``, so one code path serves a drop table and a folder.
A file is a column-oriented JSON object: {"Description": {"<tc>": text, ...}, "Comment": ...}.
Parsing is JVM-side ``from_json``; each file is one row, so scanning is row-local and a large
drop history spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import CATALOG_COLUMNS, FILE_COLUMNS, PAYLOAD_COLUMNS

# Only what the JSON standard allows; by default Spark also takes single quotes and NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

NAME_PATTERN = r"\Atc_tool_([0-9]+)\.json\z"


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` as (file_name, received_at, body); received_at is the file's
    modification time."""
    df = spark.read.option("wholetext", "true").text(folder)
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def _object_of(body: Column) -> Column:
    """The top-level JSON object as a map of raw member texts; NULL when the body is not exactly one.

    The parser stops after the first value, so the body is read as an element of an array whose end is
    marked: only if nothing else stands in the body is the mark the second element.
    """
    mark = F.md5(body.cast("binary"))
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT)
    whole = (F.size(parts) == 2) & (F.get(parts, 1) == mark)
    return F.from_json(F.when(whole, F.get(parts, 0)), "map<string,string>", STRICT)


def parsed_drops(drops: DataFrame) -> DataFrame:
    """Drops with name check, fiscal year, parsed column objects and a validation reason."""
    name_ok = F.coalesce(F.col("file_name").rlike(NAME_PATTERN), F.lit(False))
    year = F.when(name_ok, F.regexp_extract("file_name", NAME_PATTERN, 1).try_cast("int"))
    top = _object_of(F.col("body"))
    cols = {
        f"_m{i}": F.from_json(F.try_element_at(F.col("_top"), F.lit(name)), "map<string,string>", STRICT)
        for i, name in enumerate(FILE_COLUMNS)
    }
    staged = drops.withColumns({"_name_ok": name_ok, "_year": year, "_top": top}).withColumns(cols)
    all_present = F.lit(True)
    for i in range(len(FILE_COLUMNS)):
        all_present = all_present & F.col(f"_m{i}").isNotNull()
    reason = (
        F.when(~F.col("_name_ok") | F.col("_year").isNull(), F.lit("bad_name"))
        .when(F.col("_top").isNull(), F.lit("bad_json"))
        .when(~all_present, F.lit("missing_column"))
    )
    # Description comes first, the other objects as they stand in the file.
    order = F.map_keys("_top")
    rest = [F.struct(F.array_position(order, name).alias("place"), F.map_keys(F.col(f"_m{i}")).alias("keys"))
            for i, name in enumerate(FILE_COLUMNS) if i]
    codes = F.array_distinct(F.concat(F.map_keys(F.col("_m0")), F.flatten(F.array_sort(F.array(*rest))["keys"])))
    return staged.withColumn("reason", reason).withColumn("_codes", F.when(F.col("reason").isNull(), codes))


def catalog_drop_validation(drops: DataFrame) -> DataFrame:
    """Every drop with status 'accepted' or 'rejected' and the first failing check."""
    p = parsed_drops(drops)
    accepted = F.col("reason").isNull()
    return p.select(
        "file_name",
        "received_at",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(accepted, F.col("_year")).alias("fiscal_year"),
        F.when(accepted, F.size("_codes")).cast("int").alias("n_codes"),
    )


def rejected_drops(drops: DataFrame) -> DataFrame:
    """The quarantine table: rejected drops with their reason."""
    return parsed_drops(drops).where(F.col("reason").isNotNull()).select("file_name", "received_at", "reason")


def catalog_scan(drops: DataFrame) -> DataFrame:
    """One row per (valid drop, code) in file order, with the nine payload texts.

    tc_pos follows the key order of Description, then codes found only in other column
    objects in first-seen order; a code missing from an object is NULL there.
    """
    return _codes_of(parsed_drops(drops).where(F.col("reason").isNull()))


def _codes_of(parsed: DataFrame) -> DataFrame:
    rows = parsed.select("file_name", "received_at", "_year", *[f"_m{i}" for i in range(len(FILE_COLUMNS))],
                    F.posexplode("_codes").alias("tc_pos", "tc"))
    return rows.select(
        "file_name",
        "received_at",
        F.col("_year").alias("fiscal_year"),
        "tc",
        F.col("tc_pos").cast("int"),
        *[F.try_element_at(F.col(f"_m{i}"), F.col("tc")).alias(col) for i, col in enumerate(PAYLOAD_COLUMNS)],
    )


def winning_drops(drops: DataFrame) -> DataFrame:
    """Per fiscal year, the valid drop with the latest received_at (file_name breaks ties), parsed.

    Of a drop that was delivered twice unchanged one delivery is taken.
    """
    w = Window.partitionBy("_year").orderBy(F.col("received_at").desc(), F.col("file_name").desc())
    valid = parsed_drops(drops).where(F.col("reason").isNull())
    return valid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def merged_catalog(catalog: DataFrame, drops: DataFrame) -> DataFrame:
    """The catalog with every year that has a winning drop replaced wholly by that drop.

    Delivered and stored codes are lined up by year, and where a year has delivered ones only these
    are kept, so each drop is parsed once.
    """
    new_rows = _codes_of(winning_drops(drops)).select(*CATALOG_COLUMNS).withColumn("_new", F.lit(1))
    both = catalog.select(*CATALOG_COLUMNS).withColumn("_new", F.lit(0)).unionByName(new_rows)
    newest = F.max("_new").over(Window.partitionBy("fiscal_year"))
    return both.withColumn("_newest", newest).where(F.col("_new") == F.col("_newest")).select(*CATALOG_COLUMNS)


def write_catalog_ingest(catalog: DataFrame, drops: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the merged catalog partitioned by fiscal_year, and the quarantined drops.

    The merged table is a pure function of its inputs and is replaced as a whole, so a rerun
    or a restart after a failure yields the same catalog.
    """
    root = out_dir.rstrip("/")
    paths = {"catalog": f"{root}/catalog", "quarantine": f"{root}/quarantine"}
    merged_catalog(catalog, drops).write.mode("overwrite").partitionBy("fiscal_year").parquet(paths["catalog"])
    rejected_drops(drops).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def revision_history(catalog: DataFrame, drops: DataFrame) -> DataFrame:
    """Every version of every code, with the time from which and until which it was in force.

    A version lasts while successive editions of its year hold the code with the same payload. The stored
    catalog is the first edition of its years; each valid drop replaces its year's edition. Of drops
    received at the same time the one with the greatest body counts.
    """
    valid = parsed_drops(drops).where(F.col("reason").isNull())
    rank = F.row_number().over(Window.partitionBy("_year", "received_at").orderBy(F.desc("body"), F.desc("file_name")))
    valid = valid.withColumn("_r", rank).where(F.col("_r") == 1)
    turn = Window.partitionBy("fiscal_year").orderBy("received_at")
    editions = valid.select(F.col("_year").alias("fiscal_year"), "received_at").withColumns(
        {"edition": F.row_number().over(turn), "next_at": F.lead("received_at").over(turn)})
    later = _codes_of(valid).join(editions, ["fiscal_year", "received_at"]).select("fiscal_year", "tc", "edition", "received_at", "next_at", *PAYLOAD_COLUMNS)
    ends = editions.where("edition = 1").select("fiscal_year", F.col("received_at").alias("next_at"))
    first = catalog.select("fiscal_year", "tc", *PAYLOAD_COLUMNS).distinct().join(ends, "fiscal_year", "left").withColumns(
        {"edition": F.lit(0), "received_at": F.lit(None).cast("timestamp")})
    by_time = Window.partitionBy("fiscal_year", "tc").orderBy("edition")
    payload = F.struct(*PAYLOAD_COLUMNS)
    goes_on = (F.lag("edition").over(by_time) == F.col("edition") - 1) & F.lag(payload).over(by_time).eqNullSafe(payload)
    held = later.unionByName(first).withColumn("_new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    held = held.withColumn("version", F.sum("_new").over(by_time).cast("int"))
    return held.groupBy("fiscal_year", "tc", "version", *PAYLOAD_COLUMNS).agg(
        F.min_by("received_at", "edition").alias("valid_from"), F.max_by("next_at", "edition").alias("valid_to")
    ).select("fiscal_year", "tc", "version", "valid_from", "valid_to", *PAYLOAD_COLUMNS)
