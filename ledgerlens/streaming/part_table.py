"""Tables that a stream fills part by part, one folder for each micro-batch.

A micro-batch writes only its own part and never touches earlier ones. If the stream stops while
it writes, the restart runs the same micro-batch again and replaces that one part, so nothing is lost
or counted twice. Readers settle the parts by key: of several rows the latest one stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PART = "part_no"


def write_part(rows: DataFrame, path: str, part: int, by: str | None = None) -> None:
    """Write one micro-batch's rows, in a folder for each value of ``by`` if given.

    A micro-batch without rows leaves an empty file, so that the table can be read with its columns.
    """
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{path}/{PART}={part}")
    if by:
        rows.drop(by).limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={part}/{by}=none")


def read_parts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of all parts, or of those before a part; None if nothing is written yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return (rows if before is None else rows.where(F.col(PART) < before)).drop(PART)


def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Of each key the row that comes last by ``order``; rows that are equal in it are copies.

    Rows are dealt out by key first, so that they are sorted for this once.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    last = rows.repartition(*key).groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_last"))
    return last.select(*key, "_last.*").select(*rows.columns)
