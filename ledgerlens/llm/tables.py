"""Reading tables, the shared working folder, and names that don't clash."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as Parquet under its name in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(frame: DataFrame, stem: str) -> str:
    """A column name that ``frame`` doesn't use yet."""
    taken, name, n = {c.lower() for c in frame.columns}, stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: the session's checkpoint folder.

    Fails where the session names none, since any other folder may be local to one machine.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def new_folder(spark: SparkSession, stem: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{stem}-{uuid.uuid4().hex}"


def settle(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage, with a reliable copy in the shared folder."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()
