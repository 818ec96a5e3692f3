"""Readers for the stored Parquet tables of a ledger data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import CATALOG_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table arrives as many files or row groups and already has enough splits, so this
    leaves it untouched; a table stored as one unsplittable file would otherwise run its whole
    first stage in a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction-code catalog, all editions, with exactly its twelve columns."""
    return read_table(spark, data_dir, "tc_catalog").select(*CATALOG_COLUMNS)


def read_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "entry_lines"))


def read_entry_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that came in after ``entry_lines`` was filled."""
    return spread(read_table(spark, data_dir, "entry_arrivals"))


def read_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further lines of uploaded files, whose entries are spread over several lines."""
    return spread(read_table(spark, data_dir, "split_lines"))


def read_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_batches")


def read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "lookup_requests"))


def read_catalog_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_drops")


def read_reporting_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reporting_entities")


def read_entry_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entry_reviews")
