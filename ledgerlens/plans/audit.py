"""Audit reports over the batch analysis of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as ops
from ..operators.catalog import newest_year
from ..sources.tables import read_catalog, read_entry_reviews, read_reporting_entities, read_upload_batches
from .batches import batch_analysis_full


def _latest_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = read_catalog(spark, data_dir)
    return catalog.where(F.col("fiscal_year") == newest_year(catalog))


def concern_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.concern_by_entity(batch_analysis_full(spark, data_dir, columns=("entity_id",)), read_reporting_entities(spark, data_dir))


def concern_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.concern_by_batch(batch_analysis_full(spark, data_dir, columns=()), read_upload_batches(spark, data_dir))


def department_concern_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.department_concern_rollup(batch_analysis_full(spark, data_dir, columns=("entity_id",)), read_reporting_entities(spark, data_dir))


def concern_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.concern_monthly_trend(batch_analysis_full(spark, data_dir, columns=("entity_id", "posted_on")))


def tc_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tc_usage_counts(batch_analysis_full(spark, data_dir, columns=("entity_id",)), _latest_edition(spark, data_dir))


def unused_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unused_codes(batch_analysis_full(spark, data_dir, columns=()), _latest_edition(spark, data_dir))


def unmatched_account_top(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    return ops.unmatched_account_top(batch_analysis_full(spark, data_dir, columns=()), k)


def ambiguous_entries(spark: SparkSession, data_dir: str, min_codes: int = 3) -> DataFrame:
    return ops.ambiguous_entries(batch_analysis_full(spark, data_dir, columns=()), min_codes)


def matched_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.matched_category_summary(batch_analysis_full(spark, data_dir, columns=()))


def entity_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.entity_category_mix(batch_analysis_full(spark, data_dir))


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.review_agreement(batch_analysis_full(spark, data_dir), read_entry_reviews(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, k: int = 200, seed: int | None = None) -> DataFrame:
    return ops.review_sample(batch_analysis_full(spark, data_dir), k, seed)


def approx_codes_per_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_codes_per_line_quantiles(batch_analysis_full(spark, data_dir))
