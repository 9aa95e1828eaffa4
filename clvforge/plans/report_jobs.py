"""Jobs for reports, back-tests and stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvforge.config import settings_from_table
from clvforge.operators import reports, segments
from clvforge.operators.cleaning import daily_orders
from clvforge.plans import settings as per_setting
from clvforge.plans.pipeline import invoice_features, refresh_clean_and_features
from clvforge.sources.tables import TableStore, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def _settings(spark: SparkSession, tables_dir: str):
    return settings_from_table(read_table(spark, tables_dir, "clv_settings"))


def clean_stage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and customers left after each cleaning and feature stage."""
    return reports.clean_stage_counts(_lines(spark, tables_dir))


def repeated_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines identical in every column that occur more than once."""
    return reports.repeated_line_report(_lines(spark, tables_dir))


def approx_monthly_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct customers per calendar month."""
    return reports.approx_monthly_customers(_lines(spark, tables_dir))


def feature_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric feature and target columns."""
    return reports.feature_correlations(invoice_features(_lines(spark, tables_dir)))


def approx_feature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the main features and the target."""
    return reports.approx_feature_quantiles(invoice_features(_lines(spark, tables_dir)))


def features_per_setting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table rebuilt from raw lines under each stored parameter set."""
    return per_setting.features_per_setting(_lines(spark, tables_dir), _settings(spark, tables_dir))


def clean_orders_per_setting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer-days rebuilt under each stored parameter set."""
    return per_setting.clean_orders_per_setting(_lines(spark, tables_dir), _settings(spark, tables_dir))


def clip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows each cap clips, per stored parameter set."""
    return per_setting.clip_counts(_lines(spark, tables_dir), _settings(spark, tables_dir))


def rfm_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature customers scored by fifths of recency, orders and spend, with the size of each segment."""
    _, feats = refresh_clean_and_features(_lines(spark, tables_dir), TableStore.for_session(spark))
    return segments.rfm_segments(feats)


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and spend of each monthly cohort of new customers in every later month."""
    return segments.cohort_retention(daily_orders(_lines(spark, tables_dir)))
