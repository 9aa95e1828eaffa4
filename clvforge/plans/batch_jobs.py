"""Jobs over the input tables for cleaning and featurization.

Each job takes a SparkSession and the folder holding the input tables
(``<name>.parquet``) and returns its result as a DataFrame. Jobs whose result
is a stored table write it to the session's table store and return the
stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clvforge.config import DEFAULT_CONFIG
from clvforge.operators import cleaning, features
from clvforge.plans.pipeline import CLEANED_TABLE, FEATURES_TABLE, REFRESHED, refresh_clean_and_features
from clvforge.sources.tables import TableStore, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_days")


# -- invoice lines --------------------------------------------------------------


def invoice_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct invoice date text with its 8-character prefix and parsed day."""
    return cleaning.invoice_days(_lines(spark, tables_dir))


def line_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice line's signed amount, exact and rounded to cents."""
    return cleaning.line_amounts(_lines(spark, tables_dir))


def daily_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net value and units per customer and calendar day; nothing filtered."""
    return cleaning.daily_orders(_lines(spark, tables_dir))


def positive_day_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and date spelling before the cutoff: is the net amount positive."""
    return cleaning.positive_day_flags(_lines(spark, tables_dir))


def positive_day_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: positive date spellings before the cutoff."""
    return cleaning.positive_day_counts(_lines(spark, tables_dir))


def repeat_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least two positive date spellings before the cutoff."""
    return cleaning.repeat_customers(_lines(spark, tables_dir))


def latest_order_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest day over all lines and its distance to the end date."""
    return cleaning.latest_order_dates(_lines(spark, tables_dir))


def active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest day is at most 90 days before the end date."""
    return cleaning.active_customers(_lines(spark, tables_dir))


def consistent_sign_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days whose net value and units share a strict sign."""
    return cleaning.consistent_sign_days(_lines(spark, tables_dir))


def clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the invoice lines and store the result as the cleaned customer-day table."""
    store = TableStore.for_session(spark)
    return store.write(CLEANED_TABLE, cleaning.clean_orders(_lines(spark, tables_dir)))


def invoice_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, store, featurize the stored days, store and return the feature table."""
    store = TableStore.for_session(spark)
    _, feats = refresh_clean_and_features(_lines(spark, tables_dir), store)
    return feats


def rerun_full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full replacement of the cleaned and feature tables; returns the stored feature table.

    Every run writes new versions of both tables and readers switch to both at
    once, so reruns and restarts never duplicate or mix rows.
    """
    store = TableStore.for_session(spark)
    refresh_clean_and_features(_lines(spark, tables_dir), store)
    return store.read(f"{REFRESHED}/{FEATURES_TABLE}")


# -- customer days --------------------------------------------------------------


def observation_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-days on or before the cutoff."""
    return features.observation_window(_days(spark, tables_dir))


def first_order_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first day at any date."""
    return features.first_order_dates(_days(spark, tables_dir))


def repeat_day_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-day rows with repeat spend: zero on the customer's first day."""
    return features.repeat_day_values(_days(spark, tables_dir))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.customer_summary(_days(spark, tables_dir))


def monetary_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed spend per customer."""
    return _summary(spark, tables_dir).select("customer_id", "monetary_dnn")


def order_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct observed order days per customer, and repeat days."""
    return _summary(spark, tables_dir).select("customer_id", "frequency_dnn", "frequency_btyd")


def repeat_monetary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean spend per repeat day per customer, first day excluded."""
    return _summary(spark, tables_dir).select("customer_id", "monetary_btyd")


def customer_recency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each customer's first to last observed order."""
    return _summary(spark, tables_dir).select("customer_id", "recency")


def customer_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each customer's first observed order to the cutoff."""
    return _summary(spark, tables_dir).select("customer_id", "T")


def basket_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed order value and size per customer."""
    return _summary(spark, tables_dir).select("customer_id", "avg_basket_value", "avg_basket_size")


def return_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed days worth less than one unit of money, and the returner flag."""
    return _summary(spark, tables_dir).select("customer_id", "cnt_returns", "has_returned")


def lifetime_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend over all days per customer, the lifetime target."""
    return features.lifetime_target(_days(spark, tables_dir))


def customer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observed-period measures per customer, before range filters."""
    return _summary(spark, tables_dir)


def unfiltered_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feature and target columns for every customer with an observed day."""
    return features.unfiltered_features(_days(spark, tables_dir))


def excluded_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers the spend-range rules drop, with the first rule each fails."""
    return features.excluded_customers(_days(spark, tables_dir))


def customer_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurize the stored customer-day table and store the feature table."""
    store = TableStore.for_session(spark)
    return store.write(FEATURES_TABLE, features.customer_features(_days(spark, tables_dir), DEFAULT_CONFIG))


def customer_features_tight_caps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with the caps of the stored ``tight_caps`` parameter set."""
    from clvforge.config import settings_from_table

    tight = settings_from_table(read_table(spark, tables_dir, "clv_settings"))["tight_caps"]
    cfg = DEFAULT_CONFIG.replace(
        frequency_cap=tight.frequency_cap, monetary_cap=tight.monetary_cap, target_cap=tight.target_cap
    )
    return features.customer_features(_days(spark, tables_dir), cfg)
