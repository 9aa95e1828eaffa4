"""Jobs fitting and applying the BG/NBD and gamma-gamma models to the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG
from clvforge.modeling import btyd
from clvforge.plans.pipeline import refresh_clean_and_features
from clvforge.sources.tables import TableStore, read_table


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, feats = refresh_clean_and_features(read_table(spark, tables_dir, "invoice_lines"), TableStore.for_session(spark))
    return feats


def _one_row(spark: SparkSession, params, names: list[str], types: str) -> DataFrame:
    return spark.createDataFrame([tuple(getattr(params, n) for n in names)], types)


def bgnbd_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood BG/NBD parameters of the feature customers."""
    p = btyd.fit_bgnbd(_features(spark, tables_dir))
    return _one_row(
        spark, p, ["r", "alpha", "a", "b", "log_likelihood", "n_customers"],
        "r double, alpha double, a double, b double, log_likelihood double, n_customers bigint",
    )


def bgnbd_expected_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected repeat purchases over the next 126 days per customer."""
    feats = _features(spark, tables_dir)
    return btyd.expected_purchases(feats, btyd.fit_bgnbd(feats))


def bgnbd_alive_probability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability each customer is still active."""
    feats = _features(spark, tables_dir)
    params = btyd.fit_bgnbd(feats)
    return btyd.bgnbd_inputs(feats).select("customer_id", btyd.p_alive(params).alias("p_alive"))


def gamma_gamma_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood gamma-gamma spend parameters."""
    p = btyd.fit_gamma_gamma(_features(spark, tables_dir))
    return _one_row(
        spark, p, ["p", "q", "gamma", "log_likelihood", "n_customers"],
        "p double, q double, gamma double, log_likelihood double, n_customers bigint",
    )


def gamma_gamma_expected_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected spend per future purchase per repeat customer."""
    feats = _features(spark, tables_dir)
    params = btyd.fit_gamma_gamma(feats)
    return btyd.gamma_gamma_inputs(feats).select("customer_id", btyd.expected_spend(params).alias("expected_spend"))


def btyd_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12-month discounted lifetime value per feature-table customer from both fitted models."""
    feats = _features(spark, tables_dir)
    return btyd.lifetime_value(feats, btyd.fit_bgnbd(feats), btyd.fit_gamma_gamma(feats))


def btyd_holdout_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat purchases expected after the cutoff beside those made, per number of earlier ones."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    cleaned, feats = refresh_clean_and_features(lines, TableStore.for_session(spark))
    cutoff = DEFAULT_CONFIG.cutoff_date
    last = cutoff + dt.timedelta(days=btyd.HORIZON_DAYS)
    # The cleaned table has one row per customer and day.
    made = cleaned.filter((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(last)))
    made = made.groupBy("customer_id").agg(F.count("order_date").alias("made"))
    expected = btyd.expected_purchases(feats, btyd.fit_bgnbd(feats))
    rows = feats.select("customer_id", "frequency_btyd").join(made, "customer_id", "left").join(expected, "customer_id", "left")
    return rows.groupBy("frequency_btyd").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.coalesce("made", F.lit(0))).alias("mean_actual"),
        F.avg("expected_purchases").alias("mean_expected"),
    )
