"""Spark queries against independent DuckDB statements over the same tables."""

import os

import pytest
from clvforge.plans import batch_jobs
from clvforge.plans.pipeline import INVOICE_FEATURES_SQL, invoice_features
from clvforge.sources.tables import read_table
from oracle import assert_same_rows


def test_projections_of_the_summary(spark, sf001):
    summary = {r["customer_id"]: r for r in batch_jobs.customer_summary_job(spark, sf001).collect()}
    for job, cols in [
        (batch_jobs.monetary_total_job, ["monetary_dnn"]),
        (batch_jobs.order_frequency_job, ["frequency_dnn", "frequency_btyd"]),
        (batch_jobs.repeat_monetary_job, ["monetary_btyd"]),
        (batch_jobs.customer_recency_job, ["recency"]),
        (batch_jobs.customer_age_job, ["T"]),
        (batch_jobs.basket_averages_job, ["avg_basket_value", "avg_basket_size"]),
        (batch_jobs.return_counts_job, ["cnt_returns", "has_returned"]),
    ]:
        rows = job(spark, sf001).collect()
        assert len(rows) == len(summary)
        for r in rows:
            for c in cols:
                assert r[c] == summary[r["customer_id"]][c]


def test_invoice_features_plan_matches_stored_path(spark, sf001):
    direct = invoice_features(read_table(spark, sf001, "invoice_lines"))
    assert_same_rows(direct, sf001, INVOICE_FEATURES_SQL)
