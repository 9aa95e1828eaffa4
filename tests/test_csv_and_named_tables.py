"""From CSV to predictions with parameters, tables by name, and purchases after the cutoff."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from clvforge.plans import btyd_jobs, named_tables
from clvforge.plans.csv_run import csv_to_predictions
from clvforge.plans.pipeline import REFRESHED, invoice_features
from clvforge.sources.tables import TableStore, read_table


def test_named_tables_are_replaced_on_every_run(spark, sf001):
    first = named_tables.publish_named_tables_job(spark, sf001).collect()
    again = named_tables.publish_named_tables_job(spark, sf001).collect()
    assert first == again
    lines = read_table(spark, sf001, "invoice_lines")
    assert spark.table("data_source").count() == lines.count()
    assert spark.table("features_n_target").count() == invoice_features(lines).count()
    by_column = {(r.table_name, r.field_name): r for r in first}
    assert by_column["data_source", "CustomerID"].n_filled == lines.filter("CustomerID IS NOT NULL").count()


def test_purchases_after_the_cutoff(spark, sf001):
    found = {r.frequency_btyd: r for r in btyd_jobs.btyd_holdout_check_job(spark, sf001).collect()}
    store = TableStore.for_session(spark)
    feats = {r.customer_id: r.frequency_btyd for r in store.read(f"{REFRESHED}/features_n_target").collect()}
    days = {(r.customer_id, r.order_date) for r in store.read(f"{REFRESHED}/data_cleaned").collect()}
    made = Counter(c for c, d in days if dt.date(2011, 8, 9) <= d <= dt.date(2011, 12, 12))
    for frequency, row in found.items():
        own = [c for c, f in feats.items() if f == frequency]
        assert row.customers == len(own)
        assert row.mean_actual == pytest.approx(sum(made[c] for c in own) / len(own))
        assert row.mean_expected > 0
    assert sum(r.customers for r in found.values()) == len(feats)
