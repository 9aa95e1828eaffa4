"""Monthly refresh in buckets against full rebuilds, and what a run leaves alone."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from clvforge.plans import incremental as inc
from clvforge.plans import monthly
from clvforge.plans.pipeline import invoice_features
from clvforge.schemas import INVOICE_LINE_COLUMNS, INVOICE_LINES
from clvforge.sources.tables import GroupWrite, TableStore, read_table


@pytest.fixture()
def store(spark):
    return TableStore.for_session(spark, f"monthly-{uuid.uuid4().hex}")


# Invoice lines made up for the test: customers who bought on three days each.
def _lines(spark, customers, days=("03/01/11", "04/01/11", "10/01/11"), price=10.0):
    rows = [("1", "10001", "x", 1, f"{day} 10:00", price, c, "UK") for c in customers for day in days]
    return spark.createDataFrame(rows, INVOICE_LINES)


def _loaded(lines, month, name="f"):
    return lines.withColumn("file_name", F.lit(name)).withColumn("delivery_month", F.lit(month))


def _features(df):
    return {r["customer_id"]: tuple(r) for r in df.collect()}


def test_every_month_equals_a_full_rebuild(spark, store, sf001):
    lines = read_table(spark, sf001, "invoice_lines").select(INVOICE_LINE_COLUMNS)
    share = F.pmod(F.xxhash64("InvoiceNo"), F.lit(10))
    months = {dt.date(2011, 6, 1): share == 7, dt.date(2011, 7, 1): share == 8, dt.date(2011, 9, 1): share == 9}
    monthly.start_tables(store, lines.filter(share < 7))
    so_far, before = share < 7, _features(invoice_features(lines.filter(share < 7)))
    for month, own in months.items():
        new = lines.filter(own)
        report = monthly.refresh_by_month(store, _loaded(new, month)).filter(F.col("delivery_month") == month).first()
        so_far = so_far | own
        after = _features(store.read(inc.FEATURES))
        assert after == _features(invoice_features(lines.filter(so_far)))
        customers = {r[0] for r in new.select("CustomerID").distinct().collect()} - {None}
        assert tuple(report) == (
            month, 1, new.count(), len(customers), len(after.keys() - before.keys()),
            sum(after[c] != before[c] for c in after.keys() & before.keys()), len(before.keys() - after.keys()), len(after),
        )
        before = after
    assert store.read(monthly.LINES).count() == lines.count()
    assert store.read(monthly.RUNS).count() == 3


def test_untouched_buckets_keep_their_files(spark, store):
    monthly.start_tables(store, _lines(spark, [f"c{i}" for i in range(200)]))
    before = store.parted_tables("clean_state")
    monthly.refresh_by_month(store, _loaded(_lines(spark, ["c7"], days=["05/01/11"]), dt.date(2011, 6, 1)))
    after = store.parted_tables("clean_state")
    for table in ("line_rollup", "data_cleaned", "features_n_target"):
        old, new = before[table]["parts"], after[table]["parts"]
        assert len(old) > 4 and old.keys() == new.keys()
        assert sum(old[part] != new[part] for part in old) == 1
    assert after["data_source"]["parts"]["start"] == before["data_source"]["parts"]["start"]
    assert os.path.isdir(after["data_source"]["parts"]["2011-06-01"].removeprefix("file:"))


@pytest.mark.parametrize("stop_at", [0, 3, 5, 6])
def test_a_stopped_month_starts_again(spark, store, monkeypatch, stop_at):
    monthly.start_tables(store, _lines(spark, ["a", "b"]))
    loaded = _loaded(_lines(spark, ["b", "c"], price=5.0), dt.date(2011, 6, 1))
    steps = []

    def stopping(real):
        def call(self, *args):
            if len(steps) == stop_at:
                raise KeyboardInterrupt
            steps.append(1)
            return real(self, *args)
        return call

    with monkeypatch.context() as m:
        m.setattr(GroupWrite, "write", stopping(GroupWrite.write))
        m.setattr(GroupWrite, "commit", stopping(GroupWrite.commit))
        with pytest.raises(KeyboardInterrupt):
            monthly.refresh_by_month(store, loaded)
    for _ in range(2):
        report = monthly.refresh_by_month(store, loaded).collect()
        assert [tuple(r)[1:] for r in report] == [(1, 6, 2, 1, 1, 0, 3)]
        assert store.read(monthly.LINES).count() == 12
        assert {r["customer_id"]: r["monetary_dnn"] for r in store.read(inc.FEATURES).collect()} == {"a": 20.0, "b": 30.0, "c": 10.0}


def test_customers_lose_their_row(spark, store):
    monthly.start_tables(store, _lines(spark, ["a", "b"]))
    loaded = _loaded(_lines(spark, ["b"], days=["05/01/11"], price=20_000.0), dt.date(2011, 6, 1))
    assert tuple(monthly.refresh_by_month(store, loaded).first())[1:] == (1, 1, 1, 0, 0, 1, 1)


def test_many_tasks_write_a_large_bucket(spark):
    customers = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # tables this small would be joined into one task again
    try:
        tasks = inc._in_buckets(customers, 1).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(key, before)
    assert tasks > 1
