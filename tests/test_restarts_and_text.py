"""Stored changes that stop half-way, overlapping writers, old files in streams, and exact text in CSV."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clvforge.operators.cleaning import clean_orders
from clvforge.plans import incremental as inc
from clvforge.schemas import INVOICE_LINES
from clvforge.sources.feed import line_pattern
from clvforge.sources.tables import GroupWrite, TableStore
from clvforge.streaming.customer_days import _lines_stream


@pytest.fixture()
def store(spark):
    return TableStore.for_session(spark, f"restart-{uuid.uuid4().hex}")


# Invoice lines made up for the test.
def _lines(spark, *rows):
    full = [("1", "10001", "x", q, day, price, customer, "UK") for customer, day, q, price in rows]
    return spark.createDataFrame(full, INVOICE_LINES)


@pytest.mark.parametrize("stop_at", range(3))
def test_merge_stopped_anywhere_counts_each_file_once(spark, store, monkeypatch, stop_at):
    inc.init_daily_orders(store, _lines(spark, ("c", "03/01/11 10:00", 1, 10.0)))
    new = _lines(spark, ("c", "03/01/11 11:00", 1, 5.0)).withColumn("file_name", F.lit("f"))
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
            inc.merge_into_daily_orders(store, new)
    for _ in range(2):
        assert inc.merge_into_daily_orders(store, new).first()["order_value"] == 15.0


def test_writer_gets_its_own_rows(spark, store, monkeypatch):
    real = store.spark.range(3).write.__class__.parquet

    def overtaken(self, path, *args, **kwargs):
        real(self, path, *args, **kwargs)
        real(spark.range(99).write, f"{store.table_dir('t')}/v99999999999999999999-other")

    monkeypatch.setattr(store.spark.range(3).write.__class__, "parquet", overtaken)
    assert store.write("t", spark.range(3)).count() == 3


def test_stream_reads_a_file_much_older_than_the_newest(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, age in enumerate((0, 60 * 86400)):
        _lines(spark, (f"c{i}", "03/01/11 10:00", 1, 1.0)).coalesce(1).write.mode("append").parquet(folder)
        newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime)
        then = os.path.getmtime(newest) - age
        os.utime(newest, (then, then))
        name = f"old{uuid.uuid4().hex}"
        query = (
            _lines_stream(spark, folder, 1).writeStream.format("memory").queryName(name)
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert spark.table(name).count() == i + 1


def test_bad_date_on_an_anonymous_line_fails(spark):
    bad = _lines(spark, (None, "99/99/11 10:00", 1, 1.0), ("c", "03/01/11 10:00", 1, 1.0))
    with pytest.raises(Exception):
        clean_orders(bad).collect()


def test_long_quoted_field_is_matched(spark):
    long = '"' + 'ab""' * 50_000 + '"'
    df = spark.createDataFrame([(f"1,{long},2",), (f'1,{long[:-1]},2',)], "line string")
    assert [r[0] for r in df.select(F.col("line").rlike(line_pattern(3))).collect()] == [True, False]
