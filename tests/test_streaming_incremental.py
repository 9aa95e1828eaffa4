"""Streaming state across restarts and incremental refresh, against batch recomputation."""

import os
import tempfile

from pyspark.sql import functions as F

from clvforge.operators.cleaning import clean_orders, daily_orders, repeat_customers
from clvforge.plans import incremental as inc
from clvforge.plans.pipeline import invoice_features
from clvforge.schemas import INVOICE_LINE_COLUMNS, INVOICE_LINES
from clvforge.sources.tables import TableStore, read_table
from clvforge.streaming.customer_days import (
    compact_daily_orders,
    daily_orders_result,
    repeat_customers_result,
    run_daily_orders_stream,
    run_positive_prefix_stream,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _write_chunks(lines, folder, chunks, start=0):
    keyed = lines.withColumn("_c", F.pmod(F.xxhash64(*INVOICE_LINE_COLUMNS, F.monotonically_increasing_id()), F.lit(chunks)))
    for c in range(chunks):
        path = os.path.join(folder, f"chunk-{start + c:03d}")
        keyed.filter(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_300_000_000 + start + c,) * 2)


def test_daily_orders_stream_survives_restart(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    _write_chunks(first, src, 3)
    run_daily_orders_stream(spark, src + "/*", out, ckpt)
    compact_daily_orders(spark, out)
    # Restart from the checkpoint after more (and older) lines arrive.
    _write_chunks(second, src, 3, start=3)
    run_daily_orders_stream(spark, src + "/*", out, ckpt)
    run_daily_orders_stream(spark, src + "/*", out, ckpt)
    assert _rows(daily_orders_result(spark, out)) == _rows(daily_orders(lines))
    compact_daily_orders(spark, out)
    compact_daily_orders(spark, out)
    assert _rows(daily_orders_result(spark, out)) == _rows(daily_orders(lines))


def test_repeat_customer_stream(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    _write_chunks(lines, src, 4)
    run_positive_prefix_stream(spark, src + "/*", out, ckpt, max_files_per_trigger=1, compact_every=2)
    assert _rows(repeat_customers_result(spark, out)) == _rows(repeat_customers(lines))


def test_late_return_turns_a_prefix_off(spark):
    # Made-up lines: a purchase, then a later-arriving return on the same day.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = (os.path.join(work, d) for d in ("in", "out", "ckpt"))
    buys = [("1", "s", None, 1, "01/05/11 09:00", 10.0, "Z", None), ("1", "s", None, 1, "01/06/11 09:00", 10.0, "Z", None)]
    ret = [("2", "s", None, -1, "01/06/11 10:00", 10.0, "Z", None)]
    spark.createDataFrame(buys, INVOICE_LINES).coalesce(1).write.parquet(os.path.join(src, "a"))
    run_positive_prefix_stream(spark, src + "/*", out, ckpt)
    assert _rows(repeat_customers_result(spark, out)) == [("Z", 2)]
    spark.createDataFrame(ret, INVOICE_LINES).coalesce(1).write.parquet(os.path.join(src, "b"))
    run_positive_prefix_stream(spark, src + "/*", out, ckpt)
    assert _rows(repeat_customers_result(spark, out)) == []


def _loaded(lines):
    return lines.withColumn("file_name", F.concat(F.lit("f-"), F.pmod(F.xxhash64("InvoiceNo"), F.lit(3)).cast("string"))).withColumn(
        "line_no", F.monotonically_increasing_id()
    )


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    old, new = lines.randomSplit([0.8, 0.2], seed=11)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inc.init_clean_state(store, old)
    before = {r.customer_id: r for r in store.read(inc.FEATURES).collect()}
    loaded = _loaded(new).persist()
    inc.refresh_customers(store, loaded)
    inc.refresh_customers(store, loaded)  # re-applying the same files changes nothing
    assert _rows(store.read(inc.CLEANED)) == _rows(clean_orders(lines))
    assert _rows(store.read(inc.FEATURES)) == _rows(invoice_features(lines))
    touched = {r.CustomerID for r in new.select("CustomerID").distinct().collect()}
    after = {r.customer_id: r for r in store.read(inc.FEATURES).collect()}
    for cid, row in before.items():
        if cid not in touched:
            assert after[cid] == row


def test_merge_into_daily_orders(spark, sf001):
    lines = read_table(spark, sf001, "invoice_lines")
    old, new = lines.randomSplit([0.7, 0.3], seed=5)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inc.init_daily_orders(store, old)
    loaded = _loaded(new).persist()
    parts = loaded.select("file_name").distinct().collect()
    for p in reversed(parts):
        inc.merge_into_daily_orders(store, loaded.filter(F.col("file_name") == p.file_name))
    merged = inc.merge_into_daily_orders(store, loaded)
    assert _rows(merged) == _rows(daily_orders(lines))
