"""Delivered-file judging, loading, resuming and the versioned store, on made-up files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clvforge.sources import feed as fd
from clvforge.sources.feed_ledger import FeedLedger, resume_ingest
from clvforge.sources.tables import TableStore
from clvforge.schemas import INVOICE_FEED

FIELDS = [
    ("InvoiceNo", "STRING"), ("StockCode", "STRING"), ("Description", "STRING"), ("Quantity", "INTEGER"),
    ("InvoiceDate", "STRING"), ("UnitPrice", "FLOAT"), ("CustomerID", "STRING"), ("Country", "STRING"),
]

T0 = dt.datetime(2011, 6, 1, 3, 0, 0)


def _feed_rows():
    # Made-up delivered files: good lines, quoting, every kind of bad line, blank lines and re-deliveries.
    good = [
        '1,10,"FRAME 5"" x 7"", RED",2,06/01/11 10:00,1.50,C1,United Kingdom',
        "1,11,PLAIN,3,6/1/11 9:05,0.2,,France",
        "",
    ]
    bad = [
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        "2,12,X,twelve,06/02/11 10:00,1.00,C2,UK",
        '2,13,X,1,06/02/11 10:00,"1,50",C2,UK',
        "2,14,X,1,06/02/11 10:00,1.00,C2",
        '2,15,"unclosed,1,06/02/11 10:00,1.00,C2,UK',
        "2,16,X,3.0,06/02/11 10:00,1.00,C2,UK",
        "2,17,X,99999999999999999999,06/02/11 10:00,1.00,C2,UK",
    ]
    rows = []
    for i, line in enumerate(good, 1):
        rows.append(("inbound/a.csv", i, T0, line))
        rows.append(("inbound/a.csv", i, T0 + dt.timedelta(days=2), line))  # second delivery
    for i, line in enumerate(bad, 1):
        rows.append(("inbound/b.csv", i, T0 + dt.timedelta(hours=1), line))
    rows.append(("inbound/c.csv", 1, T0 + dt.timedelta(hours=2), "3,20,Y,-4,06/03/11 11:00,-2.5,C3,Österreich"))
    rows.append(("inbound/d.csv", 1, T0 + dt.timedelta(hours=3), ""))
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(_feed_rows(), INVOICE_FEED)


def test_reasons(spark, feed):
    bad = {r.line_no: r.reason for r in fd.bad_lines(fd.classify_lines(fd.first_deliveries(feed), FIELDS)).collect()}
    assert bad == {
        1: "bad_quantity",
        2: "bad_quantity",
        3: "bad_price",
        4: "field_count",
        5: "field_count",
        6: "bad_quantity",
        7: "bad_quantity",
    }


def test_accepted_lines_are_typed_and_unquoted(spark, feed):
    classified = fd.classify_lines(fd.first_deliveries(feed), FIELDS)
    rows = sorted(fd.accepted_lines(classified, FIELDS).collect(), key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name, r.line_no) for r in rows] == [("inbound/a.csv", 1), ("inbound/a.csv", 2), ("inbound/c.csv", 1)]
    assert rows[0].Description == 'FRAME 5" x 7", RED'
    assert rows[1].CustomerID is None and rows[1].UnitPrice == 0.2
    assert rows[2].Quantity == -4 and rows[2].UnitPrice == -2.5 and rows[2].Country == "Österreich"


def test_file_status(spark, feed):
    status = {r.file_name: r for r in fd.feed_file_status(feed, FIELDS).collect()}
    assert status["inbound/a.csv"].deliveries == 2 and status["inbound/a.csv"].data_lines == 2
    assert status["inbound/b.csv"].bad_lines == 7 and not status["inbound/b.csv"].accepted
    assert status["inbound/d.csv"].data_lines == 0 and status["inbound/d.csv"].accepted


def test_resume_after_stops_equals_one_run(spark, feed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = FeedLedger(spark, os.path.join(root, "once"), FIELDS)
    full = {tuple(r) for r in resume_ingest(feed, once).collect()}
    stepped = FeedLedger(spark, os.path.join(root, "stepped"), FIELDS)
    for _ in range(10):
        resume_ingest(feed, stepped, files_per_step=1, max_steps=1, compact_every=2)
    again = {tuple(r) for r in resume_ingest(feed, stepped, files_per_step=1).collect()}
    assert again == full and len(full) == 3
    ledger = {r.file_name: r.status for r in stepped.ledger().collect()}
    assert ledger == {"inbound/a.csv": "loaded", "inbound/b.csv": "rejected", "inbound/c.csv": "loaded", "inbound/d.csv": "loaded"}
    assert stepped.ledger().count() == 4


def test_uncommitted_step_is_invisible(spark, feed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger = FeedLedger(spark, root, FIELDS)
    # A step folder without its commit marker, as a stopped run leaves it.
    feed.limit(1).write.parquet(os.path.join(root, "steps", "s000000000000--dead", "lines"))
    assert ledger.committed_steps() == []
    assert resume_ingest(feed, ledger).count() == 3


def test_store_replaces_and_ignores_partial_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.write("t", spark.range(5))
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3
    spark.range(100).write.parquet(os.path.join(store.root, "t", "v99999999999999999999-partial"))
    os.remove(os.path.join(store.root, "t", "v99999999999999999999-partial", "_SUCCESS"))
    assert store.read("t").count() == 3


def test_declared_schemas(spark, data_dir):
    specs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "field_specs.parquet"))
    schemas = fd.declared_schemas(specs)
    assert [f.name for f in schemas["data_source"].fields][:4] == ["InvoiceNo", "StockCode", "Description", "Quantity"]
    assert schemas["data_source"]["Quantity"].dataType.simpleString() == "bigint"
    assert fd.declared_fields(specs) == FIELDS


def test_unknown_type_is_refused(spark):
    with pytest.raises(ValueError):
        fd.classify_lines(spark.createDataFrame([("f", 1, T0, "x")], INVOICE_FEED), [("a", "BLOB")])


def test_empty_lines_skipped(spark, feed):
    classified = fd.classify_lines(feed, FIELDS)
    assert classified.filter(F.col("line") == "").count() == 0


def _deliver(spark, rows, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, INVOICE_FEED).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_stream_ingest_restarts_exactly_once(spark, feed):
    from clvforge.streaming.feed_stream import run_feed_stream

    rows = _feed_rows()
    by_delivery = {}
    for r in rows:
        by_delivery.setdefault((r[0], r[2]), []).append(r)
    ordered = sorted(by_delivery.items(), key=lambda kv: kv[0][1])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    ledger = FeedLedger(spark, os.path.join(work, "ledger"), FIELDS)
    base = 1_300_000_000
    half = len(ordered) // 2
    for i, (_, part) in enumerate(ordered[:half]):
        _deliver(spark, part, src, f"d{i:03d}", base + i)
    run_feed_stream(spark, src + "/*", ledger, ckpt, max_files_per_trigger=1)
    for i, (_, part) in enumerate(ordered[half:], start=half):
        _deliver(spark, part, src, f"d{i:03d}", base + i)
    run_feed_stream(spark, src + "/*", ledger, ckpt, max_files_per_trigger=2, compact_every=1)
    run_feed_stream(spark, src + "/*", ledger, ckpt, max_files_per_trigger=2)
    expected = {tuple(r) for r in fd.accepted_lines(fd.classify_lines(fd.first_deliveries(feed), FIELDS), FIELDS).collect()}
    got = [tuple(r) for r in ledger.loaded_lines().collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {r.file_name for r in ledger.quarantine().collect()} == {"inbound/b.csv"}


def test_a_large_backlog_makes_steps_larger_instead_of_more(spark, feed):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once, stepped = (FeedLedger(spark, f"{root}/{name}", FIELDS) for name in ("once", "stepped"))
    full = {tuple(r) for r in resume_ingest(feed, once).collect()}
    assert feed.select("file_name").distinct().count() > 2
    assert {tuple(r) for r in resume_ingest(feed, stepped, files_per_step=1, full_steps=2).collect()} == full
    assert len(stepped.committed_steps()) == 2
