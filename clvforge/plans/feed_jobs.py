"""Jobs over the delivered-file table: validation, file status, loading, declared tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.sources import feed as fd
from clvforge.sources.feed_ledger import FeedLedger, resume_ingest
from clvforge.sources.tables import TableStore, read_table, shared_dir, written

QUARANTINE_TABLE = "feed_quarantine"
LOADED_TABLE = "data_source"
REJECTED_TABLE = "rejected_files"


def source_key(path: str) -> str:
    """A short, stable name for per-source state (ledgers, checkpoints)."""
    return hashlib.md5(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def feed_and_fields(spark: SparkSession, tables_dir: str):
    feed = read_table(spark, tables_dir, "invoice_feed")
    fields = fd.declared_fields(read_table(spark, tables_dir, "field_specs"))
    return feed, fields


def classified_first_deliveries(feed: DataFrame, fields) -> DataFrame:
    folder = f"{shared_dir(feed.sparkSession)}/clv_classified/{uuid.uuid4().hex}"
    return written(fd.classify_lines(fd.first_deliveries(feed), fields), folder)


def validate_invoice_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the bad lines of each file's first delivery, with the first rule each breaks."""
    feed, fields = feed_and_fields(spark, tables_dir)
    bad = fd.bad_lines(fd.classify_lines(fd.first_deliveries(feed), fields))
    return TableStore.for_session(spark).write(QUARANTINE_TABLE, bad)


def feed_file_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: deliveries, first arrival, data and bad lines, accepted."""
    feed, fields = feed_and_fields(spark, tables_dir)
    return fd.feed_file_status(feed, fields)


def ingest_feed(spark: SparkSession, feed: DataFrame, fields, store: TableStore) -> DataFrame:
    """Load accepted files into the line table (a full replacement) and store quarantine and rejects."""
    classified = classified_first_deliveries(feed, fields)
    store.write(QUARANTINE_TABLE, fd.bad_lines(classified))
    store.write(
        REJECTED_TABLE,
        fd.file_outcomes(classified).filter(~F.col("accepted")).select("file_name", "data_lines", "bad_lines"),
    )
    return store.write(LOADED_TABLE, fd.accepted_lines(classified, fields))


def ingest_invoice_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load accepted delivered files into the typed line table; quarantine the rest."""
    feed, fields = feed_and_fields(spark, tables_dir)
    return ingest_feed(spark, feed, fields, TableStore.for_session(spark))


def create_declared_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create one empty typed table per declared schema; return the declared columns."""
    specs = read_table(spark, tables_dir, "field_specs")
    store = TableStore.for_session(spark, "clv_declared")
    for name, schema in fd.declared_schemas(specs).items():
        store.create_empty(name, schema)
    return fd.declared_tables(specs)


def resume_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load files one bounded step at a time in arrival order; rerunning resumes, never repeats."""
    feed, fields = feed_and_fields(spark, tables_dir)
    ledger = FeedLedger(spark, f"{shared_dir(spark)}/clv_feed_resume/{source_key(tables_dir)}", fields)
    return resume_ingest(feed, ledger, files_per_step=64, full_steps=32)
