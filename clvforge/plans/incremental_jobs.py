"""Jobs: build state from invoice_lines, then apply the accepted delivered files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clvforge.plans import incremental as inc
from clvforge.plans.feed_jobs import feed_and_fields, classified_first_deliveries
from clvforge.sources import feed as fd
from clvforge.sources.tables import TableStore, read_table


def _fresh_store(spark: SparkSession, name: str) -> TableStore:
    """A new state folder for this run, so each run starts from invoice_lines."""
    base = TableStore.for_session(spark, f"clv_incremental/{name}-{uuid.uuid4().hex[:8]}")
    return base


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed, fields = feed_and_fields(spark, tables_dir)
    return fd.accepted_lines(classified_first_deliveries(feed, fields), fields)


def merge_feed_into_daily_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders updated with the accepted delivered files, each merged once."""
    store = _fresh_store(spark, "daily")
    inc.init_daily_orders(store, read_table(spark, tables_dir, "invoice_lines"))
    loaded = _accepted(spark, tables_dir)
    inc.merge_into_daily_orders(store, loaded)
    # Merging the same files again is a no-op.
    return inc.merge_into_daily_orders(store, loaded)


def _refreshed(spark: SparkSession, tables_dir: str) -> TableStore:
    store = _fresh_store(spark, "clean")
    inc.init_clean_state(store, read_table(spark, tables_dir, "invoice_lines"))
    inc.refresh_customers(store, _accepted(spark, tables_dir))
    return store


def incremental_clean_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned days refreshed for the customers of new files only."""
    return _refreshed(spark, tables_dir).read(inc.CLEANED)


def incremental_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table refreshed for the customers of new files only."""
    return _refreshed(spark, tables_dir).read(inc.FEATURES)
