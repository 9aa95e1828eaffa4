"""Monthly refresh of the loaded lines, cleaned days and features, with a report of what each run changed.

The tables start from the lines at hand. Each run then adds the files first
delivered in one month and refreshes only the customers with new lines (see
``clvforge.plans.incremental``). Lines are kept by month of loading, so a run
adds a folder and leaves the others alone. The report's row is committed with
the tables: a month is either done, with its row, or not begun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.plans import incremental as inc
from clvforge.plans.feed_jobs import classified_first_deliveries, feed_and_fields
from clvforge.schemas import FEATURE_COLUMNS, INVOICE_LINE_COLUMNS
from clvforge.sources import feed as fd
from clvforge.sources.tables import TableStore, read_table

LINES = "clean_state/data_source"
RUNS = "clean_state/refresh_runs"
RUN_COLUMNS = (
    "delivery_month date, files long, lines long, customers long, "
    "features_added long, features_changed long, features_removed long, feature_rows long"
)
#: Feature values count as changed from this difference on.
LEAST_CHANGE = 0.00001


def delivery_months(feed: DataFrame) -> DataFrame:
    """Per file the first day of the month (UTC) in which it first arrived."""
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("first_at"))
    day = F.expr("date_add(DATE'1970-01-01', cast(floor(unix_micros(first_at) / 86400000000) as int))")
    return first.select("file_name", F.trunc(day, "month").alias("delivery_month"))


def start_tables(store: TableStore, lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> None:
    """Build all tables from the lines at hand; the report starts empty."""
    group = store.start_group("clean_state")
    kept = group.write(LINES, lines.select(INVOICE_LINE_COLUMNS).withColumn("part", F.lit("start")), ["start"])
    inc.write_clean_state(group, kept, cfg)
    group.write(RUNS, store.spark.createDataFrame([], RUN_COLUMNS + ", part string"), [])
    group.commit()


def feature_changes(before: DataFrame, after: DataFrame) -> dict[str, int]:
    """How many customers gained or lost their feature row, or have another one."""
    old, new = before.alias("old"), after.alias("new")
    differs = F.lit(False)
    for name in FEATURE_COLUMNS[1:]:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        differs = differs | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) >= LEAST_CHANGE, F.lit(False))
    had, has = F.col("old.customer_id").isNotNull(), F.col("new.customer_id").isNotNull()
    counts = old.join(new, F.col("old.customer_id") == F.col("new.customer_id"), "full").agg(
        F.count_if(~had).alias("features_added"),
        F.count_if(had & has & differs).alias("features_changed"),
        F.count_if(~has).alias("features_removed"),
    )
    return counts.first().asDict()


def refresh_month(store: TableStore, month: dt.date, loaded: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> None:
    """Add the lines of one month's files, with their ``file_name``; a month already done is left as it is."""
    part = month.isoformat()
    if part in store.parted_tables("clean_state")["refresh_runs"]["parts"]:
        return
    group = store.start_group("clean_state", keep_parts=True)
    lines = group.write(LINES, loaded.select(INVOICE_LINE_COLUMNS).withColumn("part", F.lit(part)), [part])
    before, after = inc.refresh_buckets(store, group, lines, cfg)
    sizes = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("CustomerID").alias("customers")).first().asDict()
    row = {
        "delivery_month": month,
        "files": loaded.select("file_name").distinct().count(),
        **sizes,
        **feature_changes(before, after),
        "feature_rows": group.read(inc.FEATURES).count(),
    }
    names = [c.split()[0] for c in RUN_COLUMNS.split(", ")]
    report = store.spark.createDataFrame([tuple(row[n] for n in names)], RUN_COLUMNS)
    group.write(RUNS, report.withColumn("part", F.lit(part)), [part])
    group.commit()


def refresh_by_month(store: TableStore, loaded: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run all months of ``loaded`` that are not done yet, in order, and return the report.

    ``loaded`` holds the lines of accepted files with ``file_name`` and ``delivery_month``.
    """
    months = [r[0] for r in loaded.select("delivery_month").distinct().orderBy("delivery_month").collect()]
    for month in months:
        refresh_month(store, month, loaded.filter(F.col("delivery_month") == F.lit(month)), cfg)
    return store.read(RUNS)


def refresh_by_delivery_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from the invoice lines, then refresh once per month of accepted deliveries; report each run."""
    store = TableStore.for_session(spark, f"clv_monthly/{dt.datetime.now():%Y%m%d%H%M%S%f}")
    start_tables(store, read_table(spark, tables_dir, "invoice_lines"))
    feed, fields = feed_and_fields(spark, tables_dir)
    accepted = fd.accepted_lines(classified_first_deliveries(feed, fields), fields)
    by_month = accepted.join(delivery_months(feed), "file_name")
    return refresh_by_month(store, store.write("accepted_lines", by_month, partition_by=["delivery_month"]))
