"""Customers reported as soon as they fall inactive, while delivered files stream in.

Two streams follow each other. The first loads the delivered files and passes
on the order days of the accepted ones. The second keeps the order days of every
customer, and with each batch also reports the customers without a line in it
whose time has run out. Time follows the arrival of the deliveries, so a history
that is read again gives the same reports. A late file changes the customer's
order days, and with them all spells reported before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG
from clvforge.sources.feed import INGEST_INVOICE_FEED_SQL
from clvforge.sources.feed_ledger import FeedLedger
from clvforge.streaming.changelog import ChangeLog
from clvforge.streaming.customer_days import ANY_AGE
from clvforge.streaming.feed_stream import run_feed_stream

ORDER_DAYS = "customer_id string, day int, received_at timestamp"
# Days are counted from 1970-01-01; ``heard`` is when the customer's newest delivery came, and ``inactive`` tells
# whether the customer was inactive at the time of the report.
HISTORY = "customer_id string, days array<int>, heard timestamp, inactive boolean"
DAY_MS = 86_400_000


def report_to(log: ChangeLog, active_days: int, disorder: str) -> Callable[[DataFrame, int], None]:
    """The function that reports a batch's changed histories, and the customers who fell inactive without a new line."""

    def report(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            told = log.current(["customer_id"], ["days", "heard", "inactive"], HISTORY)
            heard = changed.select("heard").unionByName(told.select("heard"))
            now = heard.select(F.unix_millis(F.max("heard") - F.expr(f"INTERVAL {disorder}"))).first()[0]
            run_out = (F.element_at("days", -1).cast("long") + active_days + 1) * DAY_MS <= F.lit(now)
            silent = told.filter(~F.col("inactive") & run_out).drop("inactive").join(changed, "customer_id", "left_anti")
            log.write_batch(changed.unionByName(silent).withColumn("inactive", run_out), batch_id)
        finally:
            changed.unpersist()

    return report


def run_inactivity_stream(
    spark: SparkSession,
    source_dir: str,
    ledger: FeedLedger,
    work_dir: str,
    active_days: int = DEFAULT_CONFIG.active_days,
    max_files_per_trigger: int = 1,
    disorder: str = "1 day",
    full_batches: int | None = None,
) -> ChangeLog:
    """Drain the delivered files of ``source_dir`` and return the log of reports.

    Call it again, with the same ``work_dir``, to go on with files that came
    since, or after a stop. Deliveries may arrive out of order by ``disorder``.
    ``full_batches`` is that of ``run_feed_stream``.
    """
    days_dir = f"{work_dir}/order_days"

    def pass_on(step_id: str) -> None:
        # A repeated step writes its days again, which changes nothing in a set of days.
        ledger.order_days(step_id).write.mode("append").parquet(days_dir)

    run_feed_stream(
        spark, source_dir, ledger, f"{work_dir}/feed_checkpoint", max_files_per_trigger=max_files_per_trigger, after_step=pass_on,
        full_batches=full_batches,
    )
    log = ChangeLog(spark, f"{work_dir}/reports")
    days = spark.readStream.schema(ORDER_DAYS).option("maxFileAge", ANY_AGE).parquet(days_dir)
    histories = days.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("day")).alias("days"), F.max("received_at").alias("heard")
    )
    query = (
        histories.writeStream.outputMode("update")
        .foreachBatch(report_to(log, active_days, disorder))
        .option("checkpointLocation", f"{work_dir}/days_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def inactive_spells(
    log: ChangeLog, until: dt.date = DEFAULT_CONFIG.end_date, active_days: int = DEFAULT_CONFIG.active_days
) -> DataFrame:
    """customer_id, last_order, inactive_from and returned_on of every spell that begins on or before ``until``.

    Follows each customer's latest report. An order on the first inactive day
    prevents the spell; ``returned_on`` is null while the customer stays away.
    """
    current = log.current(["customer_id"], ["days", "inactive"], HISTORY)
    pairs = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("next")))
    spells = current.select("customer_id", F.inline(pairs)).withColumn("start", F.col("day") + active_days + 1)
    spells = spells.filter((F.col("next").isNull() | (F.col("next") > F.col("start"))) & (F.col("start") <= F.unix_date(F.lit(until))))
    dates = {"last_order": "day", "inactive_from": "start", "returned_on": "next"}
    return spells.select("customer_id", *[F.date_from_unix_date(c).alias(name) for name, c in dates.items()])


# The same spells from the whole feed at once, in DuckDB.
INACTIVE_SPELLS_SQL = f"""
WITH loaded AS ({INGEST_INVOICE_FEED_SQL}),
days AS (
    SELECT DISTINCT CustomerID AS customer_id, strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS day
    FROM loaded WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
),
n AS (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM days)
SELECT customer_id, day AS last_order, day + 91 AS inactive_from, next AS returned_on
FROM n WHERE (next IS NULL OR next > day + 91) AND day + 91 <= DATE '2011-12-12'
"""
