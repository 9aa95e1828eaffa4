"""Running per-customer state while invoice lines stream in.

No watermark is set: a line for an old day still updates its group, so no
line is dropped for lateness. State is one entry per group (customer-day or
customer-prefix), the size of the daily order table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import date_prefix, invoice_day, line_amount, money_to_double, round_money
from clvforge.schemas import INVOICE_LINES
from clvforge.streaming.changelog import ChangeLog

DAY_STATE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("amount", T.DecimalType(38, 4)),
        T.StructField("qty", T.LongType()),
    ]
)
# By default a stream skips files a week older than the newest one.
ANY_AGE = "36500d"
PREFIX_STATE = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("date_prefix", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 4)),
    ]
)


def _lines_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int) -> DataFrame:
    stream = spark.readStream.schema(INVOICE_LINES).option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.option("maxFileAge", ANY_AGE).parquet(source_dir)


def _run(agg: DataFrame, log: ChangeLog, checkpoint_dir: str, available_now: bool, snapshot=None,
         compact_every: int = 50):
    """Stream ``agg`` into the change log; every ``compact_every`` batches fold it into a snapshot."""

    def handle(batch, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if snapshot is not None and compact_every and (batch_id + 1) % compact_every == 0:
            snapshot()

    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_daily_orders_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_dir: str,
    cfg: ClvConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Keep exact net value and units per customer and day across batches."""
    agg = (
        _lines_stream(spark, source_dir, max_files_per_trigger)
        .select(
            F.col("CustomerID").alias("customer_id"),
            invoice_day("InvoiceDate", cfg.strict_dates).alias("order_date"),
            line_amount().alias("amount"),
            F.col("Quantity").alias("qty"),
        )
        .groupBy("customer_id", "order_date")
        .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"))
    )
    return _run(
        agg, ChangeLog(spark, out_root), checkpoint_dir, available_now,
        snapshot=lambda: compact_daily_orders(spark, out_root), compact_every=compact_every,
    )


DAY_KEYS, DAY_VALUES = ["customer_id", "order_date"], ["amount", "qty"]
PREFIX_KEYS, PREFIX_VALUES = ["customer_id", "date_prefix"], ["amount"]


def compact_daily_orders(spark: SparkSession, out_root: str) -> None:
    """Snapshot the running customer-day totals so later reads skip old batches."""
    ChangeLog(spark, out_root).snapshot(DAY_KEYS, DAY_VALUES, DAY_STATE)


def compact_positive_prefixes(spark: SparkSession, out_root: str) -> None:
    ChangeLog(spark, out_root).snapshot(PREFIX_KEYS, PREFIX_VALUES, PREFIX_STATE)


def daily_orders_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Current daily orders; rounding applies to each group's exact total."""
    cur = ChangeLog(spark, out_root).current(DAY_KEYS, DAY_VALUES, DAY_STATE)
    return cur.select(
        "customer_id",
        "order_date",
        money_to_double(round_money("amount")).alias("order_value"),
        F.col("qty").cast("long").alias("order_qty_articles"),
    )


def run_positive_prefix_stream(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    checkpoint_dir: str,
    cfg: ClvConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    compact_every: int = 50,
):
    """Keep the exact net amount per customer and date prefix before the cutoff."""
    lines = _lines_stream(spark, source_dir, max_files_per_trigger).filter(F.col("CustomerID").isNotNull())
    agg = (
        lines.select(
            F.col("CustomerID").alias("customer_id"),
            date_prefix("InvoiceDate").alias("date_prefix"),
            invoice_day("InvoiceDate", cfg.strict_dates).alias("order_date"),
            line_amount().alias("amount"),
        )
        .filter(F.col("order_date") < F.lit(cfg.cutoff_date))
        .groupBy("customer_id", "date_prefix")
        .agg(F.sum("amount").alias("amount"))
    )
    return _run(
        agg, ChangeLog(spark, out_root), checkpoint_dir, available_now,
        snapshot=lambda: compact_positive_prefixes(spark, out_root), compact_every=compact_every,
    )


def repeat_customers_result(spark: SparkSession, out_root: str, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers whose current positive prefixes before the cutoff reach ``min_positive_days``.

    A prefix's flag follows its current exact sum, so a late return can turn
    it off and take the customer out of the set again.
    """
    cur = ChangeLog(spark, out_root).current(PREFIX_KEYS, PREFIX_VALUES, PREFIX_STATE)
    counts = cur.groupBy("customer_id").agg(
        F.sum(F.when(F.col("amount") > 0, 1).otherwise(0)).cast("long").alias("cnt_positive_value")
    )
    return counts.filter(F.col("cnt_positive_value") >= cfg.min_positive_days)
