"""Customer segments by recency, frequency and spend, and the retention of monthly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Score columns: the column each rates, and whether a high value is good.
RATED = {"r_score": ("days_since_order", False), "f_score": ("frequency_dnn", True), "m_score": ("monetary_dnn", True)}
FIFTHS = [k / 5 - 1e-12 for k in range(1, 5)]  # a hair less, so that rounding never lifts a whole rank to the next one


def rfm_segments(feats: DataFrame) -> DataFrame:
    """Every feature customer rated from 1 to 5 (best) by recency, orders and spend.

    The edges of the fifths are approximate quantiles, exact up to some
    thousand customers and within a ten-thousandth of the ranks beyond, so no
    global sort is needed. Equal values get equal scores. ``segment`` joins
    the three digits; there are at most 125 of them.
    """
    rows = feats.select("customer_id", (F.col("T") - F.col("recency")).alias("days_since_order"), "frequency_dnn", "monetary_dnn")
    signed = {score: F.col(c) if high else -F.col(c) for score, (c, high) in RATED.items()}
    edges = rows.agg(*[F.percentile_approx(v, FIFTHS, 10_000).alias(score) for score, v in signed.items()]).first()
    for score, value in signed.items():
        better = [F.when(value > F.lit(edge), 1).otherwise(0) for edge in edges[score] or []]
        rows = rows.withColumn(score, sum(better, F.lit(1)).cast("long"))
    rows = rows.withColumn("segment", F.concat(*[F.col(score).cast("string") for score in RATED]))
    sizes = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_customers"))
    return rows.join(F.broadcast(sizes), "segment").select(
        "customer_id", "days_since_order", "frequency_dnn", "monetary_dnn", *RATED, "segment", "segment_customers"
    )


def cohort_retention(days: DataFrame) -> DataFrame:
    """How many customers of each monthly cohort still buy, and for how much, in every later month.

    ``days`` are daily orders. Only days with a customer, a date and a positive
    value count. A customer belongs to the month of its first such day.
    """
    bought = days.filter("customer_id IS NOT NULL AND order_date IS NOT NULL AND order_value > 0")
    # One row per customer and month, so a customer's window is as short as the calendar.
    months = bought.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("order_value").alias("order_value"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.cast("long").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("order_value").alias("order_value")
    )
    # All customers of a cohort buy in its first month, and no month has more.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", F.col("customers") / size)


def _rfm_segments_sql() -> str:
    from clvforge.plans.pipeline import INVOICE_FEATURES_SQL

    ranked = ", ".join(
        f"row_number() OVER (ORDER BY {c} {'ASC' if high else 'DESC'}) AS {score}_rank" for score, (c, high) in RATED.items()
    )
    scores = ", ".join(
        f"1 + (SELECT count(*) FROM ranked e, n WHERE e.{score}_rank IN ((n + 4) // 5, (2 * n + 4) // 5, (3 * n + 4) // 5, (4 * n + 4) // 5) "
        f"AND r.{c} {'>' if high else '<'} e.{c}) AS {score}"
        for score, (c, high) in RATED.items()
    )
    return (
        'WITH f AS (SELECT customer_id, "T" - recency AS days_since_order, frequency_dnn, monetary_dnn FROM ('
        + INVOICE_FEATURES_SQL
        + f") x), n AS (SELECT count(*) AS n FROM f), ranked AS (SELECT *, {ranked} FROM f), "
        f"scored AS (SELECT customer_id, days_since_order, frequency_dnn, monetary_dnn, {scores} FROM ranked r) "
        "SELECT *, concat(r_score, f_score, m_score) AS segment, "
        "count(*) OVER (PARTITION BY r_score, f_score, m_score) AS segment_customers FROM scored"
    )


def _cohort_retention_sql() -> str:
    from clvforge.operators.cleaning import DAILY_ORDERS_SQL

    return (
        "WITH d AS (SELECT * FROM (" + DAILY_ORDERS_SQL + ") x "
        "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_value > 0), "
        "c AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM d GROUP BY customer_id), "
        "m AS (SELECT cohort_month, datediff('month', cohort_month, order_date) AS months_since, "
        "count(DISTINCT customer_id) AS customers, sum(order_value) AS order_value FROM d JOIN c USING (customer_id) GROUP BY ALL) "
        "SELECT m.*, customers / (SELECT count(*) FROM c WHERE c.cohort_month = m.cohort_month) AS retention FROM m"
    )


# DuckDB statements: scores from exact ranks, and retention from distinct customers.
RFM_SEGMENTS_SQL = _rfm_segments_sql()
COHORT_RETENTION_SQL = _cohort_retention_sql()
