"""The feature table as it stood at every month's end, as a training panel over time.

One plan serves all months. Customer-days are summed per customer and month, and
running sums over a customer's months give what was known at each month's end.
A month without orders repeats the sums of the month before, so such rows are
made only at the end, by spreading each month's sums up to the next order month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.operators.features import day_rollup, measures_at, spend_in_range, with_clips
from clvforge.schemas import FEATURE_COLUMNS

#: A calendar of more months than this is taken for bad dates.
MAX_MONTHS = 2400


def order_months(days: DataFrame) -> list:
    """First days of all months that hold an order date, in order."""
    months = days.filter(F.col("order_date").isNotNull()).select(F.trunc("order_date", "month").alias("month")).distinct()
    rows = months.orderBy("month").limit(MAX_MONTHS + 1).collect()
    if len(rows) > MAX_MONTHS:
        raise ValueError(f"order dates spread over more than {MAX_MONTHS} months")
    return [r["month"] for r in rows]


def month_end_features(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """``customer_features`` with the last day of every month as the cutoff, one row per month end and customer.

    The months are those with an order date of any row. ``cfg`` gives limits and
    caps; its cutoff is not used.
    """
    months = order_months(days)
    monthly = (
        day_rollup(days, cfg)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("order_date").alias("n"),
            F.min("order_date").alias("first_obs"),
            F.max("order_date").alias("last_obs"),
            F.min_by("value_sum", "order_date").alias("first_day_sum"),
            *[F.sum(c).alias(c) for c in ("value_sum", "value_cnt", "qty_sum", "qty_cnt", "low_cnt")],
        )
    )
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Days without a date count in the target alone.
    dated = monthly.withColumn("target_sum", F.sum("value_sum").over(customer)).filter(F.col("month").isNotNull())
    sums = dated.select(
        "customer_id",
        "month",
        "target_sum",
        F.lead("month").over(in_order).alias("next_month"),
        F.sum("n").over(so_far).alias("n"),
        F.first("first_obs").over(so_far).alias("first_obs"),
        F.first("first_day_sum").over(so_far).alias("first_day_sum"),
        F.max("last_obs").over(so_far).alias("last_obs"),
        F.sum("value_sum").over(so_far).alias("obs_sum"),
        F.sum("value_cnt").over(so_far).alias("obs_cnt"),
        *[F.sum(c).over(so_far).alias(c) for c in ("qty_sum", "qty_cnt", "low_cnt")],
    )
    calendar = F.array(*map(F.lit, months)).cast("array<date>")
    lasting = F.filter(calendar, lambda m: (m >= F.col("month")) & (F.col("next_month").isNull() | (m < F.col("next_month"))))
    known = sums.withColumn("month_end", F.explode(lasting)).withColumn("month_end", F.last_day("month_end"))
    measures = measures_at(known, F.col("month_end"), "month_end")
    return with_clips(measures, cfg, "month_end").filter(spend_in_range(cfg)).select("month_end", *FEATURE_COLUMNS)


def _month_end_features_sql() -> str:
    from clvforge.operators.features import CUSTOMER_FEATURES_SQL

    changes = {
        "DATE '2011-08-08'": "month_end",
        "SELECT d.*, CASE": "SELECT e.month_end, d.*, CASE",
        "FROM d JOIN firsts f ON f.customer_id = d.customer_id": (
            "FROM d JOIN firsts f ON f.customer_id = d.customer_id CROSS JOIN month_ends e"
        ),
        "m AS (\n    SELECT customer_id,": "m AS (\n    SELECT month_end, customer_id,",
        "FROM obs GROUP BY customer_id": "FROM obs GROUP BY month_end, customer_id",
        "SELECT customer_id,\n       s::DOUBLE": "SELECT month_end, customer_id,\n       s::DOUBLE",
    }
    one_month = CUSTOMER_FEATURES_SQL
    for old, new in changes.items():
        one_month = one_month.replace(old, new)
    return "WITH month_ends AS (SELECT DISTINCT last_day(order_date) AS month_end FROM customer_days WHERE order_date IS NOT NULL)\n" + one_month


# DuckDB statement: the feature statement with every month's end as a cutoff of its own.
MONTH_END_FEATURES_SQL = _month_end_features_sql()
