"""Invoice lines → cleaned customer-days.

Plan (see ``clean_orders``): the raw lines are read once and rolled up per
customer and date prefix with a map-side partial aggregate, so a customer
holding a large share of all lines still yields at most a few hundred rows
(one per distinct date spelling). Dates are parsed only on that rollup. The
rollup is then hash-partitioned by customer once; the per-day regroup and
the per-customer window reuse that partitioning, so cleaning costs two
shuffles and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import (
    consistent_sign,
    date_prefix,
    days_until,
    invoice_day,
    line_amount,
    money_to_double,
    round_money,
)


def line_amounts(lines: DataFrame) -> DataFrame:
    """Each line's signed amount, exact and rounded to cents; repeated lines kept."""
    amount = line_amount()
    return lines.select(
        "InvoiceNo",
        "StockCode",
        "CustomerID",
        money_to_double(amount).alias("amount"),
        money_to_double(round_money(amount)).alias("amount_rounded"),
    )


def invoice_days(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct invoice date text with its prefix and parsed day."""
    texts = lines.select(F.col("InvoiceDate").alias("invoice_date")).distinct()
    return texts.select(
        "invoice_date",
        date_prefix("invoice_date").alias("date_prefix"),
        invoice_day("invoice_date", cfg.strict_dates).alias("invoice_day"),
    )


def prefix_rollup(lines: DataFrame) -> DataFrame:
    """Per customer (NULL kept as a group) and untrimmed date prefix: exact amount and unit sums.

    ``n_lines`` counts lines, repeats included.
    """
    return (
        lines.select(
            F.col("CustomerID").alias("customer_id"),
            date_prefix("InvoiceDate").alias("date_prefix"),
            line_amount().alias("amount"),
            F.col("Quantity").alias("qty"),
        )
        .groupBy("customer_id", "date_prefix")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("qty").alias("qty"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def with_order_date(rollup: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    return rollup.withColumn("order_date", invoice_day("date_prefix", cfg.strict_dates))


def positive_flag(cfg: ClvConfig):
    """1 for a date prefix before the cutoff whose unrounded net amount is above 0."""
    return F.when((F.col("order_date") < F.lit(cfg.cutoff_date)) & (F.col("amount") > 0), 1).otherwise(0)


def daily_orders_from_rollup(dated_rollup: DataFrame) -> DataFrame:
    days = dated_rollup.groupBy("customer_id", "order_date").agg(
        F.sum("amount").alias("amount"), F.sum("qty").alias("qty")
    )
    return days.select(
        "customer_id",
        "order_date",
        money_to_double(round_money("amount")).alias("order_value"),
        F.col("qty").cast("long").alias("order_qty_articles"),
    )


def daily_orders(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer (NULL its own group) and calendar day; nothing filtered."""
    return daily_orders_from_rollup(with_order_date(prefix_rollup(lines), cfg))


def positive_day_flags(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer and untrimmed date prefix before the cutoff: 1 if the net amount is positive."""
    dated = with_order_date(prefix_rollup(lines), cfg)
    return dated.filter(F.col("order_date") < F.lit(cfg.cutoff_date)).select(
        "customer_id", "date_prefix", positive_flag(cfg).cast("long").alias("positive_value")
    )


def positive_day_counts(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer with a line before the cutoff: how many date prefixes net positive."""
    return (
        positive_day_flags(lines, cfg)
        .groupBy("customer_id")
        .agg(F.sum("positive_value").cast("long").alias("cnt_positive_value"))
    )


def repeat_customers(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers with at least ``min_positive_days`` positive prefixes before the cutoff."""
    return positive_day_counts(lines.filter(F.col("CustomerID").isNotNull()), cfg).filter(
        F.col("cnt_positive_value") >= cfg.min_positive_days
    )


def latest_order_dates(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer: latest day over all its lines and the days from it to the end date."""
    dated = with_order_date(prefix_rollup(lines.filter(F.col("CustomerID").isNotNull())), cfg)
    latest = dated.groupBy("customer_id").agg(F.max("order_date").alias("latest_order"))
    return latest.withColumn("days_before_end", days_until(cfg.end_date, "latest_order"))


def active_customers(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers whose latest day is at most ``active_days`` before the end date."""
    return latest_order_dates(lines, cfg).filter(F.col("days_before_end") <= cfg.active_days)


def consistent_sign_days(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer-days whose net value and net units share a strict sign."""
    return daily_orders(lines, cfg).filter(consistent_sign())


def annotated_days(
    rollup: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG, partitioned_by_customer: bool = False
) -> DataFrame:
    """Customer-days of non-NULL customers with the per-customer eligibility measures.

    ``rollup`` is ``prefix_rollup`` output. Adds ``latest_order`` (over all
    days, whatever their sign) and ``cnt_positive_value`` (positive prefixes
    before the cutoff). Output is hash-partitioned by customer; pass
    ``partitioned_by_customer`` when the rollup already is (then nothing here
    shuffles).
    """
    dated = with_order_date(rollup, cfg).withColumn("positive", positive_flag(cfg))
    if not partitioned_by_customer:
        dated = dated.repartition("customer_id")
    days = (
        dated
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("qty").alias("qty"),
            F.sum("positive").alias("positive_prefixes"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    per_customer = Window.partitionBy("customer_id")
    measured = days.withColumn("latest_order", F.max("order_date").over(per_customer)).withColumn(
        "cnt_positive_value", F.sum("positive_prefixes").over(per_customer)
    )
    # Anonymous days go last, after their dates were parsed. A minus year is never 0 or more;
    # naming it keeps the filter from being moved below the parsing.
    size = F.coalesce(F.length("customer_id"), F.lit(-1))
    return measured.filter(F.greatest(size, -F.coalesce(F.year("order_date"), F.lit(1))) >= 0)


def eligible(cfg: ClvConfig):
    """Repeat (enough positive prefixes) and active (recent enough latest day)."""
    return (F.col("cnt_positive_value") >= cfg.min_positive_days) & (
        days_until(cfg.end_date, "latest_order") <= cfg.active_days
    )


def clean_from_annotated(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    out = days.filter(eligible(cfg)).select(
        "customer_id",
        "order_date",
        money_to_double(round_money("amount")).alias("order_value"),
        F.col("qty").cast("long").alias("order_qty_articles"),
    )
    return out.filter(consistent_sign())


def clean_orders(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned customer-days of active repeat customers.

    A customer qualifies with at least ``min_positive_days`` date prefixes
    before the cutoff whose unrounded net amount is positive, and a latest
    day (over all its lines) at most ``active_days`` before the end date.
    Its days, NULL day included, are kept when value and units share a sign.
    Anonymous lines are dropped only after their dates were parsed, so that a
    bad date fails the job whoever the line belongs to.
    """
    days = annotated_days(prefix_rollup(lines), cfg)
    return clean_from_annotated(days, cfg)


# DuckDB statement computing the cleaned customer-days under the default
# settings, written with joins so it checks the window plan independently.
CLEAN_ORDERS_SQL = """
WITH l AS (
    SELECT CustomerID AS customer_id,
           substr(InvoiceDate, 1, 8) AS date_prefix,
           strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS order_date,
           UnitPrice::DECIMAL(18, 4) * Quantity AS amount,
           Quantity AS qty
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL
),
flags AS (
    SELECT customer_id, date_prefix, CASE WHEN sum(amount) > 0 THEN 1 ELSE 0 END AS positive_value
    FROM l WHERE order_date < DATE '2011-08-08'
    GROUP BY customer_id, date_prefix
),
repeaters AS (
    SELECT customer_id FROM flags GROUP BY customer_id HAVING sum(positive_value) >= 2
),
latest AS (
    SELECT customer_id, max(order_date) AS latest_order FROM l GROUP BY customer_id
),
days AS (
    SELECT customer_id, order_date, round(sum(amount), 2) AS order_value, sum(qty) AS order_qty_articles
    FROM l GROUP BY customer_id, order_date
)
SELECT d.customer_id,
       d.order_date,
       d.order_value::DOUBLE AS order_value,
       d.order_qty_articles::BIGINT AS order_qty_articles
FROM days d
JOIN repeaters r ON r.customer_id = d.customer_id
JOIN latest a ON a.customer_id = d.customer_id
WHERE date_diff('day', a.latest_order, DATE '2011-12-12') <= 90
  AND ((d.order_value > 0 AND d.order_qty_articles > 0) OR (d.order_value < 0 AND d.order_qty_articles < 0))
"""


# DuckDB statements for the single cleaning operators, default settings.
# Each line's day, prefix and exact amount, as a common table expression.
_LINES_CTE = """
WITH l AS (
    SELECT CustomerID AS customer_id,
           substr(InvoiceDate, 1, 8) AS date_prefix,
           strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS order_date,
           UnitPrice::DECIMAL(18, 4) * Quantity AS amount,
           Quantity AS qty
    FROM invoice_lines
)
"""

LINE_AMOUNTS_SQL = """
SELECT InvoiceNo, StockCode, CustomerID,
       (UnitPrice::DECIMAL(18, 4) * Quantity)::DOUBLE AS amount,
       round(UnitPrice::DECIMAL(18, 4) * Quantity, 2)::DOUBLE AS amount_rounded
FROM invoice_lines
"""

INVOICE_DAYS_SQL = """
SELECT DISTINCT InvoiceDate AS invoice_date,
       substr(InvoiceDate, 1, 8) AS date_prefix,
       strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS invoice_day
FROM invoice_lines
"""

DAILY_ORDERS_SQL = _LINES_CTE + """
SELECT customer_id, order_date,
       round(sum(amount), 2)::DOUBLE AS order_value,
       sum(qty)::BIGINT AS order_qty_articles
FROM l GROUP BY customer_id, order_date
"""

POSITIVE_DAY_FLAGS_SQL = _LINES_CTE + """
SELECT customer_id, date_prefix, (CASE WHEN sum(amount) > 0 THEN 1 ELSE 0 END)::BIGINT AS positive_value
FROM l WHERE order_date < DATE '2011-08-08'
GROUP BY customer_id, date_prefix
"""

POSITIVE_DAY_COUNTS_SQL = (
    "SELECT customer_id, sum(positive_value)::BIGINT AS cnt_positive_value FROM ("
    + POSITIVE_DAY_FLAGS_SQL
    + ") f GROUP BY customer_id"
)

REPEAT_CUSTOMERS_SQL = (
    "SELECT * FROM (" + POSITIVE_DAY_COUNTS_SQL + ") c WHERE customer_id IS NOT NULL AND cnt_positive_value >= 2"
)

LATEST_ORDER_DATES_SQL = _LINES_CTE + """
SELECT customer_id, max(order_date) AS latest_order,
       date_diff('day', max(order_date), DATE '2011-12-12')::BIGINT AS days_before_end
FROM l WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

ACTIVE_CUSTOMERS_SQL = "SELECT * FROM (" + LATEST_ORDER_DATES_SQL + ") a WHERE days_before_end <= 90"

CONSISTENT_SIGN_DAYS_SQL = (
    "SELECT * FROM (" + DAILY_ORDERS_SQL + ") d WHERE (order_value > 0 AND order_qty_articles > 0) "
    "OR (order_value < 0 AND order_qty_articles < 0)"
)
