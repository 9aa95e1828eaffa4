"""Returned units matched to the purchases they reverse, oldest purchase first.

Per customer and product, bought units are numbered in order of their day, and so
are the returned units that find a purchase. Number k of one is number k of the
other, so a return reverses the purchases whose numbers overlap with its own. A
return that exceeds all units bought so far stays unmatched by the excess, and
so far unmatched units are the largest such excess up to that day. All of this
is running sums over days, without a loop over units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import date_prefix, invoice_day


#: Lines whose days are sorted by one task, about.
TASK_LINES = 200_000


def product_days(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units bought and returned per customer, product and day; lines without any of them are left out.

    Lines are summed per date text first, so that dates are parsed once per text and customer.
    They are shuffled by customer and product before that, which serves all later steps too.
    """
    quantity = F.col("Quantity")
    by_text = (
        lines.filter(F.col("CustomerID").isNotNull() & quantity.isNotNull())
        .select(F.col("CustomerID").alias("customer_id"), "StockCode", date_prefix("InvoiceDate").alias("date_prefix"), "Quantity")
        .repartition(lines.count() // TASK_LINES + 1, "customer_id", "StockCode")
        .groupBy("customer_id", "StockCode", "date_prefix")
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("bought"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("returned"),
        )
    )
    return (
        by_text.withColumn("day", invoice_day("date_prefix", cfg.strict_dates))
        .filter(F.col("day").isNotNull())
        .groupBy("customer_id", "StockCode", "day")
        .agg(F.sum("bought").alias("bought"), F.sum("returned").alias("returned"))
    )


def matched_returns(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units per customer_id, StockCode, return_date and purchase_date; NULL purchase_date for unmatched units."""
    product = ["customer_id", "StockCode"]
    so_far = Window.partitionBy(*product).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*product).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        product_days(lines, cfg)
        .withColumn("bought_to", F.sum("bought").over(so_far))
        .withColumn("returned_to", F.sum("returned").over(so_far))
        .withColumn("excess", F.col("returned_to") - F.col("bought_to"))
        .withColumn("unmatched_to", F.greatest(F.max("excess").over(so_far), F.lit(0)))
        .withColumn("unmatched_from", F.greatest(F.coalesce(F.max("excess").over(before), F.lit(0)), F.lit(0)))
    )
    returns = days.filter("returned > 0").select(
        *product,
        F.col("day").alias("return_date"),
        (F.col("unmatched_to") - F.col("unmatched_from")).alias("unmatched"),
        (F.col("returned_to") - F.col("returned") - F.col("unmatched_from")).alias("match_from"),
        (F.col("returned_to") - F.col("unmatched_to")).alias("match_to"),
    )
    purchases = days.filter("bought > 0").select(
        *product, F.col("day").alias("purchase_date"), (F.col("bought_to") - F.col("bought")).alias("bought_from"), "bought_to"
    )
    overlap = F.least("match_to", "bought_to") - F.greatest("match_from", "bought_from")
    columns = [*product, "return_date", "purchase_date"]
    matched = (
        returns.join(purchases, product)
        .filter((F.col("match_from") < F.col("bought_to")) & (F.col("bought_from") < F.col("match_to")))
        .select(*columns, overlap.cast("long").alias("units"))
    )
    unmatched = returns.filter("unmatched > 0").withColumn("purchase_date", F.lit(None).cast("date"))
    return matched.unionByName(unmatched.select(*columns, F.col("unmatched").cast("long").alias("units")))
