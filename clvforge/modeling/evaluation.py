"""Judging a lifetime-value model by how well it ranks customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_deciles(
    scored: DataFrame, pred_col: str = "predicted_monetary", label_col: str = "label", buckets: int = 10,
    accuracy: int = 10000,
) -> DataFrame:
    """Customers split into buckets of predicted value, with realised value and lift per bucket.

    Bucket boundaries are approximate quantiles of the predictions (one
    aggregate; the boundaries are ``buckets - 1`` numbers), so no global sort
    or single-partition window over customers is needed. Bucket 1 holds the
    highest predictions. lift = the bucket's mean realised value over the
    mean over all scored customers.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = scored.agg(F.percentile_approx(pred_col, qs, accuracy)).first()[0] or []
    pred = F.col(pred_col)
    above = sum((F.when(pred > F.lit(float(b)), 1).otherwise(0) for b in bounds), F.lit(0))
    rows = scored.filter(pred.isNotNull() & F.col(label_col).isNotNull()).withColumn(
        "bucket", (F.lit(buckets) - above).cast("long")
    )
    per = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min(pred_col).alias("min_predicted"),
        F.avg(pred_col).alias("mean_predicted"),
        F.avg(label_col).alias("mean_realised"),
        F.sum(label_col).alias("total_realised"),
    )
    # The grouped result has at most ``buckets`` rows, so a global window over it is cheap.
    everything = Window.partitionBy()
    return per.select(
        "bucket",
        F.col("customers").cast("long"),
        "min_predicted",
        "mean_predicted",
        "mean_realised",
        (F.col("total_realised") / F.sum("total_realised").over(everything)).alias("share_of_value"),
        (F.col("mean_realised") / (F.sum("total_realised").over(everything) / F.sum("customers").over(everything))).alias(
            "lift"
        ),
    )
