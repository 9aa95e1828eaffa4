"""How far the customers to score differ from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clvforge.schemas import PREDICTORS

BUCKETS = 10
#: Parts that the distinct values of a predictor are ranked in.
CELLS = 100
#: An empty bucket's share, which keeps the logarithm finite.
LEAST_SHARE = 0.0001


def _long(rows: DataFrame) -> DataFrame:
    """One row per row and predictor: predictor, value; NaN counts as NULL."""
    values = F.array(*[F.struct(F.lit(c).alias("predictor"), F.col(c).cast("double").alias("value")) for c in PREDICTORS])
    rows = rows.select(F.explode(values).alias("v")).select("v.*")
    return rows.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def _below(bounds: str, value: str = "value"):
    return F.array_size(F.filter(bounds, lambda b: b < F.col(value)))


def decile_edges(counts: DataFrame) -> DataFrame:
    """predictor and its exact nine edges, from the counts ``n`` per predictor and value.

    Approximate quantiles cut the values into cells of about equal length; ranks
    are then exact within each cell, and no task sorts a whole column.
    """
    bounds = counts.groupBy("predictor").agg(
        F.percentile_approx("value", [i / CELLS for i in range(1, CELLS)], 10_000).alias("bounds")
    )
    celled = counts.join(F.broadcast(bounds), "predictor").select("predictor", "value", "n", _below("bounds").alias("cell"))
    by_cell = celled.groupBy("predictor", "cell").agg(F.sum("n").alias("size"))  # at most 100 rows per predictor
    every = Window.partitionBy("predictor")
    by_cell = by_cell.select(
        "predictor",
        "cell",
        (F.sum("size").over(every.orderBy("cell")) - F.col("size")).alias("before"),
        F.sum("size").over(every).alias("total"),
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("predictor", "cell").orderBy("value"))
    ranked = celled.join(F.broadcast(by_cell), ["predictor", "cell"]).withColumn("upto", upto)
    # Rank ceil(k * total / 10) lies in (upto - n, upto] for these k; a frequent value can be several edges.
    last = F.least(F.floor(F.col("upto") * BUCKETS / F.col("total")), F.lit(BUCKETS - 1))
    first = F.floor((F.col("upto") - F.col("n")) * BUCKETS / F.col("total")) + 1
    ranked = ranked.withColumn("edges", F.when(last >= first, last - first + 1).otherwise(0)).filter("edges > 0")
    return ranked.groupBy("predictor").agg(
        F.array_sort(F.flatten(F.collect_list(F.array_repeat("value", F.col("edges").cast("int"))))).alias("edges")
    )


def scoring_drift(trained: DataFrame, to_score: DataFrame) -> DataFrame:
    """Population stability index per predictor between training rows and rows to score.

    Buckets are the tenths of the training values, and one more for missing
    ones. Returns predictor, null_share (missing among the rows to score) and
    drift. Without any rows on one side, both are NULL.
    """
    sides = _long(trained).withColumn("t", F.lit(1)).withColumn("s", F.lit(0)).unionByName(
        _long(to_score).withColumn("t", F.lit(0)).withColumn("s", F.lit(1))
    )
    counts = sides.groupBy("predictor", "value").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
    edges = decile_edges(counts.filter("value IS NOT NULL AND t > 0").select("predictor", "value", F.col("t").alias("n")))
    bucket = F.when(F.col("value").isNull(), BUCKETS).otherwise(F.coalesce(_below("edges"), F.lit(0)))
    buckets = counts.join(F.broadcast(edges), "predictor", "left").groupBy("predictor", bucket.alias("bucket")).agg(
        F.sum("t").alias("t"), F.sum("s").alias("s")
    )
    every = Window.partitionBy("predictor")
    shares = buckets.select("predictor", "bucket", *[F.try_divide(c, F.sum(c).over(every)).alias(c) for c in ("t", "s")])
    t, s = (F.when(F.col(c) == 0, LEAST_SHARE).otherwise(F.col(c)) for c in ("t", "s"))
    known = F.max(F.col("t") + F.col("s")).isNotNull()
    missing = F.coalesce(F.max(F.when(F.col("bucket") == BUCKETS, F.col("s"))), F.lit(0.0))
    return shares.groupBy("predictor").agg(
        F.when(known, missing).alias("null_share"), F.sum((s - t) * F.log(s / t)).alias("drift")
    )


def _scoring_drift_sql() -> str:
    from clvforge.modeling.regression import TRAINING_FRAME_SQL

    def one(c: str) -> str:
        ks = "(SELECT unnest(range(1, 10)) AS k)"
        edges = f"(SELECT v FROM {ks} JOIN ranked ON r = (k * (SELECT count(*) FROM ranked) + 9) // 10)"
        bucket = f"CASE WHEN v IS NULL OR isnan(v) THEN 10 ELSE (SELECT count(*) FROM {edges} e WHERE e.v < x.v) END"
        return (
            f'(WITH a AS (SELECT "{c}"::DOUBLE AS v FROM tf), b AS (SELECT "{c}"::DOUBLE AS v FROM scoring_input), '
            "ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS r FROM a WHERE v IS NOT NULL AND NOT isnan(v)), "
            f"t AS (SELECT {bucket} AS bucket, count(*) / (SELECT count(*) FROM a) AS t FROM a x GROUP BY 1), "
            f"s AS (SELECT {bucket} AS bucket, count(*) / (SELECT count(*) FROM b) AS s FROM b x GROUP BY 1), "
            "j AS (SELECT bucket, coalesce(t, 0.0001) AS t, coalesce(s, 0.0001) AS s FROM t FULL JOIN s USING (bucket)) "
            f"SELECT '{c}' AS predictor, coalesce((SELECT s FROM s WHERE bucket = 10), 0)::DOUBLE AS null_share, "
            "sum((s - t) * ln(s / t)) AS drift FROM j)"
        )

    return "WITH tf AS MATERIALIZED (" + TRAINING_FRAME_SQL + ") " + " UNION ALL ".join(map(one, PREDICTORS))


# DuckDB statement: one branch per predictor, with edges from exact ranks.
SCORING_DRIFT_SQL = _scoring_drift_sql()
