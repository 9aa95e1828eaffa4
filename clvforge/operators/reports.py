"""Data-quality and distribution reports over invoice lines and features."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import consistent_sign, invoice_day, round_money
from clvforge.operators.cleaning import annotated_days, clean_from_annotated, eligible, prefix_rollup
from clvforge.operators.features import customer_features
from clvforge.schemas import INVOICE_LINE_COLUMNS, PREDICTORS
from clvforge.sources.tables import ensure_checkpoint_dir


#: Lines compared by one task, about.
TASK_LINES = 500_000


def _stack(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn one wide row into (label, value) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def repeated_line_report(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once, identical in all 8 columns (NULL matches NULL).

    Most lines are different, so a task holds nearly all lines that it counts.
    They are dealt out first, to more tasks the more lines there are.
    """
    tasks = lines.count() // TASK_LINES + 1
    return (
        lines.repartition(tasks, *INVOICE_LINE_COLUMNS)
        .groupBy(*INVOICE_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def clean_stage_counts(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and customers left after each cleaning and featurization stage.

    The prefix rollup and the annotated customer-days are checkpointed to the
    shared folder, so the ten counts reuse one scan of the lines.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    rollup = prefix_rollup(lines).checkpoint()
    line_counts = rollup.agg(
        F.sum("n_lines").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n_lines"))), F.lit(0))
        .cast("long")
        .alias("null_customer_lines"),
    )
    # A checkpoint does not carry its partitioning into later plans, so regroup here.
    days = annotated_days(rollup, cfg).checkpoint()
    day_counts = days.agg(
        F.count(F.lit(1)).alias("customer_days"),
        F.count_if(~consistent_sign(round_money("amount"), "qty")).alias("sign_failing_days"),
    )
    per_customer = days.groupBy("customer_id").agg(
        F.first(F.col("cnt_positive_value") >= cfg.min_positive_days).alias("is_repeat"),
        F.first(
            F.coalesce(F.datediff(F.lit(cfg.end_date), F.col("latest_order")) <= cfg.active_days, F.lit(False))
        ).alias("is_active"),
        F.first(eligible(cfg)).alias("is_both"),
    )
    customer_counts = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("is_repeat").alias("repeat_customers"),
        F.count_if("is_active").alias("active_customers"),
        F.count_if(F.coalesce("is_both", F.lit(False))).alias("repeat_and_active"),
    )
    cleaned = clean_from_annotated(days, cfg)
    cleaned_counts = cleaned.agg(F.count(F.lit(1)).alias("cleaned_rows"))
    feature_counts = customer_features(cleaned, cfg).agg(F.count(F.lit(1)).alias("feature_rows"))
    parts = [
        _stack(line_counts, ["lines", "null_customer_lines"], "stage", "n"),
        _stack(day_counts, ["customer_days", "sign_failing_days"], "stage", "n"),
        _stack(customer_counts, ["customers", "repeat_customers", "active_customers", "repeat_and_active"], "stage", "n"),
        _stack(cleaned_counts, ["cleaned_rows"], "stage", "n"),
        _stack(feature_counts, ["feature_rows"], "stage", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("n").cast("long").alias("n"))


def approx_monthly_customers(lines: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG, lg_k: int = 14) -> DataFrame:
    """Lines and approximate distinct customers per calendar month.

    Lines are first rolled up per date text with a mergeable HyperLogLog
    sketch of customer ids, so dates are parsed once per distinct text and
    only small sketches shuffle; monthly sketches are unions of those.
    lg_k = 14 keeps the standard error near 0.8%.
    """
    per_text = lines.groupBy(F.col("InvoiceDate").alias("invoice_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("CustomerID", lg_k).alias("sketch"),
    )
    dated = per_text.withColumn("day", invoice_day("invoice_date", cfg.strict_dates)).filter(
        F.col("day").isNotNull()
    )
    monthly = dated.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.hll_union_agg("sketch", True).alias("sketch"),
    )
    return monthly.select("month", "lines", F.hll_sketch_estimate("sketch").cast("long").alias("approx_customers"))


CORRELATION_COLUMNS = sorted(PREDICTORS + ["target_monetary"])


def feature_correlations(feats: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric feature and target columns.

    The columns are unpivoted into (pair, x, y) rows and aggregated per pair;
    the partial aggregate leaves one row per pair and partition to shuffle.
    Each pair uses the rows where both are non-NULL; a constant column or
    fewer than two rows gives NULL.
    """
    pairs = list(itertools.combinations(CORRELATION_COLUMNS, 2))
    terms = ", ".join(f"'{a}', '{b}', CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for a, b in pairs)
    long = feats.selectExpr(f"stack({len(pairs)}, {terms}) AS (column_a, column_b, x, y)").where(
        "x IS NOT NULL AND y IS NOT NULL"
    )
    per_pair = long.groupBy("column_a", "column_b").agg(
        F.corr("x", "y").alias("c"),
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    names = feats.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    joined = names.join(per_pair, ["column_a", "column_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    valid = (n >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0) & ~F.isnan("c")
    return joined.select(
        "column_a", "column_b", F.when(valid, F.col("c")).alias("correlation"), n.cast("long").alias("n_rows")
    )


QUANTILE_COLUMNS = ["monetary_dnn", "monetary_btyd", "frequency_btyd", "recency", "T", "target_monetary"]
QUANTILES = [0.5, 0.9, 0.99]


def approx_feature_quantiles(feats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error 1/accuracy) of the main features and the target."""
    aggs = []
    for c in QUANTILE_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, QUANTILES, accuracy).alias(f"q_{c}"), F.count(x).alias(f"n_{c}")]
    wide = feats.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(q).alias("quantile"),
            F.col(f"q_{c}")[j].alias("value"),
            F.col(f"n_{c}").cast("long").alias("n_rows"),
        )
        for c in QUANTILE_COLUMNS
        for j, q in enumerate(QUANTILES)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")




# DuckDB statement: lines identical in all 8 columns (NULL matching NULL) that occur twice or more.
REPEATED_LINE_REPORT_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       count(*)::BIGINT AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
"""


def _stage_counts_sql() -> str:
    from clvforge.operators.cleaning import CLEAN_ORDERS_SQL
    from clvforge.plans.pipeline import INVOICE_FEATURES_SQL

    return """
WITH l AS (
    SELECT CustomerID AS customer_id,
           substr(InvoiceDate, 1, 8) AS date_prefix,
           strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS order_date,
           UnitPrice::DECIMAL(18, 4) * Quantity AS amount,
           Quantity AS qty
    FROM invoice_lines
),
days AS (
    SELECT customer_id, order_date, round(sum(amount), 2) AS v, sum(qty) AS q
    FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id, order_date
),
flags AS (
    SELECT customer_id, date_prefix, CASE WHEN sum(amount) > 0 THEN 1 ELSE 0 END AS pos
    FROM l WHERE order_date < DATE '2011-08-08' AND customer_id IS NOT NULL GROUP BY customer_id, date_prefix
),
rep AS (SELECT customer_id FROM flags GROUP BY customer_id HAVING sum(pos) >= 2),
act AS (
    SELECT customer_id FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING date_diff('day', max(order_date), DATE '2011-12-12') <= 90
)
SELECT 'lines' AS stage, (SELECT count(*) FROM invoice_lines)::BIGINT AS n
UNION ALL SELECT 'null_customer_lines', (SELECT count(*) FROM invoice_lines WHERE CustomerID IS NULL)
UNION ALL SELECT 'customer_days', (SELECT count(*) FROM days)
UNION ALL SELECT 'sign_failing_days', (SELECT count(*) FROM days WHERE NOT coalesce((v > 0 AND q > 0) OR (v < 0 AND q < 0), false))
UNION ALL SELECT 'customers', (SELECT count(DISTINCT customer_id) FROM l)
UNION ALL SELECT 'repeat_customers', (SELECT count(*) FROM rep)
UNION ALL SELECT 'active_customers', (SELECT count(*) FROM act)
UNION ALL SELECT 'repeat_and_active', (SELECT count(*) FROM rep JOIN act USING (customer_id))
UNION ALL SELECT 'cleaned_rows', (SELECT count(*) FROM (""" + CLEAN_ORDERS_SQL + """) c)
UNION ALL SELECT 'feature_rows', (SELECT count(*) FROM (""" + INVOICE_FEATURES_SQL + """) f)
"""


# DuckDB statement: rows and customers at each cleaning stage, default settings.
CLEAN_STAGE_COUNTS_SQL = _stage_counts_sql()
