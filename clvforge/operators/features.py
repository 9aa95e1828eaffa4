"""Cleaned customer-days → per-customer features and lifetime target.

Plan (see ``customer_measures``): a first aggregate per customer and day
(map-side combined, so repeated rows and a hot customer collapse to at most
one row per calendar day), then one aggregate per customer in which the
observed-period measures are conditional on ``order_date <= cutoff`` and the
target is not. When the input is already hash-partitioned by customer (the
output of cleaning), neither aggregate shuffles again. There is no join: the
first day's spend comes from ``min_by`` over the day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG, ClvConfig
from clvforge.functions import (
    cap_count,
    cap_money,
    days_until,
    exact_money,
    has_returned,
    money_to_double,
    ratio_rounded,
    round_money,
)
from clvforge.schemas import FEATURE_COLUMNS, SUMMARY_COLUMNS


def _observed(cfg: ClvConfig):
    return F.coalesce(F.col("order_date") <= F.lit(cfg.cutoff_date), F.lit(False))


def observation_window(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer-days on or before the cutoff; NULL dates drop, everything else is kept."""
    return days.filter(F.col("order_date") <= F.lit(cfg.cutoff_date))


def day_rollup(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per non-NULL customer and day: exact value sum and counts; one row per date."""
    value = exact_money("order_value")
    return (
        days.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(value).alias("value_sum"),
            F.count("order_value").alias("value_cnt"),
            F.sum("order_qty_articles").alias("qty_sum"),
            F.count("order_qty_articles").alias("qty_cnt"),
            F.count_if(value < F.lit(cfg.return_threshold)).alias("low_cnt"),
        )
    )


def first_order_dates(days: DataFrame) -> DataFrame:
    """Each non-NULL customer's earliest day at any date; NULL if all dates are NULL."""
    return (
        days.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("order_date_min"))
    )


def repeat_day_values(days: DataFrame) -> DataFrame:
    """Every row of a non-NULL customer plus ``order_value_btyd``: 0 on the first day, else the value.

    Row-level, so it joins the per-customer first day back; adaptive skew
    handling splits the partition of a customer with very many rows.
    """
    firsts = first_order_dates(days)
    rows = days.filter(F.col("customer_id").isNotNull())
    joined = rows.join(firsts, "customer_id", "inner")
    btyd = F.when(F.col("order_date") == F.col("order_date_min"), F.lit(0.0)).otherwise(F.col("order_value"))
    return joined.select(
        "customer_id", "order_date", "order_value", "order_qty_articles", btyd.alias("order_value_btyd")
    )


def customer_measures(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """All per-customer measures, observed and lifetime, for every non-NULL customer.

    Customers with no observed day get ``frequency_dnn`` 0 and NULL spend.
    """
    return measures_of_days(day_rollup(days, cfg), cfg)


def measures_of_days(rollup: DataFrame, cfg: ClvConfig, *keys: str) -> DataFrame:
    """The measures from ``day_rollup`` rows, per customer and ``keys``.

    With ``keys``, the values of ``cfg`` may be columns named there, so that
    every group follows its own parameters.
    """
    obs = _observed(cfg)

    def when_obs(c):
        return F.when(obs, F.col(c))

    agg = rollup.groupBy(*keys, "customer_id").agg(
        F.count_if(obs).alias("n"),
        F.min(when_obs("order_date")).alias("first_obs"),
        F.max(when_obs("order_date")).alias("last_obs"),
        F.sum(when_obs("value_sum")).alias("obs_sum"),
        F.sum(when_obs("value_cnt")).alias("obs_cnt"),
        F.min_by("value_sum", "order_date").alias("first_day_sum"),
        F.sum(when_obs("qty_sum")).alias("qty_sum"),
        F.sum(when_obs("qty_cnt")).alias("qty_cnt"),
        F.sum(when_obs("low_cnt")).alias("low_cnt"),
        F.sum("value_sum").alias("target_sum"),
    )
    return measures_at(agg, F.lit(cfg.cutoff_date), *keys)


def measures_at(sums: DataFrame, cutoff: Column, *keep: str) -> DataFrame:
    """The measures from per-customer sums of what was observed up to ``cutoff``; ``keep`` names columns to carry along."""
    n = F.col("n")
    # Repeat spend: observed spend without the first day (the first day is
    # always observed when n >= 1), over n - 1 repeat days.
    btyd_sum = F.coalesce(F.col("obs_sum"), F.lit(0)) - F.coalesce(F.col("first_day_sum"), F.lit(0))
    monetary_btyd = F.when(n == 1, F.lit(0.0)).otherwise(money_to_double(btyd_sum) / (n - 1))
    monetary_btyd_cents = F.when(n == 1, F.lit(0.0)).otherwise(ratio_rounded(btyd_sum, n - 1))
    recency = days_until("last_obs", "first_obs")
    cnt_returns = F.coalesce(F.col("low_cnt"), F.lit(0)).cast("long")
    return sums.select(
        *keep,
        "customer_id",
        money_to_double("obs_sum").alias("monetary_dnn"),
        monetary_btyd.alias("monetary_btyd"),
        n.cast("long").alias("frequency_dnn"),
        (n - 1).cast("long").alias("frequency_btyd"),
        recency.alias("recency"),
        days_until(cutoff, "first_obs").alias("T"),
        ratio_rounded(recency, n).alias("time_between"),
        ratio_rounded("obs_sum", "obs_cnt").alias("avg_basket_value"),
        ratio_rounded("qty_sum", "qty_cnt").alias("avg_basket_size"),
        cnt_returns.alias("cnt_returns"),
        has_returned(cnt_returns).alias("has_returned"),
        monetary_btyd_cents.alias("monetary_btyd_cents"),
        money_to_double(round_money("target_sum")).alias("target_monetary"),
    )


def customer_summary(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Observed-period measures of every customer with an observed day, before any range filter."""
    return customer_measures(days, cfg).filter(F.col("frequency_dnn") >= 1).select(*SUMMARY_COLUMNS)


def lifetime_target(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each non-NULL customer's spend over all days, any date, rounded to cents."""
    return customer_measures(days, cfg).select("customer_id", "target_monetary")


def with_clips(measures: DataFrame, cfg: ClvConfig, *keep: str) -> DataFrame:
    return measures.select(
        *keep,
        *SUMMARY_COLUMNS,
        cap_count("frequency_btyd", cfg.frequency_cap).alias("frequency_btyd_clipped"),
        cap_money("monetary_btyd", cfg.monetary_cap, rounded="monetary_btyd_cents").alias(
            "monetary_btyd_clipped"
        ),
        cap_money("target_monetary", cfg.target_cap).alias("target_monetary_clipped"),
        "target_monetary",
    )


def unfiltered_features(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """All 16 feature columns for every customer with an observed day."""
    measures = customer_measures(days, cfg).filter(F.col("frequency_dnn") >= 1)
    return with_clips(measures, cfg).select(*FEATURE_COLUMNS)


def spend_in_range(cfg: ClvConfig):
    m = F.col("monetary_dnn")
    return (m > 0) & (m <= F.lit(cfg.max_monetary)) & (F.col("monetary_btyd") > 0)


def customer_features(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature and target table: customers with 0 < spend <= max_monetary and repeat spend > 0."""
    return unfiltered_features(days, cfg).filter(spend_in_range(cfg))


def excluded_customers(days: DataFrame, cfg: ClvConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers the spend-range rules remove, with the first rule each fails."""
    m = F.col("monetary_dnn")
    b = F.col("monetary_btyd")
    reason = (
        F.when(m.isNull() | (m <= 0), F.lit("non_positive_spend"))
        .when(m > F.lit(cfg.max_monetary), F.lit("over_max_spend"))
        .when(b.isNull() | (b <= 0), F.lit("no_repeat_spend"))
    )
    return (
        unfiltered_features(days, cfg)
        .select("customer_id", "monetary_dnn", "monetary_btyd", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


# DuckDB statement computing the unfiltered feature rows (all 16 columns) from
# customer_days under the default settings. It joins each row to the
# customer's first day, so it checks the plan above independently.
# Rounded ratios use integer cents: sign(s) * ((2|s| + n) // 2n) / 100.
def unfiltered_features_sql(frequency_cap: str = "600", monetary_cap: str = "100000", target_cap: str = "100000") -> str:
    """The statement with cap expressions (numbers or scalar subqueries) filled in."""
    return f"""
WITH d AS (
    SELECT customer_id, order_date, order_value::DECIMAL(38, 10) AS v, order_qty_articles AS q
    FROM customer_days WHERE customer_id IS NOT NULL
),
firsts AS (
    SELECT customer_id, min(order_date) AS first_day FROM d GROUP BY customer_id
),
obs AS (
    SELECT d.*, CASE WHEN d.order_date = f.first_day THEN 0 ELSE d.v END AS v_btyd
    FROM d JOIN firsts f ON f.customer_id = d.customer_id
    WHERE d.order_date <= DATE '2011-08-08'
),
m AS (
    SELECT customer_id,
           sum(v) AS s, count(v) AS cv, sum(v_btyd) AS sb,
           count(DISTINCT order_date) AS n,
           date_diff('day', min(order_date), max(order_date)) AS recency,
           date_diff('day', min(order_date), DATE '2011-08-08') AS t_age,
           sum(q) AS sq, count(q) AS cq,
           count(*) FILTER (WHERE v < 1) AS cnt_returns
    FROM obs GROUP BY customer_id
),
t AS (
    SELECT customer_id, round(sum(v), 2) AS target FROM d GROUP BY customer_id
),
r AS (
    SELECT m.*, t.target,
           CASE WHEN n = 1 THEN 0 ELSE sb::DOUBLE / (n - 1) END AS monetary_btyd,
           CASE WHEN n = 1 THEN 0
                ELSE sign(sb) * ((2 * abs((sb * 100)::HUGEINT) + (n - 1)) // (2 * (n - 1))) / 100.0 END
               AS btyd_cents,
           sign(recency) * ((2 * abs(recency * 100) + n) // (2 * n)) / 100.0 AS time_between,
           CASE WHEN cv > 0 THEN sign(s) * ((2 * abs((s * 100)::HUGEINT) + cv) // (2 * cv)) / 100.0 END
               AS avg_basket_value,
           CASE WHEN cq > 0 THEN sign(sq) * ((2 * abs(sq * 100) + cq) // (2 * cq)) / 100.0 END
               AS avg_basket_size
    FROM m JOIN t ON t.customer_id = m.customer_id
)
SELECT customer_id,
       s::DOUBLE AS monetary_dnn,
       monetary_btyd::DOUBLE AS monetary_btyd,
       n::BIGINT AS frequency_dnn,
       (n - 1)::BIGINT AS frequency_btyd,
       recency::BIGINT AS recency,
       t_age::BIGINT AS "T",
       time_between::DOUBLE AS time_between,
       avg_basket_value::DOUBLE AS avg_basket_value,
       avg_basket_size::DOUBLE AS avg_basket_size,
       cnt_returns::BIGINT AS cnt_returns,
       (CASE WHEN cnt_returns > 0 THEN 1 ELSE 0 END)::BIGINT AS has_returned,
       (CASE WHEN n - 1 > {frequency_cap} THEN {frequency_cap} ELSE n - 1 END)::BIGINT AS frequency_btyd_clipped,
       (CASE WHEN monetary_btyd > {monetary_cap} THEN {monetary_cap} ELSE btyd_cents END)::DOUBLE AS monetary_btyd_clipped,
       (CASE WHEN target > {target_cap} THEN {target_cap} ELSE target END)::DOUBLE AS target_monetary_clipped,
       target::DOUBLE AS target_monetary
FROM r
"""


UNFILTERED_FEATURES_SQL = unfiltered_features_sql()

CUSTOMER_FEATURES_SQL = (
    "SELECT * FROM (" + UNFILTERED_FEATURES_SQL + ") u "
    "WHERE monetary_dnn > 0 AND monetary_dnn <= 15000 AND monetary_btyd > 0"
)

OBSERVATION_WINDOW_SQL = "SELECT * FROM customer_days WHERE order_date <= DATE '2011-08-08'"

FIRST_ORDER_DATES_SQL = """
SELECT customer_id, min(order_date) AS order_date_min
FROM customer_days WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPEAT_DAY_VALUES_SQL = """
SELECT d.customer_id, d.order_date, d.order_value, d.order_qty_articles,
       CASE WHEN d.order_date = f.order_date_min THEN 0.0 ELSE d.order_value END AS order_value_btyd
FROM customer_days d
JOIN (SELECT customer_id, min(order_date) AS order_date_min FROM customer_days GROUP BY customer_id) f
  ON f.customer_id = d.customer_id
"""

LIFETIME_TARGET_SQL = """
SELECT customer_id, round(sum(order_value::DECIMAL(38, 10)), 2)::DOUBLE AS target_monetary
FROM customer_days WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SUMMARY_SQL = (
    "SELECT customer_id, monetary_dnn, monetary_btyd, frequency_dnn, frequency_btyd, recency, \"T\", "
    "time_between, avg_basket_value, avg_basket_size, cnt_returns, has_returned FROM ("
    + UNFILTERED_FEATURES_SQL
    + ") u"
)

EXCLUDED_CUSTOMERS_SQL = (
    "SELECT * FROM (SELECT customer_id, monetary_dnn, monetary_btyd, "
    "CASE WHEN monetary_dnn IS NULL OR monetary_dnn <= 0 THEN 'non_positive_spend' "
    "WHEN monetary_dnn > 15000 THEN 'over_max_spend' "
    "WHEN monetary_btyd IS NULL OR monetary_btyd <= 0 THEN 'no_repeat_spend' END AS reason FROM ("
    + UNFILTERED_FEATURES_SQL
    + ") u) e WHERE reason IS NOT NULL"
)


def _tight(col: str) -> str:
    return f"(SELECT {col} FROM clv_settings WHERE setting_name = 'tight_caps')"


# DuckDB statement: the feature table with the caps of the stored tight_caps setting.
CUSTOMER_FEATURES_TIGHT_CAPS_SQL = (
    "SELECT * FROM ("
    + unfiltered_features_sql(_tight("frequency_cap"), _tight("monetary_cap"), _tight("target_cap"))
    + ") u WHERE monetary_dnn > 0 AND monetary_dnn <= 15000 AND monetary_btyd > 0"
)
