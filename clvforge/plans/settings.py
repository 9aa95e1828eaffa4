"""Back-tests: rebuild cleaned days and features under each stored parameter set.

One plan serves all settings. The lines are rolled up to one row per customer,
holding its days, which no parameter changes. That row meets the small table of
settings, and only the pairs whose customer is active and repeats under the
setting unfold into days again. Rows stay partitioned by customer throughout,
so the lines are read once and shuffled twice however many settings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.config import SETTING_FIELDS, ClvConfig
from clvforge.functions import consistent_sign, exact_money, invoice_day, money_to_double, round_money
from clvforge.operators.cleaning import eligible, prefix_rollup
from clvforge.operators.features import measures_of_days, spend_in_range, with_clips
from clvforge.schemas import CUSTOMER_DAY_COLUMNS, FEATURE_COLUMNS

_SETTINGS_SCHEMA = (
    "setting_name string, cutoff_date date, end_date date, active_days long, min_positive_days long, "
    "return_threshold double, max_monetary double, frequency_cap long, monetary_cap double, target_cap double"
)


def _settings_table(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    rows = [(name, *(getattr(cfg, field) for field in SETTING_FIELDS)) for name, cfg in settings.items()]
    return lines.sparkSession.createDataFrame(rows, _SETTINGS_SCHEMA)


def _own_setting() -> ClvConfig:
    """Parameters taken from the columns of each row's setting."""
    return ClvConfig(**{field: F.col(field) for field in SETTING_FIELDS})


def _customers(lines: DataFrame, strict_dates: bool) -> DataFrame:
    """One row per customer: its latest day and all its days with their sums.

    A customer has at most one entry per calendar day, however many lines it has.
    """
    dated = (
        prefix_rollup(lines.filter(F.col("CustomerID").isNotNull()))
        .withColumn("order_date", invoice_day("date_prefix", strict_dates))
        .repartition("customer_id")
    )
    days = dated.groupBy("customer_id", "order_date").agg(
        money_to_double(round_money(F.sum("amount"))).alias("order_value"),
        F.sum("qty").cast("long").alias("order_qty_articles"),
        F.count_if(F.col("amount") > 0).alias("positive_prefixes"),
    )
    day = F.struct("order_date", "order_value", "order_qty_articles", "positive_prefixes")
    return days.groupBy("customer_id").agg(F.max("order_date").alias("latest_order"), F.collect_list(day).alias("days"))


def _clean_days(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    """Cleaned customer-days of every setting, beside the setting's parameters.

    The settings are sent to all tasks: they are a parameter table held by the
    caller, of at most ``config.MAX_SETTINGS_ROWS`` rows when read from one.
    """
    cfg = _own_setting()
    strict = any(c.strict_dates for c in settings.values())

    def positive_before_cutoff(total, day):
        return total + F.when(day["order_date"] < cfg.cutoff_date, day["positive_prefixes"]).otherwise(0)

    active = F.datediff(cfg.end_date, F.col("latest_order")) <= cfg.active_days
    pairs = (
        _customers(lines, strict)
        .join(F.broadcast(_settings_table(lines, settings)), active)
        .withColumn("cnt_positive_value", F.aggregate("days", F.lit(0).cast("long"), positive_before_cutoff))
        .filter(eligible(cfg))
    )
    return pairs.select("setting_name", *SETTING_FIELDS, "customer_id", F.inline("days")).filter(consistent_sign())


def clean_orders_per_setting(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    """Cleaned customer-days under each setting, equal to a separate run with that setting alone."""
    return _clean_days(lines, settings).select("setting_name", *CUSTOMER_DAY_COLUMNS)


def _features(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    cfg = _own_setting()
    keys = ("setting_name", *SETTING_FIELDS)
    value = exact_money("order_value")
    days = _clean_days(lines, settings).select(
        *keys,
        "customer_id",
        "order_date",
        value.alias("value_sum"),
        F.lit(1).alias("value_cnt"),
        F.col("order_qty_articles").alias("qty_sum"),
        F.lit(1).alias("qty_cnt"),
        (value < cfg.return_threshold).cast("int").alias("low_cnt"),
    )
    measures = measures_of_days(days, cfg, *keys).filter(F.col("frequency_dnn") >= 1)
    return with_clips(measures, cfg, *keys).filter(spend_in_range(cfg))


def features_per_setting(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    """The feature table under each setting, equal to a separate run with that setting alone."""
    return _features(lines, settings).select("setting_name", *FEATURE_COLUMNS)


def clip_counts(lines: DataFrame, settings: dict[str, ClvConfig]) -> DataFrame:
    """Per setting and capped measure: feature rows in total and rows above the cap; 0 without feature rows."""
    caps = {"frequency_btyd": "frequency_cap", "monetary_btyd": "monetary_cap", "target_monetary": "target_cap"}
    counts = (
        _features(lines, settings)
        .groupBy("setting_name")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            *(F.count_if(F.col(measure) > F.col(cap)).alias(measure) for measure, cap in caps.items()),
        )
    )
    every = _settings_table(lines, settings).select("setting_name").join(counts, "setting_name", "left")
    return (
        every.na.fill(0)
        .unpivot(["setting_name", "rows_total"], list(caps), "capped_column", "rows_clipped")
        .select("setting_name", "capped_column", "rows_clipped", "rows_total")
    )


# DuckDB statements for the back-tests. They read the parameter sets from
# clv_settings and join every line to every set, which is fine for checking.
_PER_SETTING_CTES = """
WITH st AS (SELECT * FROM clv_settings),
l AS (
    SELECT CustomerID AS customer_id,
           substr(InvoiceDate, 1, 8) AS date_prefix,
           strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y')::DATE AS order_date,
           UnitPrice::DECIMAL(18, 4) * Quantity AS amount,
           Quantity AS qty
    FROM invoice_lines WHERE CustomerID IS NOT NULL
),
flags AS (
    SELECT st.setting_name, l.customer_id, l.date_prefix, CASE WHEN sum(l.amount) > 0 THEN 1 ELSE 0 END AS pos
    FROM l JOIN st ON l.order_date < st.cutoff_date
    GROUP BY st.setting_name, l.customer_id, l.date_prefix
),
rep AS (
    SELECT f.setting_name, f.customer_id
    FROM flags f JOIN st ON st.setting_name = f.setting_name
    GROUP BY f.setting_name, f.customer_id, st.min_positive_days
    HAVING sum(f.pos) >= st.min_positive_days
),
latest AS (SELECT customer_id, max(order_date) AS latest_order FROM l GROUP BY customer_id),
days AS (
    SELECT customer_id, order_date, round(sum(amount), 2) AS order_value, sum(qty) AS q
    FROM l GROUP BY customer_id, order_date
),
cleaned AS (
    SELECT r.setting_name, d.customer_id, d.order_date, d.order_value::DOUBLE AS order_value,
           d.q::BIGINT AS order_qty_articles
    FROM days d
    JOIN rep r ON r.customer_id = d.customer_id
    JOIN st ON st.setting_name = r.setting_name
    JOIN latest a ON a.customer_id = d.customer_id
    WHERE date_diff('day', a.latest_order, st.end_date) <= st.active_days
      AND ((d.order_value > 0 AND d.q > 0) OR (d.order_value < 0 AND d.q < 0))
),
d AS (
    SELECT setting_name, customer_id, order_date, order_value::DECIMAL(38, 10) AS v, order_qty_articles AS q
    FROM cleaned
),
firsts AS (SELECT setting_name, customer_id, min(order_date) AS first_day FROM d GROUP BY setting_name, customer_id),
obs AS (
    SELECT d.*, st.cutoff_date, st.return_threshold,
           CASE WHEN d.order_date = f.first_day THEN 0 ELSE d.v END AS v_btyd
    FROM d
    JOIN firsts f ON f.setting_name = d.setting_name AND f.customer_id = d.customer_id
    JOIN st ON st.setting_name = d.setting_name
    WHERE d.order_date <= st.cutoff_date
),
m AS (
    SELECT setting_name, customer_id,
           sum(v) AS s, count(v) AS cv, sum(v_btyd) AS sb, count(DISTINCT order_date) AS n,
           date_diff('day', min(order_date), max(order_date)) AS recency,
           date_diff('day', min(order_date), cutoff_date) AS t_age,
           sum(q) AS sq, count(q) AS cq,
           count(*) FILTER (WHERE v < return_threshold) AS cnt_returns
    FROM obs GROUP BY setting_name, customer_id, cutoff_date
),
t AS (SELECT setting_name, customer_id, round(sum(v), 2) AS target FROM d GROUP BY setting_name, customer_id),
r AS (
    SELECT m.*, t.target, st.frequency_cap, st.monetary_cap, st.target_cap, st.max_monetary,
           CASE WHEN n = 1 THEN 0 ELSE sb::DOUBLE / (n - 1) END AS monetary_btyd,
           CASE WHEN n = 1 THEN 0
                ELSE sign(sb) * ((2 * abs((sb * 100)::HUGEINT) + (n - 1)) // (2 * (n - 1))) / 100.0 END AS btyd_cents,
           sign(recency) * ((2 * abs(recency * 100) + n) // (2 * n)) / 100.0 AS time_between,
           CASE WHEN cv > 0 THEN sign(s) * ((2 * abs((s * 100)::HUGEINT) + cv) // (2 * cv)) / 100.0 END AS avg_basket_value,
           CASE WHEN cq > 0 THEN sign(sq) * ((2 * abs(sq * 100) + cq) // (2 * cq)) / 100.0 END AS avg_basket_size
    FROM m
    JOIN t ON t.setting_name = m.setting_name AND t.customer_id = m.customer_id
    JOIN st ON st.setting_name = m.setting_name
),
feats AS (
    SELECT setting_name, customer_id,
           s::DOUBLE AS monetary_dnn, monetary_btyd::DOUBLE AS monetary_btyd,
           n::BIGINT AS frequency_dnn, (n - 1)::BIGINT AS frequency_btyd,
           recency::BIGINT AS recency, t_age::BIGINT AS "T",
           time_between::DOUBLE AS time_between, avg_basket_value::DOUBLE AS avg_basket_value,
           avg_basket_size::DOUBLE AS avg_basket_size, cnt_returns::BIGINT AS cnt_returns,
           (CASE WHEN cnt_returns > 0 THEN 1 ELSE 0 END)::BIGINT AS has_returned,
           (CASE WHEN n - 1 > frequency_cap THEN frequency_cap ELSE n - 1 END)::BIGINT AS frequency_btyd_clipped,
           (CASE WHEN monetary_btyd > monetary_cap THEN monetary_cap ELSE btyd_cents END)::DOUBLE AS monetary_btyd_clipped,
           (CASE WHEN target > target_cap THEN target_cap ELSE target END)::DOUBLE AS target_monetary_clipped,
           target::DOUBLE AS target_monetary,
           frequency_cap, monetary_cap, target_cap
    FROM r
    WHERE s > 0 AND s <= max_monetary AND monetary_btyd > 0
)
"""

CLEAN_ORDERS_PER_SETTING_SQL = _PER_SETTING_CTES + "SELECT * FROM cleaned"

FEATURES_PER_SETTING_SQL = (
    _PER_SETTING_CTES
    + "SELECT setting_name, customer_id, monetary_dnn, monetary_btyd, frequency_dnn, frequency_btyd, recency, \"T\", "
    "time_between, avg_basket_value, avg_basket_size, cnt_returns, has_returned, frequency_btyd_clipped, "
    "monetary_btyd_clipped, target_monetary_clipped, target_monetary FROM feats"
)

CLIP_COUNTS_SQL = (
    _PER_SETTING_CTES
    + """, per AS (
    SELECT st.setting_name,
           count(f.customer_id) AS total,
           count(f.customer_id) FILTER (WHERE f.frequency_btyd > f.frequency_cap) AS c_f,
           count(f.customer_id) FILTER (WHERE f.monetary_btyd > f.monetary_cap) AS c_m,
           count(f.customer_id) FILTER (WHERE f.target_monetary > f.target_cap) AS c_t
    FROM st LEFT JOIN feats f ON f.setting_name = st.setting_name
    GROUP BY st.setting_name
)
SELECT setting_name, 'frequency_btyd' AS capped_column, c_f::BIGINT AS rows_clipped, total::BIGINT AS rows_total FROM per
UNION ALL SELECT setting_name, 'monetary_btyd', c_m::BIGINT, total::BIGINT FROM per
UNION ALL SELECT setting_name, 'target_monetary', c_t::BIGINT, total::BIGINT FROM per
"""
)
