"""Properties of cleaning and featurization over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clvforge.config import DEFAULT_CONFIG
from clvforge.operators.cleaning import clean_orders, daily_orders
from clvforge.operators.features import customer_features
from clvforge.plans.pipeline import invoice_features
from clvforge.schemas import CUSTOMER_DAYS, INVOICE_LINES, PREDICTORS

FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Generated (made-up) invoice lines over a few customers and days around the cutoff.
DAYS = [dt.date(2011, 1, 3) + dt.timedelta(days=17 * i) for i in range(20)]
line = st.tuples(
    st.sampled_from(["A", "B", "C", "D", None]),
    st.sampled_from(DAYS),
    st.booleans(),
    st.integers(min_value=-3, max_value=12).filter(lambda q: q != 0),
    st.sampled_from([0.0, 0.5, 1.25, 2.8050000000000006, 10.0, 99.99]),
)


def _lines(spark, rows):
    out = []
    for i, (cust, day, unpadded, qty, price) in enumerate(rows):
        short = f"{day.month}/{day.day}/{day.year % 100:02d}"
        if len(short) < 7:
            # Unpadded spellings occur only where the first 8 characters still hold the whole date.
            short = f"{day.month:02d}/{day.day}/{day.year % 100:02d}"
        text = f"{short} 9:0{i % 10}" if unpadded else day.strftime("%m/%d/%y 09:00")
        out.append((str(i), "S", None, qty, text, price, cust, None))
    return spark.createDataFrame(out, INVOICE_LINES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@FAST
@given(rows=st.lists(line, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=7))
def test_results_ignore_order_and_partitioning(spark, rows, parts):
    lines = _lines(spark, rows)
    shuffled = _lines(spark, list(reversed(rows))).repartition(parts)
    assert _rows(clean_orders(lines)) == _rows(clean_orders(shuffled))
    assert _rows(invoice_features(lines)) == _rows(invoice_features(shuffled))


@FAST
@given(rows=st.lists(line, min_size=1, max_size=40))
def test_splitting_a_line_changes_nothing(spark, rows):
    split = []
    for cust, day, unpadded, qty, price in rows:
        if abs(qty) >= 2:
            part = qty // 2 if qty > 0 else -(abs(qty) // 2)
            split += [(cust, day, unpadded, part, price), (cust, day, unpadded, qty - part, price)]
        else:
            split.append((cust, day, unpadded, qty, price))
    # Same spelling per original line keeps the date prefixes unchanged.
    a, b = _lines(spark, rows), _lines(spark, split)
    assert _rows(daily_orders(a)) == _rows(daily_orders(b))
    assert _rows(clean_orders(a)) == _rows(clean_orders(b))


day_row = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(DAYS[:12]),
    st.floats(min_value=-50, max_value=500).map(lambda v: round(v, 2)),
    st.integers(min_value=-5, max_value=30),
)


@FAST
@given(rows=st.lists(day_row, min_size=1, max_size=40), later=st.lists(day_row, max_size=10))
def test_days_after_cutoff_never_change_predictors(spark, rows, later):
    after = [(c, DEFAULT_CONFIG.cutoff_date + dt.timedelta(days=1 + (d - DAYS[0]).days), v, q) for c, d, v, q in later]
    base = spark.createDataFrame(rows, CUSTOMER_DAYS)
    more = spark.createDataFrame(rows + after, CUSTOMER_DAYS)
    keep = ["customer_id"] + PREDICTORS
    assert _rows(customer_features(base).select(*keep)) == _rows(customer_features(more).select(*keep))
