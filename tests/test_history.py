"""Month-end panel, matched returns and period reports against plain recomputation."""

import datetime as dt
import math
import random
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clvforge.config import DEFAULT_CONFIG
from clvforge.operators import panel
from clvforge.operators.cleaning import daily_orders
from clvforge.operators.features import customer_features, customer_summary
from clvforge.operators.returns import matched_returns
from clvforge.schemas import INVOICE_LINES
from clvforge.sources.tables import read_table


def test_each_month_equals_a_run_with_that_cutoff(spark, data_dir):
    days = read_table(spark, f"{data_dir}/odd", "customer_days").persist()
    got = panel.month_end_features(days).persist()
    ends = [r[0] for r in got.select("month_end").distinct().orderBy("month_end").collect()]
    for end in ends[:: max(1, len(ends) // 3)]:
        want = customer_features(days, DEFAULT_CONFIG.replace(cutoff_date=end))
        own = got.filter(F.col("month_end") == end).drop("month_end")
        assert sorted(map(str, own.collect())) == sorted(map(str, want.collect()))


def _oldest_first(lines):
    """Units matched one purchase day at a time."""
    days = defaultdict(lambda: [0, 0])
    for customer, code, day, quantity in lines:
        days[customer, code, day][quantity < 0] += abs(quantity)
    bought, found = defaultdict(list), defaultdict(int)
    for customer, code, day in sorted(days):
        units, returned = days[customer, code, day]
        left = bought[customer, code]
        left.append([day, units])
        for purchase in left:
            taken = min(purchase[1], returned)
            purchase[1] -= taken
            returned -= taken
            if taken:
                found[customer, code, day, purchase[0]] += taken
        if returned:
            found[customer, code, day, None] += returned
    return dict(found)


def _matched(df):
    rows = df.collect()
    found = {tuple(r)[:4]: r["units"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_returns_of_made_up_lines(spark):
    rng = random.Random(1)
    lines = []
    for _ in range(3000):
        day = dt.date(2011, 1, 1) + dt.timedelta(days=rng.randrange(40))
        lines.append((rng.choice("abcd"), rng.choice("xyz "), day, rng.choice([-9, -3, -1, 0, 1, 2, 5])))
    rows = [("1", code, None, q, day.strftime("%m/%d/%y 10:00"), None, customer, None) for customer, code, day, q in lines]
    rows += [("1", "x", None, -5, None, 1.0, "a", None), ("1", "x", None, None, "01/01/11 10:00", 1.0, "a", None)]
    assert _matched(matched_returns(spark.createDataFrame(rows, INVOICE_LINES))) == _oldest_first(lines)


def test_returns_are_matched_after_one_shuffle_of_each_side(spark, sf001):
    plan = matched_returns(read_table(spark, sf001, "invoice_lines"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 3  # returns, purchases, and unmatched returns
