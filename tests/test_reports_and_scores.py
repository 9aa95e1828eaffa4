"""Queries without an exact statement, against brute-force computations."""

import math
import os

import duckdb
import numpy as np
import pytest

from clvforge.modeling import btyd
from clvforge.operators import reports
from clvforge.plans.pipeline import invoice_features
from clvforge.sources.tables import read_table


@pytest.fixture(scope="module")
def feats_pdf(spark, sf001):
    return invoice_features(read_table(spark, sf001, "invoice_lines")).toPandas()


@pytest.fixture(scope="module")
def feats(spark, feats_pdf):
    return spark.createDataFrame(feats_pdf)


def test_monthly_customers_within_five_percent(spark, sf001):
    got = {r.month: r for r in reports.approx_monthly_customers(read_table(spark, sf001, "invoice_lines")).collect()}
    exact = duckdb.sql(
        f"""SELECT date_trunc('month', strptime(trim(substr(InvoiceDate, 1, 8)), '%m/%d/%y'))::DATE AS m,
                   count(*) AS n, count(DISTINCT CustomerID) AS c
            FROM read_parquet('{os.path.join(sf001, "invoice_lines.parquet")}')
            WHERE InvoiceDate IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for m, n, c in exact:
        assert got[m].lines == n
        assert abs(got[m].approx_customers - c) <= 0.05 * c


def test_quantiles_within_one_percent_of_rank(feats, feats_pdf):
    for r in reports.approx_feature_quantiles(feats).collect():
        values = np.sort(feats_pdf[r.feature].dropna().to_numpy(float))
        n = len(values)
        assert r.n_rows == n and r.value in set(values)
        target = math.ceil(r.quantile * n)
        ranks = np.nonzero(values == r.value)[0] + 1
        assert min(abs(ranks - target)) <= 0.01 * n + 1


def test_correlations_match_pairwise_numpy(feats, feats_pdf):
    rows = reports.feature_correlations(feats).collect()
    assert len(rows) == 91
    for r in rows:
        pair = feats_pdf[[r.column_a, r.column_b]].dropna().astype(float)
        assert r.n_rows == len(pair)
        a, b = pair.iloc[:, 0].to_numpy(), pair.iloc[:, 1].to_numpy()
        if len(pair) < 2 or a.std() == 0 or b.std() == 0:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(float(np.corrcoef(a, b)[0, 1]), rel=1e-9, abs=1e-12)


def _expected_scalar(p, x, tx, T, t):
    # Term-by-term Gauss series, independent of the vectorised helper.
    a_, b_, c_, z = p.r + x, p.b + x, p.a + p.b + x - 1, t / (p.alpha + T + t)
    term, total, k = 1.0, 1.0, 0
    while abs(term) > 1e-17 * abs(total):
        term *= (a_ + k) * (b_ + k) / ((c_ + k) * (k + 1)) * z
        total += term
        k += 1
    head = (p.a + p.b + x - 1) / (p.a - 1)
    tail = 1 - ((p.alpha + T) / (p.alpha + T + t)) ** (p.r + x) * total
    odds = p.a / (p.b + x - 1) * ((p.alpha + T) / (p.alpha + tx)) ** (p.r + x) if x > 0 else 0.0
    return head * tail / (1 + odds)


def test_expected_purchases_brute_force(feats):
    params = btyd.fit_bgnbd(feats)
    got = {r.customer_id: r.expected_purchases for r in btyd.expected_purchases(feats, params).collect()}
    for r in feats.collect():
        want = _expected_scalar(params, r.frequency_btyd, r.recency, r.T, 126.0)
        assert got[r.customer_id] == pytest.approx(want, rel=1e-9)


def test_expected_spend_between_population_mean_and_own_mean(feats):
    g = btyd.fit_gamma_gamma(feats)
    pop = btyd.population_mean_spend(g)
    for r in btyd.gamma_gamma_inputs(feats).select("customer_id", "m", btyd.expected_spend(g).alias("e")).collect():
        assert min(pop, r.m) - 1e-9 <= r.e <= max(pop, r.m) + 1e-9


def test_lifetime_value_is_discounted_spend(feats):
    bg, gg = btyd.fit_bgnbd(feats), btyd.fit_gamma_gamma(feats)
    rows = btyd.lifetime_value(feats, bg, gg).collect()
    rate = 1.1 ** (1 / 12) - 1
    for r in rows[:10]:
        f = feats.filter(feats.customer_id == r.customer_id).first()
        cum = [0.0] + [_expected_scalar(bg, f.frequency_btyd, f.recency, f.T, 30.0 * k) for k in range(1, 13)]
        want = sum((cum[k] - cum[k - 1]) / (1 + rate) ** k for k in range(1, 13)) * r.expected_spend
        assert r.lifetime_value == pytest.approx(want, rel=1e-9)
        assert r.expected_purchases == pytest.approx(cum[12], rel=1e-9)


def test_repeated_lines_are_counted_by_more_tasks_the_more_lines_there_are(spark, sf001, monkeypatch):
    monkeypatch.setattr(reports, "TASK_LINES", 1000)
    lines = read_table(spark, sf001, "invoice_lines")
    assert reports.repeated_line_report(lines).rdd.getNumPartitions() == lines.count() // 1000 + 1
