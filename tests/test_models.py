"""Regression candidates, selection, saving and the BTYD likelihoods."""

import math
import tempfile

import numpy as np
import pytest

from clvforge.modeling import btyd
from clvforge.modeling.special import hyp2f1, lgamma


def _bgnbd_ll_scalar(r, alpha, a, b, x, tx, T):
    def lbeta(p, q):
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)

    base = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    t1 = math.exp(lbeta(a, b + x) - lbeta(a, b) - (r + x) * math.log(alpha + T))
    t2 = math.exp(lbeta(a + 1, b + x - 1) - lbeta(a, b) - (r + x) * math.log(alpha + tx)) if x > 0 else 0.0
    return base + math.log(t1 + t2)


@pytest.fixture(scope="module")
def feature_rows(spark, sf001):
    from clvforge.plans.pipeline import invoice_features
    from clvforge.sources.tables import read_table

    return spark.createDataFrame(invoice_features(read_table(spark, sf001, "invoice_lines")).toPandas())


def test_bgnbd_fit_is_a_maximum(feature_rows):
    p = btyd.fit_bgnbd(feature_rows)
    data = [(r.frequency_btyd, r.recency, r.T) for r in feature_rows.collect()]
    brute = sum(_bgnbd_ll_scalar(p.r, p.alpha, p.a, p.b, *d) for d in data)
    assert brute == pytest.approx(p.log_likelihood, rel=1e-10)
    for i in range(4):
        for f in (0.99, 1.01):
            v = [p.r, p.alpha, p.a, p.b]
            v[i] *= f
            assert sum(_bgnbd_ll_scalar(*v, *d) for d in data) < p.log_likelihood


def test_bgnbd_fit_summed_in_spark(spark, monkeypatch):
    # Customers made up for the test: they stay active with chance 1 - p after each purchase.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1500):
        rate, leaving, T = rng.gamma(0.9, 1 / 30), rng.beta(1.2, 3.0), int(rng.integers(60, 250))
        day, days = 0.0, set()
        while (day := day + rng.exponential(1 / rate)) < T:
            days.add(int(day) + 1)
            if rng.random() < leaving:
                break
        rows.append((str(i), len(days), max(days, default=0), T))
    feats = spark.createDataFrame(rows, "customer_id string, frequency_btyd long, recency long, T long").repartition(4)
    on_driver = btyd.fit_bgnbd(feats)
    monkeypatch.setattr(btyd, "MAX_HISTOGRAM_ROWS", 200)
    in_spark = btyd.fit_bgnbd(feats)
    assert in_spark.n_customers == 1500
    assert in_spark.log_likelihood == pytest.approx(on_driver.log_likelihood, rel=1e-9)
    for name in ("r", "alpha", "a", "b"):
        assert getattr(in_spark, name) == pytest.approx(getattr(on_driver, name), rel=1e-3)


def test_gamma_gamma_fit_is_a_maximum(feature_rows):
    g = btyd.fit_gamma_gamma(feature_rows)
    data = [(float(r.frequency_btyd), r.monetary_btyd) for r in feature_rows.collect() if r.frequency_btyd > 0 and r.monetary_btyd > 0]

    def ll(p, q, gam):
        return sum(
            math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(gam)
            + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(gam + m * x)
            for x, m in data
        )

    assert ll(g.p, g.q, g.gamma) == pytest.approx(g.log_likelihood, rel=1e-10)
    for i in range(3):
        for f in (0.99, 1.01):
            v = [g.p, g.q, g.gamma]
            v[i] *= f
            assert ll(*v) < g.log_likelihood


def test_p_alive_grows_with_recency(spark):
    params = btyd.BgNbdParams(r=0.8, alpha=40.0, a=0.9, b=3.0, log_likelihood=0.0, n_customers=1)
    df = spark.createDataFrame([(3.0, float(t), 200.0) for t in range(0, 201, 10)], "x double, t_x double, T double")
    vals = [r.p for r in df.orderBy("t_x").select(btyd.p_alive(params).alias("p")).collect()]
    assert all(b >= a for a, b in zip(vals, vals[1:]))
    zero = spark.createDataFrame([(0.0, 0.0, 50.0)], "x double, t_x double, T double")
    assert zero.select(btyd.p_alive(params).alias("p")).first().p == 1.0


def test_hypergeometric_against_term_by_term_sum():
    a, b, c, z = 3.5, 4.0, 20.0, 0.63
    term, total, k = 1.0, 1.0, 0
    while abs(term) > 1e-18:
        term *= (a + k) * (b + k) / ((c + k) * (k + 1)) * z
        total += term
        k += 1
    assert float(hyp2f1(a, b, c, z)[0]) == pytest.approx(total, rel=1e-13)
    assert float(lgamma(np.array([0.3]))[0]) == pytest.approx(math.lgamma(0.3), rel=1e-14)


def test_value_deciles_against_sorted_ranks(spark):
    from clvforge.modeling.evaluation import value_deciles

    # Made-up scored customers: predictions 1..1000, realised value twice the prediction.
    df = spark.createDataFrame([(f"c{i}", float(i), 2.0 * i) for i in range(1, 1001)], "customer_id string, predicted_monetary double, label double")
    rows = {r.bucket: r for r in value_deciles(df).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert sum(r.customers for r in rows.values()) == 1000
    assert all(abs(r.customers - 100) <= 2 for r in rows.values())
    assert rows[1].mean_realised > rows[10].mean_realised
    assert sum(r.share_of_value for r in rows.values()) == pytest.approx(1.0)
    assert rows[1].lift == pytest.approx(rows[1].mean_realised / 1001.0)
