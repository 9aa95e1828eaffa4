"""Buy-till-you-die models: BG/NBD repeat purchases and gamma-gamma spend.

BG/NBD (Fader, Hardie and Lee, 2005) sees a customer only through
(x, t_x, T) = (frequency_btyd, recency, T) in whole days. Each of these is
bounded by the length L of the observation window, so the histogram of
distinct triples has at most L^3 / 6 rows however many customers there are
(x <= t_x <= T <= L; 2.6 million for 250 days). Spark builds it. Up to
MAX_HISTOGRAM_ROWS rows are fitted on the driver. A larger histogram stays
distributed: a part of it gives the starting point, and Spark then sums the
likelihood over all of it for every step.

Gamma-gamma (Fader, Hardie and Lee, 2005, "RFM and CLV") has a continuous
mean spend per customer, so its likelihood cannot be reduced to a bounded
histogram. Every term except sum((p x + q) ln(gamma + m x)) reduces to
per-x counts and two scalar sums; that remaining term is linear in p and q
given gamma, so the fit profiles (p, q) out and searches gamma, each search
round evaluating the two gamma-dependent sums for a batch of gamma values
in one Spark aggregation.

Per-customer predictions: p_alive and expected spend are plain column
expressions; expected purchases need the Gauss hypergeometric function and
run as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import dataclasses
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.modeling.special import betaln, digamma, hyp2f1, lgamma, minimize, newton_maximize, trigamma

HORIZON_DAYS = 126
LOG_BOUND = 16.0
# Rows of the histogram that are brought to the driver, at most.
MAX_HISTOGRAM_ROWS = 500_000


@dataclasses.dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float
    n_customers: int


@dataclasses.dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    gamma: float
    log_likelihood: float
    n_customers: int


# -- BG/NBD -----------------------------------------------------------------------


def bgnbd_inputs(feats: DataFrame) -> DataFrame:
    return feats.select(
        "customer_id",
        F.col("frequency_btyd").cast("double").alias("x"),
        F.col("recency").cast("double").alias("t_x"),
        F.col("T").cast("double").alias("T"),
    ).filter(F.col("x").isNotNull() & F.col("t_x").isNotNull() & F.col("T").isNotNull())


def bgnbd_histogram(feats: DataFrame) -> DataFrame:
    """Counts of customers per distinct (x, t_x, T)."""
    return bgnbd_inputs(feats).groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("n"))


def bgnbd_log_likelihood(r, alpha, a, b, x, t_x, T) -> np.ndarray:
    """Per-customer ln L of the BG/NBD model."""
    x = np.asarray(x, float)
    base = lgamma(r + x) - lgamma(r) + r * math.log(alpha)
    a2 = betaln(a, b + x) - betaln(a, b) - (r + x) * np.log(alpha + T)
    xs = np.maximum(x, 1.0)
    a3 = betaln(a + 1, b + xs - 1) - betaln(a, b) - (r + x) * np.log(alpha + np.asarray(t_x, float))
    return base + np.where(x > 0, np.logaddexp(a2, a3), a2)


def _sums_on_driver(hist: pd.DataFrame):
    """The histogram's log-likelihood at any points (ln r, ln alpha, ln a, ln b)."""
    x, t_x, T, n = (hist[c].to_numpy(float) for c in ("x", "t_x", "T", "n"))
    return lambda points: np.array([float(np.dot(n, bgnbd_log_likelihood(*np.exp(p), x, t_x, T))) for p in points])


def _sums_in_spark(hist: DataFrame):
    """The same sums, added up per partition; each call is one pass over the histogram."""

    def sums(points: np.ndarray) -> np.ndarray:
        def add(batches):
            total = np.zeros(len(points))
            for batch in batches:
                total += _sums_on_driver(batch)(points)
            yield pd.DataFrame({"point": np.arange(len(points)), "total": total})

        rows = hist.mapInPandas(add, "point int, total double").groupBy("point").agg(F.sum("total").alias("total"))
        return rows.toPandas().set_index("point")["total"].reindex(range(len(points)), fill_value=0.0).to_numpy()

    return sums


def _best_point(sums, total: float, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Nelder-Mead over a function that is cheap to call: the best point and its sum."""

    def objective(theta):
        # Parameters live in [e^-LOG_BOUND, e^LOG_BOUND]; with no dropout signal
        # the likelihood rises towards a, b -> infinity, and the bound stops there.
        if np.any(np.abs(theta) > LOG_BOUND):
            return 1e300
        v = -float(sums([theta])[0]) / total
        return v if math.isfinite(v) else 1e300

    theta, value = minimize(objective, start)
    return theta, -value * total


def _newton_from(sums, total: float, theta: np.ndarray, width: float = 1e-3, max_steps: int = 40) -> tuple[np.ndarray, float]:
    """Newton steps whose derivatives come from sums at nearby points, two passes a step."""
    n = len(theta)
    unit = np.eye(n) * width
    pairs = [(i, j) for i in range(n) for j in range(i)]
    near = [theta * 0, *unit, *-unit, *(unit[i] + unit[j] for i, j in pairs), *(-unit[i] - unit[j] for i, j in pairs)]
    best = -math.inf
    for _ in range(max_steps):
        v = sums(theta + np.array(near)) / total
        here, up, down = v[0], v[1 : n + 1], v[n + 1 : 2 * n + 1]
        both_up, both_down = np.split(v[2 * n + 1 :], 2)
        slope = (up - down) / (2 * width)
        bend = np.diag((up + down - 2 * here) / width**2)
        for k, (i, j) in enumerate(pairs):
            mixed = both_up[k] + both_down[k] - up[i] - up[j] - down[i] - down[j] + 2 * here
            bend[i, j] = bend[j, i] = mixed / (2 * width**2)
        size, axes = np.linalg.eigh(-bend)
        step = axes @ (axes.T @ slope / np.maximum(np.abs(size), 1e-6))
        tried = [theta + step * s for s in (1.0, 0.5, 0.25, 0.1, 0.01, 2.0, 4.0)]
        tried = np.array([theta, *(t for t in tried if np.all(np.abs(t) <= LOG_BOUND))])
        found = sums(tried) / total
        k = int(np.nanargmax(found))
        theta, gained = tried[k], found[k] - best
        best = found[k]
        if gained <= 1e-12 * abs(best):
            break
    return theta, best * total


def fit_bgnbd(feats: DataFrame) -> BgNbdParams:
    """Maximum-likelihood BG/NBD parameters, fitted on the histogram of (x, t_x, T)."""
    hist = bgnbd_histogram(feats).persist()
    try:
        size = hist.agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("T")).alias("T")).first()
        if not size["n"]:
            raise ValueError("no customers to fit")
        start = np.log([1.0, max(1.0, size["T"] / size["n"]), 1.0, 1.0])
        if size["rows"] <= MAX_HISTOGRAM_ROWS:
            theta, ll = _best_point(_sums_on_driver(hist.toPandas()), size["n"], start)
        else:
            share = F.pmod(F.xxhash64("x", "t_x", "T"), F.lit(size["rows"])) < MAX_HISTOGRAM_ROWS // 2
            part = hist.filter(share).toPandas()
            theta, _ = _best_point(_sums_on_driver(part), float(part["n"].sum()), start)
            theta, ll = _newton_from(_sums_in_spark(hist), size["n"], theta)
    finally:
        hist.unpersist()
    r, alpha, a, b = (float(v) for v in np.exp(theta))
    return BgNbdParams(r, alpha, a, b, ll, int(size["n"]))


def p_alive(params: BgNbdParams, x="x", t_x="t_x", T="T") -> Column:
    """P(still active | x, t_x, T); 1 when x = 0."""
    xc, tc, Tc = (F.col(c) if isinstance(c, str) else c for c in (x, t_x, T))
    ratio = F.pow((F.lit(params.alpha) + Tc) / (F.lit(params.alpha) + tc), F.lit(params.r) + xc)
    odds = F.lit(params.a) / (F.lit(params.b) + xc - 1) * ratio
    return F.when(xc > 0, 1.0 / (1.0 + odds)).otherwise(F.lit(1.0))


def expected_purchases_np(params: BgNbdParams, x, t_x, T, t) -> np.ndarray:
    """E[repeat purchases in (T, T + t] | x, t_x, T] (closed form, any a != 1)."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    x, t_x, T, t = (np.asarray(v, float) for v in (x, t_x, T, t))
    z = t / (alpha + T + t)
    head = (a + b + x - 1) / (a - 1)
    tail = 1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * hyp2f1(r + x, b + x, a + b + x - 1, z)
    xs = np.maximum(x, 1.0)
    odds = np.where(x > 0, a / (b + xs - 1) * ((alpha + T) / (alpha + t_x)) ** (r + x), 0.0)
    return head * tail / (1 + odds)


def expected_purchases(feats: DataFrame, params: BgNbdParams, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    if params.a == 1:
        raise ValueError("the closed form of expected purchases is undefined at a = 1")

    @F.pandas_udf("double")
    def _expected(x: pd.Series, t_x: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases_np(params, x, t_x, T, float(horizon_days)))

    inputs = bgnbd_inputs(feats)
    return inputs.select("customer_id", _expected("x", "t_x", "T").alias("expected_purchases"))


# -- gamma-gamma --------------------------------------------------------------------


def gamma_gamma_inputs(feats: DataFrame) -> DataFrame:
    return feats.select(
        "customer_id",
        F.col("frequency_btyd").cast("double").alias("x"),
        F.col("monetary_btyd").cast("double").alias("m"),
    ).filter((F.col("x") > 0) & (F.col("m") > 0))


def _gg_x_part(p, q, xs, cx, n):
    return float(np.dot(cx, lgamma(p * xs + q) - lgamma(p * xs) + p * xs * np.log(xs))) - n * float(lgamma(q))


def fit_gamma_gamma(feats: DataFrame, batch: int = 32, log_tol: float = 1e-3, max_rounds: int = 40) -> GammaGammaParams:
    data = gamma_gamma_inputs(feats).select("x", "m").persist()
    try:
        per_x = data.groupBy("x").agg(F.count(F.lit(1)).alias("c")).toPandas()  # one row per number of days
        xs, cx = per_x["x"].to_numpy(float), per_x["c"].to_numpy(float)
        n = float(cx.sum())
        if n == 0:
            raise ValueError("no customers with repeat spend to fit")
        sums = data.agg(
            F.sum(F.col("x") * F.log("m")).alias("sxlm"), F.sum(F.log("m")).alias("slm"), F.expr("percentile_approx(m, 0.5)").alias("med")
        ).first()
        sxlm, slm, med = float(sums["sxlm"]), float(sums["slm"]), float(sums["med"])

        def gamma_sums(gammas):
            terms = []
            for i, g in enumerate(gammas):
                lg = f"ln(CAST({float(g)!r} AS DOUBLE) + m * x)"
                terms += [f"sum({lg}) AS s0_{i}", f"sum(x * {lg}) AS s1_{i}"]
            row = data.selectExpr(*terms).first()
            return [(float(row[f"s0_{i}"]), float(row[f"s1_{i}"])) for i in range(len(gammas))]

        def profile(g, s0, s1, start):
            """Best (p, q) and log-likelihood for a fixed gamma (Newton on an x-histogram)."""
            lng = math.log(g)

            def fgh(v):
                p, q = v
                px = p * xs
                val = _gg_x_part(p, q, xs, cx, n) + n * q * lng + p * sxlm - slm - p * s1 - q * s0
                d_pq, d_p = digamma(px + q), digamma(px)
                t_pq, t_p = trigamma(px + q), trigamma(px)
                grad = np.array(
                    [
                        float(np.dot(cx, xs * (d_pq - d_p + np.log(xs)))) + sxlm - s1,
                        float(np.dot(cx, d_pq)) - n * float(digamma(q)) + n * lng - s0,
                    ]
                )
                hpp = float(np.dot(cx, xs * xs * (t_pq - t_p)))
                hpq = float(np.dot(cx, xs * t_pq))
                hqq = float(np.dot(cx, t_pq)) - n * float(trigamma(q))
                return val, grad, np.array([[hpp, hpq], [hpq, hqq]])

            v, val = newton_maximize(fgh, np.exp(start))
            return np.log(v), val

        # Search log(gamma) on a shrinking grid; each round is one Spark aggregation.
        # Once the grid is fine, one parabolic step through the best three points
        # finishes the search with a single further pass.
        lo, hi = math.log(med) - 12.0, math.log(med) + 12.0
        best = None
        start = np.log([1.0, 2.0])
        for _ in range(max_rounds):
            grid = np.linspace(lo, hi, batch)
            gs = np.exp(grid)
            results = []
            for g, (s0, s1) in zip(gs, gamma_sums(gs)):
                theta, ll = profile(g, s0, s1, start if best is None else best[1])
                results.append((ll, theta, g))
            k = int(np.argmax([r[0] for r in results]))
            if best is None or results[k][0] >= best[0]:
                best = results[k]
            step = grid[1] - grid[0]
            lo, hi = grid[k] - step, grid[k] + step
            if step < log_tol:
                break
        if 0 < k < batch - 1:
            y0, y1, y2 = results[k - 1][0], results[k][0], results[k + 1][0]
            curvature = y0 - 2 * y1 + y2
            if curvature < 0:
                g_new = math.exp(grid[k] + 0.5 * (y0 - y2) / curvature * step)
                s0, s1 = gamma_sums([g_new])[0]
                theta, ll = profile(g_new, s0, s1, best[1])
                if ll > best[0]:
                    best = (ll, theta, g_new)
        ll, theta, g = best
        p, q = (float(v) for v in np.exp(theta))
        return GammaGammaParams(p, q, float(g), float(ll), int(n))
    finally:
        data.unpersist()


def expected_spend(params: GammaGammaParams, x="x", m="m") -> Column:
    """E[spend per purchase | x, m] = p (gamma + x m) / (p x + q - 1); needs q > 1."""
    xc, mc = (F.col(c) if isinstance(c, str) else c for c in (x, m))
    return F.lit(params.p) * (F.lit(params.gamma) + xc * mc) / (F.lit(params.p) * xc + F.lit(params.q) - 1)


def population_mean_spend(params: GammaGammaParams) -> float:
    return params.p * params.gamma / (params.q - 1)


# -- lifetime value ------------------------------------------------------------------


def discounted_purchases_np(params: BgNbdParams, x, t_x, T, months: int, days_per_month: float, monthly_rate: float):
    """Sum over months k of (E[purchases by k] - E[purchases by k-1]) / (1 + rate)^k."""
    total = np.zeros(len(np.atleast_1d(x)))
    prev = np.zeros_like(total)
    for k in range(1, months + 1):
        cur = expected_purchases_np(params, x, t_x, T, k * days_per_month)
        total = total + (cur - prev) / (1 + monthly_rate) ** k
        prev = cur
    return total


def lifetime_value(
    feats: DataFrame,
    bg: BgNbdParams,
    gg: GammaGammaParams,
    months: int = 12,
    annual_discount: float = 0.10,
    days_per_month: float = 30.0,
) -> DataFrame:
    """Discounted expected spend over the next ``months`` per customer.

    Purchases come from BG/NBD month by month, discounted monthly; spend per
    purchase from gamma-gamma, or its population mean for customers without
    repeat spend.
    """
    if bg.a == 1 or gg.q <= 1:
        raise ValueError("lifetime value needs a != 1 (BG/NBD) and q > 1 (gamma-gamma)")
    monthly_rate = (1 + annual_discount) ** (1 / 12) - 1

    @F.pandas_udf("double")
    def _discounted(x: pd.Series, t_x: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(discounted_purchases_np(bg, x, t_x, T, months, days_per_month, monthly_rate))

    @F.pandas_udf("double")
    def _horizon(x: pd.Series, t_x: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases_np(bg, x, t_x, T, months * days_per_month))

    rows = feats.select(
        "customer_id",
        F.col("frequency_btyd").cast("double").alias("x"),
        F.col("recency").cast("double").alias("t_x"),
        F.col("T").cast("double").alias("T"),
        F.col("monetary_btyd").cast("double").alias("m"),
    ).filter(F.col("x").isNotNull() & F.col("t_x").isNotNull() & F.col("T").isNotNull())
    spend = F.when((F.col("x") > 0) & (F.col("m") > 0), expected_spend(gg)).otherwise(F.lit(population_mean_spend(gg)))
    return rows.select(
        "customer_id",
        _horizon("x", "t_x", "T").alias("expected_purchases"),
        p_alive(bg).alias("p_alive"),
        spend.alias("expected_spend"),
        (_discounted("x", "t_x", "T") * spend).alias("lifetime_value"),
    )

