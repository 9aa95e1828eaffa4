"""Vectorised special functions and a small optimiser (no SciPy dependency).

lgamma uses the Lanczos approximation (g = 7, 9 coefficients), accurate to
about 1e-15 relative for positive arguments. hyp2f1 sums the Gauss series,
which converges for |z| < 1; the models only call it with 0 <= z < 1.
"""

from __future__ import annotations

import math

import numpy as np

# Lanczos coefficients for g = 7, n = 9 (the widely published set).
_LANCZOS_G = 7.0
_LANCZOS = np.array(
    [
        0.99999999999980993,
        676.5203681218851,
        -1259.1392167224028,
        771.32342877765313,
        -176.61502916214059,
        12.507343278686905,
        -0.13857109526572012,
        9.9843695780195716e-6,
        1.5056327351493116e-7,
    ]
)


def lgamma(x) -> np.ndarray:
    """log Gamma(x) for x > 0, elementwise."""
    x = np.asarray(x, dtype=float)
    small = x < 0.5
    # Reflection for small arguments keeps accuracy near 0.
    z = np.where(small, 1.0 - x, x) - 1.0
    acc = np.full_like(z, _LANCZOS[0])
    for i in range(1, 9):
        acc = acc + _LANCZOS[i] / (z + i)
    t = z + _LANCZOS_G + 0.5
    big = 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(acc)
    with np.errstate(divide="ignore", invalid="ignore"):
        refl = math.log(math.pi) - np.log(np.abs(np.sin(math.pi * x))) - big
    return np.where(small, refl, big)


def betaln(a, b) -> np.ndarray:
    return lgamma(a) + lgamma(b) - lgamma(np.asarray(a, float) + np.asarray(b, float))


def hyp2f1(a, b, c, z, tol: float = 1e-16, max_terms: int = 500_000) -> np.ndarray:
    """Gauss hypergeometric 2F1(a, b; c; z) for 0 <= z < 1 by its power series, elementwise."""
    a, b, c, z = np.broadcast_arrays(*(np.atleast_1d(np.asarray(v, dtype=float)) for v in (a, b, c, z)))
    a, b, c, z = (v.copy() for v in (a, b, c, z))
    total = np.ones_like(z)
    term = np.ones_like(z)
    active = np.ones(z.shape, dtype=bool)
    k = 0
    while active.any() and k < max_terms:
        idx = np.nonzero(active)
        term[idx] = term[idx] * (a[idx] + k) * (b[idx] + k) / ((c[idx] + k) * (k + 1)) * z[idx]
        total[idx] = total[idx] + term[idx]
        k += 1
        done = np.abs(term[idx]) <= tol * np.abs(total[idx])
        active[idx] = ~done
    return total


def nelder_mead(f, x0, step: float = 0.5, xtol: float = 1e-10, ftol: float = 1e-13, max_iter: int = 5_000):
    """Minimise f over R^n with the Nelder-Mead simplex method."""
    x0 = np.asarray(x0, dtype=float)
    n = x0.size
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        x_spread = max(np.max(np.abs(p - pts[0])) for p in pts[1:])
        f_spread = abs(vals[-1] - vals[0])
        if x_spread < xtol or f_spread <= ftol * max(1.0, abs(vals[0])):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    best = int(np.argmin(vals))
    return pts[best], vals[best]


def minimize(f, x0, restarts: int = 3):
    """Nelder-Mead restarted from its own optimum until the value stops improving."""
    x, v = nelder_mead(f, x0)
    for _ in range(restarts):
        x2, v2 = nelder_mead(f, x, step=0.1)
        if v2 >= v - 1e-12 * max(1.0, abs(v)):
            return x2 if v2 < v else x, min(v, v2)
        x, v = x2, v2
    return x, v


def _shift_up(x, order: int):
    """Recurrence to move arguments above 6, returning shifted x and the correction."""
    x = np.asarray(x, dtype=float).copy()
    corr = np.zeros_like(x)
    for _ in range(6):
        low = x < 6.0
        if not low.any():
            break
        corr = corr + np.where(low, (1.0 / x if order == 0 else 1.0 / (x * x)), 0.0)
        x = np.where(low, x + 1.0, x)
    return x, corr


def digamma(x) -> np.ndarray:
    """psi(x) for x > 0 by upward recurrence and the asymptotic series."""
    y, corr = _shift_up(x, 0)
    inv = 1.0 / y
    inv2 = inv * inv
    series = np.log(y) - 0.5 * inv - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return series - corr


def trigamma(x) -> np.ndarray:
    """psi'(x) for x > 0 by upward recurrence and the asymptotic series."""
    y, corr = _shift_up(x, 1)
    inv = 1.0 / y
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * 5 / 66))))
    return series + corr


def newton_maximize(fun_grad_hess, x0, lower: float = 1e-12, tol: float = 1e-12, max_iter: int = 200):
    """Maximise a smooth function of positive arguments with damped Newton steps.

    ``fun_grad_hess(x)`` returns (value, gradient, Hessian). A step that leaves
    the positive orthant or lowers the value is halved; where the Hessian is
    not negative definite a gradient step is taken instead.
    """
    x = np.asarray(x0, dtype=float)
    val, g, h = fun_grad_hess(x)
    for _ in range(max_iter):
        try:
            step = -np.linalg.solve(h, g)
            if np.dot(step, g) <= 0:
                raise np.linalg.LinAlgError
        except np.linalg.LinAlgError:
            step = g / max(1.0, float(np.max(np.abs(g)))) * np.maximum(x, 1e-3)
        t = 1.0
        while t > 1e-12:
            cand = x + t * step
            if np.all(cand > lower):
                cv, cg, ch = fun_grad_hess(cand)
                if math.isfinite(cv) and cv >= val:
                    break
            t *= 0.5
        else:
            return x, val
        converged = np.max(np.abs(cand - x) / np.maximum(np.abs(x), 1e-300)) < tol
        x, val, g, h = cand, cv, cg, ch
        if converged:
            break
    return x, val
