"""Tail probabilities of standard distributions, for turning test statistics into p-values."""

from __future__ import annotations

import math


def normal_two_sided_p(z: float) -> float:
    """Two-sided standard normal tail probability of ``z``."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _gamma_series(a: float, x: float) -> float:
    total, term, n = 1.0 / a, 1.0 / a, a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_continued_fraction(a, x))


def chi2_sf(x: float, dof: int) -> float:
    """Upper-tail probability of a chi-square variable with ``dof`` degrees of freedom."""
    if dof <= 0:
        return float("nan")
    return upper_regularized_gamma(dof / 2.0, x / 2.0)


def kolmogorov_sf(lam: float) -> float:
    """Asymptotic Kolmogorov tail 2 * sum (-1)^(k-1) exp(-2 k^2 lam^2), summed until terms vanish.

    For small ``lam``, where that series converges slowly, its equal
    1 - sqrt(2 pi) / lam * sum exp(-(2k-1)^2 pi^2 / (8 lam^2)) is used.
    """
    if lam <= 0:
        return 1.0
    total, k = 0.0, 1
    while True:
        term = math.exp(-((2 * k - 1) ** 2) * math.pi**2 / (8 * lam * lam)) if lam < 1 else (-1) ** (k - 1) * math.exp(-2.0 * k * k * lam * lam)
        total += term
        if abs(term) < 1e-18:
            break
        k += 1
    return min(1.0, max(0.0, 1 - math.sqrt(2 * math.pi) / lam * total if lam < 1 else 2.0 * total))


def kolmogorov_p(statistic: float, n1: int, n0: int) -> float:
    """Two-sample Kolmogorov-Smirnov p-value: the asymptotic tail at the corrected effective size."""
    ne = n1 * n0 / (n1 + n0)
    return kolmogorov_sf((math.sqrt(ne) + 0.12 + 0.11 / math.sqrt(ne)) * statistic)
