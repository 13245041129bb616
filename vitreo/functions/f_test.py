"""The tail of the F distribution, by the continued fraction of the incomplete beta function."""

from __future__ import annotations

from math import exp, lgamma, log, log1p


def log_gamma_rise(a: float, b: float) -> float:
    """log(gamma(a + b) / gamma(a)). For large ``a`` the two logarithms are too alike to be subtracted."""
    if a < 1e6:
        return lgamma(a + b) - lgamma(a)
    return (a - 0.5) * log1p(b / a) + b * log(a + b) - b + (1 / (a + b) - 1 / a) / 12


def beta_share(x: float, y: float, a: float, b: float) -> float:
    """The share of the beta distribution of ``a`` and ``b`` below ``x``; ``y`` is 1 - x, given for its exact digits."""
    if x <= 0 or y <= 0:
        return float(y <= 0)
    if x > (a + 1) / (a + b + 2):  # the fraction is short on the other side only
        return 1 - beta_share(y, x, b, a)

    def fraction(depth: int) -> float:
        value = 1.0
        for n in range(depth, 0, -1):
            m = n // 2
            if n % 2:
                value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / value
            else:
                value = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
        return value

    depth, value, finer = 32, fraction(16), fraction(32)
    while abs(finer / value - 1) > 1e-14 and depth < 1 << 20:
        depth *= 2
        value, finer = finer, fraction(depth)
    small, large = sorted((a, b))
    log_x, log_y = (log1p(-other) if other < 0.5 else log(own) for own, other in ((x, y), (y, x)))
    return exp(a * log_x + b * log_y + log_gamma_rise(large, small) - lgamma(small)) / a / finer


def f_tail(statistic: float, between: int, within: int) -> float:
    """The chance that an F-distributed variable with these degrees of freedom exceeds ``statistic``."""
    total = within + between * statistic
    return beta_share(within / total, between * statistic / total, within / 2, between / 2)
