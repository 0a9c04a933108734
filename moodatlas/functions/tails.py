"""Tail probabilities for the chi-squared, F and studentised range distributions, which Spark lacks.

These functions convert test statistics to p-values, so they only run on aggregated rows. Use
:func:`apply_as_udf` to apply one to DataFrame columns.
"""

import itertools
import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Probabilities below this are reported as 0.
_SMALLEST_PROBABILITY = 1e-300
# Above this ``df2``, the chi-squared limit of F is more accurate than the incomplete beta function.
_LIMIT_DEGREES = 1e7


def apply_as_udf(func: Callable[..., np.ndarray], *exprs: str) -> Column:
    """Apply a function from this module to SQL expressions as an Arrow UDF; null if any input is null."""

    @arrow_udf("double")
    def evaluate(*columns: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        is_valid = ~np.isnan(values).any(axis=0)
        result = np.zeros(len(is_valid))
        if is_valid.any():
            result[is_valid] = func(*values[:, is_valid])
        return pa.array(result, mask=~is_valid)

    return evaluate(*(F.expr(f"double({expr})") for expr in exprs))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute the log-gamma function element-wise."""
    return np.vectorize(math.lgamma, otypes=[float])(x)


def chi_squared_tail(statistic: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Compute the chi-squared P(X > statistic) using the regularised incomplete gamma function."""
    a = df / 2
    x = np.clip(statistic / 2, 1e-300, 1e300)
    is_upper = x > a + 1
    fraction = _continued_fraction(
        lambda j: np.where(is_upper, j * (a - j), (1 - a - j) * x),
        lambda j: np.where(is_upper, x - a + 2 * j + 1, a + j + x * (j > 0)),
    )
    tail_prob = np.exp(a * np.log(x) - x - log_gamma(a)) / fraction
    return _clip_probability(np.where(is_upper, tail_prob, 1 - tail_prob))


def f_tail(statistic: np.ndarray, df1: np.ndarray, df2: np.ndarray) -> np.ndarray:
    """Compute P(X > statistic) for the F distribution; ``df2`` may be infinite."""
    df2 = np.minimum(df2, 1e30)
    odds = np.clip(statistic * df1 / df2, 1e-300, 1e300)
    use_chi2 = df2 > _LIMIT_DEGREES
    tail_prob = np.empty(len(odds))
    tail_prob[use_chi2] = chi_squared_tail(
        ((df2 + df1 / 2 - 1) * np.log1p(odds))[use_chi2], df1[use_chi2]
    )
    tail_prob[~use_chi2] = _beta_tail(
        odds[~use_chi2], df1[~use_chi2] / 2, df2[~use_chi2] / 2
    )
    return tail_prob


def f_quantile(level: np.ndarray, df1: np.ndarray, df2: np.ndarray) -> np.ndarray:
    """Find an upper F quantile by Newton's method on the log tail probability, which is concave in log F."""
    log_f, eps = np.log1p(2 * np.sqrt(2 / df1)), 1e-5
    for _ in range(50):
        log_tail, shifted_log_tail = (
            np.log(f_tail(np.exp(u), df1, df2)) for u in (log_f, log_f + eps)
        )
        step = (np.log1p(-level) - log_tail) * eps / (shifted_log_tail - log_tail)
        log_f = log_f + step
        if np.abs(step).max() < 1e-7:
            break
    return np.exp(log_f)


def studentised_range_tail(
    q: np.ndarray, means: np.ndarray, df: np.ndarray
) -> np.ndarray:
    """Compute P(Q > q) for the studentised range of ``means`` normal means, to within 1e-4."""
    tail_prob = np.empty(len(q))
    for shape_params in set(zip(means, df)):
        mask = (means == shape_params[0]) & (df == shape_params[1])
        tail_prob[mask] = 1 - np.interp(q[mask], *_studentised_range_cdf(*shape_params))
    return _clip_probability(tail_prob)


def studentised_range_quantile(
    level: np.ndarray, means: np.ndarray, df: np.ndarray
) -> np.ndarray:
    """Compute the studentised range quantile at cumulative probability ``level``."""
    quantile = np.empty(len(level))
    for shape_params in set(zip(means, df)):
        mask = (means == shape_params[0]) & (df == shape_params[1])
        q, cdf = _studentised_range_cdf(*shape_params)
        quantile[mask] = np.interp(level[mask], cdf, q)
    return quantile


def _studentised_range_cdf(means: float, df: float) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the CDF by integrating the normal range CDF over the distribution of the scale estimate."""
    step, grid_size = 0.02, 900
    z = np.arange(2 * grid_size) * step - 9
    normal_cdf = np.array([NormalDist().cdf(point) for point in z])
    min_idx = np.arange(0, grid_size, 4)
    width = np.arange(grid_size)
    interval_prob = normal_cdf[min_idx + width[:, None]] - normal_cdf[min_idx]
    range_cdf = interval_prob ** (means - 1) @ np.exp(-z[min_idx] ** 2 / 2)

    max_log_scale = 6 / math.sqrt(2 * df)
    log_scale = np.linspace(-max_log_scale - 14 / df, max_log_scale, 400)
    weight = np.exp(df * (log_scale - np.expm1(2 * log_scale) / 2))
    q = np.sinh(np.linspace(0, 14, 3000))
    cdf = np.interp(q[:, None] * np.exp(log_scale), width * step, range_cdf) @ weight
    return q, cdf / cdf[-1]


def _beta_tail(odds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute P(X / (1 - X) > odds) for X ~ Beta(a, b), using a continued fraction for the nearer tail."""
    is_upper = odds > (a + 1) / (b + 1)
    odds, a, b = (
        np.where(is_upper, 1 / odds, odds),
        np.where(is_upper, b, a),
        np.where(is_upper, a, b),
    )
    x = odds / (1 + odds)

    def numerator(j: int) -> np.ndarray:
        m = j // 2
        return (
            x
            * (-(a + m) * (a + b + m) if j % 2 else m * (b - m))
            / ((a + j - 1) * (a + j))
        )

    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    prefactor = np.exp(-a * np.log1p(1 / odds) - b * np.log1p(odds) - log_beta)
    tail_prob = prefactor / (
        a * _continued_fraction(numerator, lambda j: np.ones_like(x))
    )
    return _clip_probability(np.where(is_upper, tail_prob, 1 - tail_prob))


def _continued_fraction(
    numerator: Callable[[int], np.ndarray], denominator: Callable[[int], np.ndarray]
) -> np.ndarray:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value = c = denominator(0)
    d = np.zeros_like(value)
    unconverged = np.ones(len(value), dtype=bool)
    for j in itertools.count(1):
        a, b = numerator(j), denominator(j)
        c = _replace_zeros(b + a / c)
        d = 1 / _replace_zeros(b + a * d)
        value = np.where(unconverged, value * c * d, value)
        unconverged &= np.abs(c * d - 1) > 1e-15
        if not unconverged.any():
            return value


def _replace_zeros(x: np.ndarray) -> np.ndarray:
    return np.where(x == 0, 1e-150, x)


def _clip_probability(p: np.ndarray) -> np.ndarray:
    return np.where(p < _SMALLEST_PROBABILITY, 0.0, np.minimum(p, 1.0))
