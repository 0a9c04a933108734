"""Numeric formulas. Each function takes SQL text and returns SQL text."""

import math
from collections.abc import Sequence

from moodatlas.functions.sql import INFINITY, double

# Coefficients of the normal distribution function in Abramowitz and Stegun, formula 26.2.19.
_NORMAL_CDF_COEFFICIENTS = (
    1.0,
    0.0498673470,
    0.0211410061,
    0.0032776263,
    0.0000380036,
    0.0000488906,
    0.0000053830,
)


def is_finite(x: str) -> str:
    """True for ordinary numbers, false for NaN and infinities, null for null."""
    return f"({x} > -{INFINITY} AND {x} < {INFINITY})"


def finite_or_null(x: str) -> str:
    """``x`` with NaN and infinities turned into null."""
    return f"if({is_finite(x)}, {x}, NULL)"


def clamp(x: str, low: object, high: object) -> str:
    """A non-null ``x`` limited to ``[low, high]``."""
    return f"greatest({low}, least({high}, {x}))"


def round_for_ranking(x: str) -> str:
    """``x`` at nine decimals, so that the order of a summation cannot decide a ranking."""
    return f"round({x}, 9)"


def round_significant(x: str, digits: int) -> str:
    """``x`` rounded to ``digits`` significant digits, halves to even.

    The decimal point is moved in text, because multiplying by a power of ten would round too.
    """
    scientific = f"format_string('%.16e', double({x}))"
    mantissa = f"cast(substring_index({scientific}, 'e', 1) AS decimal(18, 16))"
    rounded = f"concat(bround({mantissa}, {digits - 1}), 'e', substring_index({scientific}, 'e', -1))"
    return f"if({is_finite(x)}, double({rounded}), {x})"


def polynomial(x: str, coefficients: Sequence[str]) -> str:
    """``c0 + c1 * x + c2 * x^2 + ...`` in Horner's form."""
    *lower, formula = coefficients
    for coefficient in reversed(lower):
        formula = f"({coefficient} + {x} * {formula})"
    return formula


def normal_density(z: str) -> str:
    """The standard normal density."""
    return f"(exp(-({z}) * ({z}) / 2) / {double(math.sqrt(2 * math.pi))})"


def normal_cdf(z: str) -> str:
    """The standard normal distribution function, within 1.5e-7."""
    base = polynomial(f"abs({z})", [double(c) for c in _NORMAL_CDF_COEFFICIENTS])
    return f"((1 + sign({z}) * (1 - pow({base}, -16))) / 2)"


def uniform(seed: int, identity: str) -> str:
    """A number in (0, 1) fixed by the seed and the ``identity`` columns.

    Unlike ``rand``, it does not change with partitioning, row order or task retries.
    """
    bits = f"shiftrightunsigned(xxhash64({int(seed)}L, {identity}), 12)"
    return f"(({bits} + 0.5D) / {double(2**52)})"


def standard_normal(seed: int, identity: str) -> str:
    """A standard normal number fixed by the seed and the ``identity`` columns (Box-Muller)."""
    radius = uniform(seed, f"{identity}, 0")
    angle = uniform(seed, f"{identity}, 1")
    return f"(sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle}))"
