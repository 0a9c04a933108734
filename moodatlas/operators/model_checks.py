"""Posterior predictive checks: compare a fitted model's predictive distribution with the observed values.

Each group's draws are reduced to a compact, tabulated predictive CDF. Observed values are counted,
ranked and evaluated against that CDF, which avoids joining them to the draws.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import double, named
from moodatlas.operators.joins import join_group_summary
from moodatlas.operators.ordering import Distribution
from moodatlas.session import get_compute_partitions

# CDF knots lie at centre + unit * sinh(_KNOT_STEP * i) for i from -_NUM_KNOTS to _NUM_KNOTS.
_NUM_KNOTS = 384
_KNOT_STEP = 0.04
# Approximate number of draws kept after thinning evenly by scale, and number of quantisation levels for 1 / nu.
_DRAWS_PER_CURVE = 2000
_TAIL_LEVELS = 100
_CURVE_TYPE = pa.struct(
    {"centre": pa.float64(), "unit": pa.float64(), "below": pa.list_(pa.float64())}
)


def predictive_curves(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's predictive CDF, ``curve``, by averaging the Student-t CDFs of its draws.

    ``draws`` has ``mu``, ``sigma`` and ``nu`` (infinite for a normal model). Each group's draws must fit
    in a single task; the caller controls how many there are.
    """

    def build_curve(group: pa.Table) -> pa.Table:
        mu, sigma, nu = (
            group.sort_by("sigma")[name].to_numpy() for name in ("mu", "sigma", "nu")
        )
        stride = max(1, len(mu) // _DRAWS_PER_CURVE)
        thinned = slice(stride // 2, None, stride)
        # Concentrate knots around the draw with the smallest scale, where tied values may cause a density spike.
        knots = mu[0] + sigma[0] * np.sinh(
            _KNOT_STEP * np.arange(-_NUM_KNOTS, _NUM_KNOTS + 1)
        )
        cdf = _mean_cdf(
            knots, mu[thinned], sigma[thinned], np.rint(_TAIL_LEVELS / nu[thinned])
        )
        return group.select(list(by))[:1].append_column(
            "curve", pa.array([(mu[0], sigma[0], cdf)], _CURVE_TYPE)
        )

    schema = draws.select(*by).schema.add("curve", from_arrow_type(_CURVE_TYPE))
    return (
        draws.repartition(get_compute_partitions(draws.sparkSession), *by)
        .groupBy(*by)
        .applyInArrow(build_curve, schema)
    )


def check_predictions(
    observed: Distribution,
    curves: DataFrame,
    model_col: str,
    neutral: tuple[float, float],
    support: tuple[float, float],
) -> DataFrame:
    """Compute ``n``, ``obs_neutral``, ``pred_neutral``, ``pred_outside`` and ``max_gap`` per group and model.

    These are the count, the observed and predicted proportions strictly inside ``neutral``, the predicted
    proportion outside ``support``, and the Kolmogorov-Smirnov distance between the empirical and predictive CDFs.
    """
    low, high = map(double, neutral)
    summaries = curves.select(
        "*",
        *named(
            pred_neutral=clamp(f"{_below(high)} - {_below(low)}", 0, 1),
            pred_outside=clamp(
                f"1 - {_below(double(support[1]))} + {_below(double(support[0]))}", 0, 1
            ),
        ),
    ).join(
        observed.counts.groupBy(*observed.by).agg(*named(_values="count(*)")),
        list(observed.by),
    )
    return (
        join_group_summary(observed.ranked(), summaries, observed.by, size="_values")
        .select("*", *named(predicted=_below("value")))
        .groupBy(*observed.by, model_col)
        .agg(
            *named(
                n="sum(weight)",
                obs_neutral=f"sum(if(value > {low} AND value < {high}, weight, 0)) / sum(weight)",
                pred_neutral="max(pred_neutral)",
                pred_outside="max(pred_outside)",
                max_gap="max(greatest(predicted - below / n, (below + ties) / n - predicted))",
            )
        )
    )


def _below(value: str) -> str:
    """Build a SQL expression that linearly interpolates the CDF in ``curve`` at ``value``."""
    index = clamp(
        f"asinh(({value} - curve.centre) / curve.unit) / {double(_KNOT_STEP)} + {_NUM_KNOTS}",
        0,
        2 * _NUM_KNOTS,
    )
    left = f"curve.below[int(floor({index}))]"
    right = f"curve.below[int(ceil({index}))]"
    return f"({left} + ({right} - {left}) * ({index} % 1))"


def _mean_cdf(
    knots: np.ndarray, mu: np.ndarray, sigma: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Evaluate the mean CDF at the knots, integrating the Student-t density over asinh(t) once per level."""
    edges = np.linspace(-14, 14, 2801)
    midpoints = (edges[1:] + edges[:-1]) / 2
    cdf_sum = np.zeros(len(knots))
    for level in np.unique(levels):
        nu = _TAIL_LEVELS / max(level, 1e-6)
        masses = np.cosh(midpoints) * np.exp(
            -(nu + 1) / 2 * np.log1p(np.sinh(midpoints) ** 2 / nu)
        )
        standardised = (knots - mu[levels == level, None]) / sigma[
            levels == level, None
        ]
        cdf_sum += np.interp(
            np.arcsinh(standardised),
            edges,
            np.append(0, np.cumsum(masses)) / masses.sum(),
        ).sum(axis=0)
    return cdf_sum / len(mu)
