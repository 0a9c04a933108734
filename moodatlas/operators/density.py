"""Gaussian kernel density estimates and their modes.

Evaluating every kernel at every grid point would multiply the data by 512. Instead, values are
aggregated into bins about one bandwidth wide, each storing the leading terms of its kernels' power
series (the fast Gauss transform of Greengard and Strain). Only the bins are evaluated on the grid,
and with enough terms the result equals the direct sum up to rounding error.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, posexplode_outer, struct

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import double, named_without_pushdown, named
from moodatlas.operators.joins import join_group_summary, join_aggregates
from moodatlas.operators.moments import moment_columns
from moodatlas.operators.ordering import (
    Distribution,
    compute_distribution,
    select_observations,
)
from moodatlas.operators.quantiles import describe, quantile_sketch_expr

GRID_POINTS = 512
# Columns that define a group's evaluation grid.
_GRID_COLUMNS = ("n", "bandwidth", "low", "high")
_GRID_STEP = f"((high - low) / {GRID_POINTS - 1})"
_GRID_X = f"if(point = {GRID_POINTS - 1}, high, low + point * {_GRID_STEP})"
# Distance from its centre, in bandwidths, at which a kernel underflows to zero.
_KERNEL_RADIUS = 40
# Series terms per bin: 22 give double precision, 8 are more than enough for plotting.
_EXACT_TERMS = 22
_PLOT_TERMS = 8
_QUARTILE_ACCURACY = 10_000
# The sketch brackets each quartile by this fraction of the values on either side.
_QUARTILE_MARGIN = 0.001


def density_curve(
    distribution: Distribution, adjust: float = 1.0, beside: DataFrame | None = None
) -> DataFrame:
    """Return 512 rows of ``point, n, bandwidth, x, density`` per group with at least two values.

    The bandwidth is Silverman's rule of thumb times ``adjust``. Grid points are evenly spaced from
    three bandwidths below the minimum to three above the maximum. ``beside`` is an optional
    DataFrame with one row per group, whose columns are joined to every grid point.
    """
    return _explode_curves(
        _compute_curves(
            distribution.gathered(),
            describe(distribution),
            distribution.by,
            adjust,
            beside=beside,
        ),
        distribution.by,
    )


def density_mode(distribution: Distribution, *extra_aggs: Column) -> DataFrame:
    """Return :func:`describe` plus each group's ``bandwidth``, ``mode`` and ``peak_density``.

    The mode is the first grid point whose density is within a relative 1e-9 of the peak, so ties
    are not broken by rounding error. All three columns are null for a group with a single value.
    """
    summary_df = checkpoint(describe(distribution, *extra_aggs))
    peaks_df = (
        _compute_curves(distribution.gathered(), summary_df, distribution.by)
        .select("*", named_without_pushdown(near_peak="array_max(curve) * (1 - 1e-9)"))
        .select(
            "*",
            *named(
                point="int(array_position(transform(curve, d -> d >= near_peak), true)) - 1"
            ),
        )
        .select(
            *distribution.by,
            "bandwidth",
            *named(mode=_GRID_X, peak_density="get(curve, point)"),
        )
    )
    return join_aggregates(summary_df, peaks_df, distribution.by)


def sketched_density_curve(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`density_curve` for plotting, without sorting large groups.

    A quantile sketch bounds both quartiles. The bounds are used if they determine the bandwidth to
    within 1%. Small groups, and groups with a quartile in a gap, fall back to exact quartiles.
    """
    values_df = select_observations(df, value_col, by)
    levels = [
        level + sign * _QUARTILE_MARGIN for level in (0.25, 0.75) for sign in (-1, 1)
    ]
    size_threshold = math.ceil(1 / (_QUARTILE_MARGIN - 1 / _QUARTILE_ACCURACY))
    within_tolerance = (
        "least(sd, (q[3] - q[0]) / 1.34D) <= 1.02D * least(sd, (q[2] - q[1]) / 1.34D)"
    )
    sketches_df, metrics = checkpoint_with_metrics(
        values_df.groupBy(*by)
        .agg(
            *moment_columns("value"),
            *named(q=quantile_sketch_expr(levels, _QUARTILE_ACCURACY)),
        )
        .select(
            "*",
            *named(
                q1="(q[0] + q[1]) / 2",
                q3="(q[2] + q[3]) / 2",
                sure=f"n > {size_threshold} AND {within_tolerance}",
            ),
        ),
        unsure="count_if(NOT sure)",
    )
    columns = [*by, "n", "sd", "min_value", "q1", "q3", "max_value"]
    summary_df = sketches_df.where("sure").select(*columns)
    if metrics["unsure"]:
        fallback_df = join_group_summary(
            values_df, sketches_df.where("NOT sure").select(*by, "n"), by
        )
        summary_df = summary_df.unionByName(
            describe(compute_distribution(fallback_df, "value", by)).select(*columns)
        )
    return _explode_curves(
        _compute_curves(values_df, summary_df, by, terms=_PLOT_TERMS), by
    )


def _explode_curves(curves_df: DataFrame, by: Sequence[str]) -> DataFrame:
    points_df = curves_df.select(
        "*", posexplode_outer("curve").alias("point", "density")
    )
    extra_columns = curves_df.drop(*by, *_GRID_COLUMNS, "curve").columns
    return points_df.select(
        *by, "point", "n", "bandwidth", *named(x=_GRID_X), "density", *extra_columns
    )


def _compute_curves(
    values_df: DataFrame,
    summary_df: DataFrame,
    by: Sequence[str],
    adjust: float = 1.0,
    terms: int = _EXACT_TERMS,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's ``curve`` array from its weighted values and :func:`describe` summary."""
    if not adjust > 0:
        raise ValueError(f"The bandwidth factor must be positive, got {adjust}.")
    scale = """coalesce(nullif(least(sd, (q3 - q1) / 1.34D), 0), nullif(sd, 0),
        nullif(abs(min_value), 0), 1)"""
    grids_df = (
        summary_df.where("n >= 2")
        .select(
            "*",
            *named(bandwidth=f"{double(adjust)} * (0.9D * {scale} * pow(n, -0.2D))"),
        )
        .select(
            *by,
            "n",
            "bandwidth",
            *named(
                low="min_value - 3 * bandwidth",
                high="max_value + 3 * bandwidth",
                # Use a power of two so that a value's distance from its bin centre is exact.
                bin_width="pow(2, floor(log2(bandwidth)))",
            ),
        )
    )
    power_sums = ", ".join(f"sum(damped{' * u' * power})" for power in range(terms))
    # A kernel is exactly zero outside its radius, so only a bounded number of bins can contribute.
    grid_distance = (
        f"abs(value - low - rint((value - low) / {_GRID_STEP}) * {_GRID_STEP})"
    )
    within_radius = f"{grid_distance} <= {_KERNEL_RADIUS} * bandwidth + 1e-15 * (abs(low) + abs(high))"
    evaluate_udf = arrow_udf(_evaluate_curves, "array<double>")
    binned_df = (
        join_group_summary(values_df, grids_df, by)
        .where(within_radius)
        .select("*", *named(centre="rint(value / bin_width) * bin_width"))
        .select("*", *named(u="(value - centre) / bandwidth"))
        .select("*", *named(damped="weight * exp(-u * u / 2)"))
        .groupBy(*by, *_GRID_COLUMNS, "centre")
        .agg(*named(bin=f"array(centre, {power_sums})"))
        .groupBy(*by)
        .agg(
            *(F.max(name).alias(name) for name in _GRID_COLUMNS),
            *named(bins="collect_list(bin)"),
        )
        .where("size(bins) > 0")
    )
    if beside is not None:
        # Join while the bins are still partitioned by group; joining after the UDF would shuffle them.
        binned_df = join_aggregates(
            binned_df, beside.hint("shuffle_hash") if by else beside, by
        )
    return binned_df.withColumn(
        "curve", evaluate_udf(struct(*_GRID_COLUMNS), "bins")
    ).drop("bins")


def _evaluate_curves(grids: pa.Array, groups: pa.Array) -> pa.Array:
    """Evaluate each group's density on its grid from bins that hold a centre followed by power sums."""
    curves = []
    for grid, bins in zip(grids.to_pylist(), groups):
        centres, *power_sums = bins.values.flatten().to_numpy().reshape(len(bins), -1).T
        points = np.linspace(grid["low"], grid["high"], GRID_POINTS)
        t = np.clip(
            (points - centres[:, None]) / grid["bandwidth"],
            -_KERNEL_RADIUS,
            _KERNEL_RADIUS,
        )
        series = np.zeros_like(t)
        for power in reversed(range(len(power_sums))):
            series *= t
            series += power_sums[power][:, None] / float(math.factorial(power))
        total = np.maximum((series * np.exp(-t * t / 2)).sum(axis=0), 0)
        curves.append(total / (grid["n"] * grid["bandwidth"] * math.sqrt(2 * math.pi)))
    return pa.array(curves, pa.list_(pa.float64()))
