"""Counts, means, standard deviations and proportions that support partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from moodatlas.functions.sql import double, named
from moodatlas.operators.ordering import select_observations

# Sum of squared deviations from the group mean, derived from the group's moments.
SUM_OF_SQUARES = "coalesce(sd * sd * (n - 1), 0)"


def moment_columns(value: str) -> list[Column]:
    """Build the ``n``, ``mean``, ``sd``, ``min_value`` and ``max_value`` aggregates, ignoring nulls.

    ``sd`` is the sample standard deviation: null for one value, exactly 0 if all values are equal.
    """
    has_variance = f"min({value}) < max({value})"
    return named(
        n=f"count({value})",
        mean=f"if({has_variance}, avg({value}), min({value}))",
        sd=f"CASE WHEN {has_variance} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END",
        min_value=f"min({value})",
        max_value=f"max({value})",
    )


def weighted_moment_columns() -> list[Column]:
    """Build the :func:`moment_columns` aggregates for ``value``, using ``weight`` as a frequency weight."""
    return _combined_moment_columns("weight", "value", "value", "value", "0")


def weighted_cross_product_sum(weight: str, x: str, y: str) -> str:
    """Build a SQL aggregate summing ``weight * (x - mean x) * (y - mean y)``, using weighted means.

    Spark's one-pass covariance does not support weights, and raw sums of squares suffer catastrophic
    cancellation far from zero. Two unweighted covariances give the same sum without that precision loss.
    """
    mean_x = f"sum({weight} * {x}) / sum({weight})"
    return f"(count(*) * (covar_pop({weight} * {x}, {y}) - {mean_x} * covar_pop({weight}, {y})))"


def compute_moments(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute :func:`moment_columns` per group; ``weight`` is an optional frequency weight column."""
    columns = moment_columns("value") if weight is None else weighted_moment_columns()
    return select_observations(df, value_col, by, weight).groupBy(*by).agg(*columns)


def merge_moments(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial moments from disjoint subsets into the overall moments of each group."""
    renamed = partials.select(
        *by,
        *named(
            size="n", at="mean", low="min_value", high="max_value", ss=SUM_OF_SQUARES
        ),
    )
    return renamed.groupBy(*by).agg(
        *_combined_moment_columns("size", "at", "low", "high", "sum(ss)")
    )


def _combined_moment_columns(
    size: str, mean: str, low: str, high: str, within_ss: str
) -> list[Column]:
    has_variance = f"min({low}) < max({high})"
    variance = f"({within_ss} + greatest({weighted_cross_product_sum(size, mean, mean)}, 0)) / (sum({size}) - 1)"
    return named(
        n=f"coalesce(sum({size}), 0)",
        mean=f"if({has_variance}, sum({size} * {mean}) / sum({size}), min({low}))",
        sd=f"CASE WHEN {has_variance} THEN sqrt({variance}) WHEN sum({size}) > 1 THEN 0D END",
        min_value=f"min({low})",
        max_value=f"max({high})",
    )


def threshold_shares(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    *,
    comparison: float | None = None,
    rope: tuple[float, float] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute per-group proportions relative to a comparison value and a region of practical equivalence (ROPE).

    ``p_gt_comp`` uses a strict inequality, and values on the ``rope`` bounds count as outside it.
    A proportion is null if its threshold is not given.
    """
    groups = select_observations(df, value_col, by, weight).groupBy(*by)
    return groups.agg(
        *named(n="coalesce(sum(weight), 0)"), *share_columns(comparison, rope)
    )


def share_columns(
    comparison: float | None, rope: tuple[float, float] | None
) -> list[Column]:
    """Build the :func:`threshold_shares` aggregates over the ``value`` and ``weight`` columns."""
    low, high = rope_bounds(rope)

    def share_expr(condition: str) -> str:
        return f"sum(weight * int({condition})) / sum(weight)"

    return named(
        p_gt_comp=share_expr(f"value > {double(comparison)}"),
        p_le_comp=share_expr(f"value <= {double(comparison)}"),
        p_lt_rope=share_expr(f"value <= {low}"),
        p_in_rope=share_expr(f"value > {low} AND value < {high}"),
        p_gt_rope=share_expr(f"value >= {high}"),
    )


def rope_bounds(rope: tuple[float, float] | None) -> tuple[str, str]:
    """Validate the ROPE bounds and return them as SQL literals, or null literals if ``rope`` is ``None``."""
    if rope is None:
        return double(None), double(None)
    if not rope[0] < rope[1]:
        raise ValueError(
            f"The equivalence range must run from low to high, got {rope}."
        )
    return double(rope[0]), double(rope[1])
