"""Exact and approximate quantiles, and the column profiles built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import array_literal, double, named, quoted
from moodatlas.operators.joins import join_aggregates
from moodatlas.operators.moments import weighted_moment_columns
from moodatlas.operators.ordering import (
    Distribution,
    compute_distribution,
    select_observations,
)

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def quantile_expr(probability: float) -> str:
    """Build an aggregate over ``Distribution.ranked`` that interpolates linearly at ``probability * (n - 1)``."""
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile level must lie in [0, 1], got {probability}.")
    position = f"({double(probability)} * (n - 1))"
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    return f"({lower} + max({position} - floor({position})) * ({upper} - {lower}))"


def describe(distribution: Distribution, *extra_aggs: Column) -> DataFrame:
    """Return ``n``, the exact six-number summary and the sample standard deviation ``sd`` per group.

    ``extra_aggs`` are additional aggregates over ``value`` and ``weight``, computed in the same pass.
    """
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    by = distribution.by
    quartiles = named(**{name: quantile_expr(p) for name, p in probabilities.items()})
    if not distribution.large_groups:
        return (
            distribution.ranked()
            .groupBy(*by)
            .agg(*weighted_moment_columns(), *extra_aggs, *quartiles)
        )
    range_filter = " OR ".join(
        f"{p} * (n - 1) BETWEEN first - 1 AND last + 1" for p in probabilities.values()
    )
    moments_df = distribution.counts.groupBy(*by).agg(
        *weighted_moment_columns(), *extra_aggs
    )
    return join_aggregates(
        moments_df, distribution.ranked(range_filter).groupBy(*by).agg(*quartiles), by
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], label_col: str = "column"
) -> DataFrame:
    """Return finite and missing counts and the exact six-number summary, one row per numeric column."""
    cleaned_df = df.select(
        *named(**{name: f"double({finite_or_null(quoted(name))})" for name in columns})
    )
    null_counts_df = cleaned_df.agg(
        *named(**{name: f"count_if({quoted(name)} IS NULL)" for name in columns})
    )
    long_df = cleaned_df.unpivot([], None, label_col, "value")
    summary_df = describe(compute_distribution(long_df, "value", [label_col]))
    return join_aggregates(
        null_counts_df.unpivot([], None, label_col, "n_missing"),
        summary_df,
        [label_col],
    ).select(
        label_col,
        *named(n="coalesce(n, 0)"),
        "n_missing",
        "min_value",
        "q1",
        "median",
        "mean",
        "q3",
        "max_value",
    )


def quantile_sketch_expr(
    probabilities: Sequence[float], accuracy: int = SKETCH_ACCURACY
) -> str:
    """Build an aggregate returning an array of approximate quantiles of ``value`` at ``probabilities``."""
    return f"percentile_approx(value, {array_literal(probabilities)}, {accuracy})"


def approx_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one approximate percentile per group and ``percent``, using mergeable sketches to avoid a sort."""
    return (
        select_observations(df, value_col, by)
        .groupBy(*by)
        .agg(
            *named(
                n="count(*)",
                percent=f"array({', '.join(str(int(percent)) for percent in percents)})",
                value=quantile_sketch_expr([percent / 100 for percent in percents]),
            )
        )
        .selectExpr(*map(quoted, by), "n", "inline(arrays_zip(percent, value))")
        .select(*by, "percent", "n", "value")
    )
