"""Density histograms.

Every histogram has one row per group and bin, including empty bins: ``bin`` (1-based), ``bin_low``,
``bin_high``, the count ``n`` and a ``density`` normalised to unit area. Bins are left-open and
right-closed, except that the first bin also includes its lower edge.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import array_literal, join_column_names, named
from moodatlas.operators.intervals import highest_density_intervals
from moodatlas.operators.joins import join_group_summary, join_aggregates
from moodatlas.operators.ordering import (
    Distribution,
    select_observations,
    with_range_id,
)
from moodatlas.session import get_shuffle_partitions

# A value within this fraction of the bin width from an edge is treated as lying on the edge.
_FUZZ = 1e-7
# The corresponding absolute tolerance for caller-supplied breaks.
_EXPLICIT_BREAK_TOLERANCE = 1e-8
# Half-width of the single bin used when all values are equal.
_CONSTANT_HALF_WIDTH = 1e-6
_BINS_PER_INTERVAL = 18
_BINS_PER_TASK = 65_536
_MAX_BINS = 2**31 - 1

_EXTENT_AGGREGATES = {
    "total": "sum(weight)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str], breaks: Sequence[float]
) -> DataFrame:
    """Compute histograms with the same ``breaks`` for all groups, so they are comparable bin by bin.

    ``n_outside`` counts the group's out-of-range values. If there are any, the group's densities
    would be misleading and are set to null.
    """
    edges = np.asarray(breaks, dtype=float)
    if len(edges) < 2 or not (np.isfinite(edges).all() and (np.diff(edges) > 0).all()):
        raise ValueError("Breaks must be at least two strictly increasing numbers.")
    num_bins = len(edges) - 1
    edges_expr = array_literal(edges)
    tolerance = min(_EXPLICIT_BREAK_TOLERANCE, np.diff(edges).min() / 4)
    boundaries = np.append(
        edges[0] - tolerance, np.nextafter(edges[1:] + tolerance, np.inf)
    )
    return (
        with_range_id(
            select_observations(df, value_col, by), "value", boundaries, "passed"
        )
        .groupBy(*by, "passed")
        .count()
        .groupBy(*by)
        .agg(
            *named(
                total="sum(count)",
                n_outside=f"sum(if(passed BETWEEN 1 AND {num_bins}, 0, count))",
                filled="map_from_entries(collect_list(struct(passed, count)))",
            )
        )
        .where("total > 0")
        .select("*", *named(bin=f"explode(sequence(1, {num_bins}))"))
        .select(
            "*",
            *named(
                bin_low=f"{edges_expr}[bin - 1]",
                bin_high=f"{edges_expr}[bin]",
                n="coalesce(filled[bin], 0)",
            ),
        )
        .select(
            *by,
            *("bin", "bin_low", "bin_high", "n", "n_outside"),
            *named(
                density="if(n_outside = 0, n / (total * (bin_high - bin_low)), NULL)"
            ),
        )
    )


def interval_histogram(distribution: Distribution, mass: float = 0.95) -> DataFrame:
    """Compute histograms with 18 bins across each group's highest-density interval.

    The breaks start at the minimum and end at the maximum, so the last bin may be narrower.
    If the interval is missing or has zero width, the 18 bins span the full range.
    """
    extent_df = distribution.counts.groupBy(*distribution.by).agg(
        *named(**_EXTENT_AGGREGATES)
    )
    span = "coalesce(nullif(hdi_high - hdi_low, 0), nullif(max_value - min_value, 0))"
    bin_spec_df = (
        join_aggregates(
            extent_df, highest_density_intervals(distribution, [mass]), distribution.by
        )
        .select(
            "*",
            *named(
                low="min_value", high="max_value", step=f"{span} / {_BINS_PER_INTERVAL}"
            ),
        )
        .select("*", *named(bins=f"ceil((high - low) / step - {_FUZZ})"))
    )
    return _equal_width_histogram(distribution.counts, bin_spec_df, distribution.by)


def sturges_histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute histograms with about ``log2(n) + 1`` bins of width 1, 2 or 5 times a power of ten."""
    values_df = select_observations(df, value_col, by)
    step = """unit * CASE WHEN rough / unit <= 1.4D THEN 1 WHEN rough / unit <= 2.8D THEN 2
        WHEN rough / unit <= 7 THEN 5 ELSE 10 END"""
    bin_spec_df = (
        values_df.groupBy(*by)
        .agg(*named(**_EXTENT_AGGREGATES))
        .select(
            "*",
            *named(
                rough="nullif(max_value - min_value, 0) / (length(bin(total - 1)) + 1)"
            ),
        )
        .select("*", *named(unit="pow(10, floor(log10(rough)))"))
        .select("*", *named(step=step))
        .select(
            "*",
            *named(
                first=f"floor(min_value / step + {_FUZZ})",
                last=f"ceil(max_value / step - {_FUZZ})",
            ),
        )
        .select(
            "*", *named(low="first * step", high="last * step", bins="last - first")
        )
    )
    return _equal_width_histogram(values_df, bin_spec_df, by)


def _equal_width_histogram(
    values_df: DataFrame, bin_spec_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count values in ``bins`` bins of width ``step`` from ``low``; a null step means all values are equal."""
    group_label = f"to_json(struct({join_column_names(by)}))" if by else "'the values'"
    bin_limit_error = f"raise_error(concat('An outlier in ', {group_label}, ' calls for ', bins, ' bins; give breaks instead.'))"
    bin_spec_df, metrics = checkpoint_with_metrics(
        bin_spec_df.where("total > 0").select(
            *by,
            "total",
            *named(
                low=f"if(step IS NULL, min_value - {_CONSTANT_HALF_WIDTH}, low)",
                high=f"if(step IS NULL, max_value + {_CONSTANT_HALF_WIDTH}, high)",
                step=f"coalesce(step, {2 * _CONSTANT_HALF_WIDTH})",
                bins=f"int(if(bins > {_MAX_BINS}, {bin_limit_error}, greatest(bins, 1)))",
            ),
        ),
        bins="coalesce(sum(bins), 0)",
    )
    bin_number = clamp(f"ceil((value - low) / step - {_FUZZ})", 1, "bins")
    bin_counts_df = (
        join_group_summary(values_df, bin_spec_df, by, size="total")
        .groupBy(*by, *named(bin=f"int({bin_number})"))
        .agg(*named(n="sum(weight)"))
    )
    # A single outlier can require millions of bins, so generate them in batches across tasks.
    num_partitions = min(
        1 + metrics["bins"] // _BINS_PER_TASK,
        get_shuffle_partitions(values_df.sparkSession),
    )
    return _with_density(
        bin_spec_df.select(
            "*", *named(run=f"explode(sequence(1, bins, {_BINS_PER_TASK}))")
        )
        .repartition(num_partitions, *by, "run")
        .select(
            "*",
            *named(
                bin=f"explode(sequence(run, run + least(bins - run, {_BINS_PER_TASK - 1})))"
            ),
        )
        .join(bin_counts_df, [*by, "bin"], "left")
        .select(
            "*",
            *named(
                bin_low="low + (bin - 1) * step",
                bin_high="if(bin = bins, high, low + bin * step)",
            ),
        ),
        by,
    )


def _with_density(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return bins_df.select(
        *by,
        "bin",
        "bin_low",
        "bin_high",
        *named(
            n="coalesce(n, 0)",
            density="try_divide(coalesce(n, 0), total * (bin_high - bin_low))",
        ),
    )
