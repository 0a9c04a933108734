"""Highest-density intervals (HDIs): the narrowest intervals containing a given fraction of the values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodatlas.functions.sql import double, named, over
from moodatlas.operators.ordering import Distribution, select_observations
from moodatlas.operators.quantiles import quantile_sketch_expr
from moodatlas.session import rows_per_task

# Maximum number of position blocks per group. Limits replication of a heavily tied value.
_MAX_BLOCKS = 100_000
# Quantile spacing between candidate lower bounds of the approximate interval.
_SKETCH_STEP = 0.001


def check_mass(mass: float) -> None:
    """Raise ``ValueError`` unless ``mass`` is strictly between 0 and 1."""
    if not 0 < mass < 1:
        raise ValueError(
            f"An interval's mass must lie strictly between 0 and 1, got {mass}."
        )


def highest_density_intervals(
    distribution: Distribution, masses: Sequence[float] = (0.95,)
) -> DataFrame:
    """Compute exact HDIs, returning ``n``, ``hdi_low`` and ``hdi_high`` per group and ``mass``.

    With sorted values ``x`` and ``k = ceil(mass * n)``, the interval is the narrowest
    ``x[i] .. x[i + k]``, with ties going to the lowest. Its bounds are null if ``k >= n``.

    Each candidate lower bound is shifted forward by ``k`` positions and sorted with the values in
    that block. The running maximum at that position gives its upper bound.
    """
    for mass in masses:
        check_mass(mass)
    keys = [*distribution.by, "mass"]
    block_size = rows_per_task(distribution.counts.sparkSession)
    min_k = f"ceil({double(min(masses))} * n)"
    tail_values = distribution.ranked(f"first + {min_k} < n OR last >= {min_k} - 1")
    rank_spans = tail_values.select(
        "*", *named(mass=f"explode(array({', '.join(map(double, masses))}))")
    ).select(
        *keys,
        "n",
        "value",
        "below",
        *named(
            last="below + ties - 1",
            k="ceil(mass * n)",
            size=f"greatest({block_size}, n div {_MAX_BLOCKS})",
        ),
    )
    lower_bound_expr = "array(named_struct('is_low', true, 'position', below + k))"
    upper_bound_expr = """transform(sequence(below div size, last div size),
        block -> named_struct('is_low', false, 'position', greatest(below, block * size)))"""
    candidate_bounds = rank_spans.where("below + k < n OR last >= k - 1").select(
        *keys,
        "n",
        "value",
        "size",
        expr(f"""inline(concat(
            if(below + k < n, {lower_bound_expr}, array()),
            if(last >= k - 1, {upper_bound_expr}, array())))"""),
    )
    return (
        candidate_bounds.select("*", *named(_block="position div size"))
        .select("*", *named(high=f"max(value) {over([*keys, '_block'], 'position')}"))
        .groupBy(*keys, "n")
        .agg(*named(best="min(if(is_low, struct(high - value, value, high), NULL))"))
        .select(*keys, "n", *named(hdi_low="best.value", hdi_high="best.high"))
    )


def sketched_interval(
    df: DataFrame, value_col: str, by: Sequence[str] = (), mass: float = 0.95
) -> DataFrame:
    """Approximate each group's HDI from a single quantile sketch, avoiding a sort.

    Coverage is within 0.002 of ``mass``. The bounds are null for groups too small
    for the exact interval.
    """
    check_mass(mass)
    lower_levels = np.linspace(0, 1 - mass, round((1 - mass) / _SKETCH_STEP) + 2)
    count = len(lower_levels)
    levels = [*lower_levels.tolist(), *np.minimum(lower_levels + mass, 1).tolist()]
    narrowest_expr = f"""array_min(zip_with(slice(ends, 1, {count}), slice(ends, {count + 1}, {count}),
        (low, high) -> struct(high - low AS width, low AS low, high AS high)))"""
    return (
        select_observations(df, value_col, by)
        .groupBy(*by)
        .agg(*named(n="count(*)", ends=quantile_sketch_expr(levels)))
        .select(
            *by,
            "n",
            *named(best=f"if(ceil({double(mass)} * n) < n, {narrowest_expr}, NULL)"),
        )
        .select(*by, "n", *named(hdi_low="best.low", hdi_high="best.high"))
    )
