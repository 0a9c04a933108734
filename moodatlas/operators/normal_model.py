"""Bayesian estimates of group means under the normal model.

With a group's sample mean m and standard deviation s, its values are Normal(mu, sigma), with the
vague priors mu ~ Normal(m, 100 s) and sigma ~ Uniform(s / 1000, 1000 s).

No sampler is needed. The moments are sufficient statistics, and given sigma the posterior of mu
is normal with mean m. A grid over log sigma thus approximates the posterior as a small mixture of
normals, which yields densities, probabilities, intervals and draws for all groups at once.
Groups with fewer than three values, or with zero variance, have no posterior.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodatlas.functions.numeric import (
    clamp,
    normal_cdf,
    normal_density,
    standard_normal,
)
from moodatlas.functions.sql import (
    double,
    named_without_pushdown,
    join_column_names,
    named,
    quoted,
)
from moodatlas.operators.chains import plan_runs
from moodatlas.operators.intervals import check_mass
from moodatlas.operators.moments import rope_bounds
from moodatlas.operators.pairs import label_pairs
from moodatlas.session import get_compute_partitions

# The priors, in sample standard deviations: mu's standard deviation, and the factor that bounds sigma.
MU_PRIOR_SCALE = 100
SIGMA_PRIOR_RANGE = 1000

_GRID_CELLS = 64
_CONTRAST_CELLS = 24
_NEWTON_STEPS = 16


def with_posterior(moments: DataFrame, num_cells: int = _GRID_CELLS) -> DataFrame:
    """Add ``mixture``: a ``weight`` and mu's standard deviation ``scale`` for each sigma grid cell.

    The grid covers log(sigma / s) from ``grid_start`` in steps of ``grid_step``, and narrows as the
    group grows.
    """
    grid_radius = "7 / sqrt(2 * n)"
    grid_end = (
        f"least({double(math.log(SIGMA_PRIOR_RANGE))}, {grid_radius} + 16 / (n - 2))"
    )
    scale = f"pow(n * exp(-2 * t) + {double(MU_PRIOR_SCALE**-2)}, -0.5D)"
    grid = f"transform(sequence(0, {num_cells - 1}), i -> grid_start + (i + 0.5D) * grid_step)"
    unnormalised = f"""transform({grid}, t -> struct(
        {scale} * exp((1 - n) * (t + expm1(-2 * t) / 2)) AS weight, sd * {scale} AS scale))"""
    normalised = """aggregate(_cells, 0D, (total, c) -> total + c.weight,
        total -> transform(_cells, c -> struct(c.weight / total AS weight, c.scale AS scale)))"""
    return (
        moments.select(
            "*",
            *named(
                grid_start=f"if(n >= 3, -{grid_radius}, NULL)",
                grid_step=f"if(n >= 3, ({grid_end} + {grid_radius}) / {num_cells}, NULL)",
            ),
        )
        .select("*", *named(_cells=f"if(n >= 3 AND sd > 0, {unnormalised}, NULL)"))
        .select("*", named_without_pushdown(mixture=normalised))
        .drop("_cells")
    )


def with_posterior_estimates(moments: DataFrame, mass: float = 0.95) -> DataFrame:
    """Add ``mu_mean``, ``mu_mode``, mu's ``hdi_low`` and ``hdi_high``, and ``sigma_median``."""
    check_mass(mass)
    # The posterior is symmetric, and its CDF is concave above the centre, so
    # Newton's method converges monotonically to the interval's half-width.
    half_width = f"""aggregate(sequence(1, {_NEWTON_STEPS}), 0D,
        (h, step) -> h + ({double((1 + mass) / 2)} - {_below("h")}) / {_density_expr("h")})"""
    centre = "if(mixture IS NULL, NULL, mean)"
    return (
        with_posterior(moments)
        .select("*", *named(half_width=half_width))
        .select(
            *moments.columns,
            *named(
                mu_mean=centre,
                mu_mode=centre,
                hdi_low="mean - half_width",
                hdi_high="mean + half_width",
                sigma_median=f"sd * exp({_log_sigma_quantile('0.5D')})",
            ),
        )
    )


def mean_density(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Evaluate mu's posterior ``density`` at 201 points within ten standard errors of the sample mean."""
    return (
        with_posterior(moments)
        .where("mixture IS NOT NULL")
        .selectExpr(*map(quoted, moments.columns), "inline(mixture)")
        .select("*", *named(point="explode(sequence(0, 200))"))
        .select("*", *named(offset="(point - 100) * sd / (10 * sqrt(n))"))
        .groupBy(*by, "point")
        .agg(
            *named(
                mu="max(mean + offset)",
                density=f"sum(weight * {normal_density('offset / scale')} / scale)",
            )
        )
    )


def threshold_probabilities(
    moments: DataFrame, comparison: float, rope: tuple[float, float]
) -> DataFrame:
    """Add the probabilities that mu exceeds ``comparison`` and lies below, in and above ``rope``."""

    def cdf_expr(threshold: str) -> str:
        return (
            f"if(mixture IS NULL, NULL, {clamp(_below(f'({threshold} - mean)'), 0, 1)})"
        )

    low, high = rope_bounds(rope)
    return (
        with_posterior(moments)
        .select("*", *named(up_to_low=cdf_expr(low), up_to_high=cdf_expr(high)))
        .select(
            *moments.columns,
            *named(
                p_gt_comp=f"1 - {cdf_expr(double(comparison))}",
                p_lt_rope="up_to_low",
                p_in_rope="up_to_high - up_to_low",
                p_gt_rope="1 - up_to_high",
            ),
        )
    )


def pairwise_contrasts(moments: DataFrame, label: str) -> DataFrame:
    """Compute ``mean_diff`` and ``p_a_higher``, P(mu_a > mu_b), for each pair of groups."""
    labels = [quoted(f"{label}_a"), quoted(f"{label}_b")]
    posteriors = with_posterior(moments, _CONTRAST_CELLS).where("mixture IS NOT NULL")
    return (
        label_pairs(posteriors.select(label, "mean", "mixture"), label)
        .repartition(get_compute_partitions(moments.sparkSession), *labels)
        .select(
            *labels,
            "mixture_b",
            *named(mean_diff="mean_a - mean_b", a="explode(mixture_a)"),
        )
        .select("*", *named(b="explode(mixture_b)"))
        .select(
            "*", *named(z="mean_diff / sqrt(a.scale * a.scale + b.scale * b.scale)")
        )
        .groupBy(*labels, "mean_diff")
        .agg(
            *named(
                p_a_higher=clamp(f"sum(a.weight * b.weight * {normal_cdf('z')})", 0, 1)
            )
        )
    )


def posterior_draws(
    moments: DataFrame,
    by: Sequence[str],
    chains: int = 3,
    draws: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``ceil(draws / chains)`` independent draws of ``mu`` and ``sigma`` per group and chain.

    One standard normal variate samples sigma from a quantile table, and a second samples mu given sigma.
    """
    draw_key = join_column_names([*by, "chain", "iter"])
    steps_per_sd, max_index = 8, 80
    levels = f"transform(sequence(0, {max_index}), i -> {normal_cdf(f'(i - {max_index // 2}) / {steps_per_sd}')})"
    index = (
        f"{standard_normal(seed, f'{draw_key}, 0')} * {steps_per_sd} + {max_index // 2}"
    )
    log_sigma = (
        "quantiles[cell] + (index - cell) * (quantiles[cell + 1] - quantiles[cell])"
    )
    mu_scale = f"pow(n / (sigma * sigma) + pow({MU_PRIOR_SCALE} * sd, -2), -0.5D)"
    quantiles = f"transform({levels}, level -> {_log_sigma_quantile('level')})"
    posteriors = with_posterior(moments, 2 * _GRID_CELLS).where("mixture IS NOT NULL")
    return (
        plan_runs(
            posteriors.select(*moments.columns, *named(quantiles=quantiles)),
            by,
            chains,
            draws,
        )
        .select("*", *named(iter="explode(sequence(first_iter, last_iter))"))
        .select("*", *named(index=clamp(index, 0, max_index)))
        .select("*", *named(cell=f"least(int(index), {max_index - 1})"))
        .select("*", *named(sigma=f"sd * exp({log_sigma})"))
        .select(
            *by,
            "chain",
            "iter",
            *named(mu=f"mean + {mu_scale} * {standard_normal(seed, f'{draw_key}, 1')}"),
            "sigma",
        )
    )


def _below(offset: str) -> str:
    """Return SQL for the posterior CDF of mu at the sample mean plus ``offset``."""
    return f"aggregate(mixture, 0D, (p, c) -> p + c.weight * {normal_cdf(f'{offset} / c.scale')})"


def _density_expr(offset: str) -> str:
    term = f"c.weight * {normal_density(f'{offset} / c.scale')} / c.scale"
    return f"aggregate(mixture, 0D, (p, c) -> p + {term})"


def _log_sigma_quantile(level: str) -> str:
    """Return SQL for a quantile of log(sigma / s), interpolating linearly within each grid cell."""
    return f"""aggregate(mixture, struct({level} AS rest, 0D AS cells),
        (s, c) -> struct(
            s.rest - c.weight AS rest,
            s.cells + if(s.rest > 0, s.rest / greatest(s.rest, c.weight), 0) AS cells),
        s -> grid_start + s.cells * grid_step)"""
