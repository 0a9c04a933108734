"""Robust per-group location estimates under a Student-t model.

Given a group's sample mean m and standard deviation s, its values are modelled as t(nu, mu, sigma),
with priors mu ~ Normal(m, 10 s), sigma ~ Uniform(s / 100, 100 s) and nu - 1 ~ Exponential(mean 29).

This likelihood has no fixed set of sufficient statistics, but it is smooth on scales below
sigma's lower bound. Spark therefore aggregates each group into bins narrower than that bound, at
most 9,000 regardless of row count, and a task fits each group from its bins. Groups with fewer than
three values, or with zero variance, get nulls.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode_outer

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import join_column_names, named
from moodatlas.functions.tails import log_gamma
from moodatlas.operators.chains import chain_length, plan_runs
from moodatlas.operators.intervals import check_mass
from moodatlas.operators.joins import join_group_summary, join_aggregates
from moodatlas.operators.moments import compute_moments
from moodatlas.operators.ordering import select_observations
from moodatlas.session import get_compute_partitions

# Priors: mu's scale and sigma's range factor, in sample standard deviations, and nu's mean.
MU_PRIOR_SCALE = 10
SIGMA_PRIOR_RANGE = 100
NU_PRIOR_MEAN = 30

_BINS_PER_DEVIATION = 200
# The likelihood is unimodal for a fixed nu, so each of these ranges is searched separately.
_NU_RANGES = (1, 1.7, 5)
# Initial grid shape along mu, sigma and nu, and the maximum cell count before a grid is split.
_FIRST_SHAPE = (24, 32, 16)
_MOST_CELLS = 4_000_000
# Cells this far below the maximum log posterior have negligible mass.
_NEGLIGIBLE = 14.0


def robust_posterior(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    mass: float = 0.95,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's moments, ``mu_mean``, ``sigma_mean``, and mu's ``hdi_low`` and ``hdi_high``.

    With many ties, mu can collapse to the tied value and sigma to its lower bound. This is a property
    of the model, not of the fitting method.
    """
    check_mass(mass)
    moments_df, binned_df = _binned_groups(rows, value, by, weight)
    fit_col = _apply_fit_udf(
        lambda bins: _posterior_summary(bins["centre"], bins["size"], mass)
    )
    return join_aggregates(moments_df, binned_df.select(*by, fit_col), by).select(
        *moments_df.columns,
        *named(
            mu_mean="mean + sd * fit[0]",
            sigma_mean="sd * fit[1]",
            hdi_low="mean + sd * fit[2]",
            hdi_high="mean + sd * fit[3]",
        ),
    )


def robust_draws(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    chains: int = 3,
    draws: int = 10_000,
    seed: int = 0,
    weight: str | None = None,
) -> DataFrame:
    """Return ``ceil(draws / chains)`` independent draws of ``mu``, ``sigma`` and ``nu`` per group and chain."""

    def sample_posterior(
        bins: dict[str, np.ndarray], run_seed: int, count: int
    ) -> list[list[float]]:
        rng = np.random.default_rng(abs(run_seed))
        return _sample(_refine_grids(bins["centre"], bins["size"]), count, rng).tolist()

    _, binned_df = _binned_groups(rows, value, by, weight)
    seed_expr = f"xxhash64({int(seed)}L, {join_column_names([*by, 'first_iter'])})"
    draws_per_chain = chain_length(chains, draws)
    fit_col = _apply_fit_udf(
        sample_posterior,
        seed_expr,
        "last_iter - first_iter + 1",
        returns="array<array<double>>",
    )
    # Draws are independent, so one sequence can be split into chains that share the same grid.
    return (
        plan_runs(binned_df, by, 1, chains * draws_per_chain)
        .select(*by, "mean", "sd", "first_iter", posexplode_outer(fit_col))
        .select("*", *named(place="first_iter - 1 + pos"))
        .select(
            *by,
            *named(
                chain=f"int(place div {draws_per_chain}) + 1",
                iter=f"place % {draws_per_chain} + 1",
            ),
            *named(mu="mean + sd * col[0]", sigma="sd * exp(col[1])", nu="exp(col[2])"),
        )
    )


def robust_location(
    rows: DataFrame, value: str, by: Sequence[str], nu: float = NU_PRIOR_MEAN
) -> DataFrame:
    """Return each group's moments and maximum likelihood ``mu`` and ``sigma`` for a fixed ``nu``."""
    moments_df, binned_df = _binned_groups(rows, value, by)
    fit_col = _apply_fit_udf(
        lambda bins: _fit_maximum_likelihood(*_two_point_quadrature(bins), nu)
    )
    return join_aggregates(moments_df, binned_df.select(*by, fit_col), by).select(
        *moments_df.columns, *named(mu="mean + sd * fit[0]", sigma="sd * fit[1]")
    )


def _binned_groups(
    rows: DataFrame, value: str, by: Sequence[str], weight: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the moments of all groups and the standardised ``bins`` of those that can be fitted."""
    moments_df = checkpoint(compute_moments(rows, value, by, weight))
    eligible_df = moments_df.where("n >= 3 AND sd > 0").select(*by, "n", "mean", "sd")
    group_keys = [*by, "mean", "sd"]

    def moment_expr(product: str) -> str:
        return f"sum(weight * {product}) / sum(weight)"

    bin_struct = """struct(anchor + m1 AS centre, double(size) AS size, m2 - m1 * m1 AS variance,
        m3 - 3 * m1 * m2 + 2 * pow(m1, 3) AS third_moment)"""
    # Bins widen away from the mean, and no value is more than sqrt(n) standard deviations from it.
    return moments_df, (
        join_group_summary(
            select_observations(rows, value, by, weight), eligible_df, by
        )
        .where("sd > 0")
        .select("*", *named(z="(value - mean) / sd"))
        .select(
            "*", *named(bin=f"rint(sign(z) * asinh(abs(z)) * {_BINS_PER_DEVIATION})")
        )
        .select("*", *named(anchor=f"sinh(bin / {_BINS_PER_DEVIATION})"))
        .select("*", *named(d="z - anchor"))
        .groupBy(*group_keys, "anchor")
        .agg(
            *named(
                size="sum(weight)",
                m1=moment_expr("d"),
                m2=moment_expr("d * d"),
                m3=moment_expr("d * d * d"),
            )
        )
        .repartition(get_compute_partitions(rows.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .agg(*named(bins=f"sort_array(collect_list({bin_struct}))"))
    )


def _apply_fit_udf(
    fit_func: Callable, *arg_exprs: str, returns: str = "array<double>"
) -> Column:
    """Build the ``fit`` column by applying ``fit_func`` to each group's bins (NumPy arrays) and SQL arguments."""

    @arrow_udf(returns)
    def fit(groups: pa.Array, *columns: pa.Array) -> pa.Array:
        field_names = [field.name for field in groups.type.value_type]
        bins = [
            {name: group.values.field(name).to_numpy() for name in field_names}
            for group in groups
        ]
        return pa.array(
            list(map(fit_func, bins, *(column.to_pylist() for column in columns)))
        )

    return fit("bins", *map(expr, arg_exprs)).alias("fit")


def _two_point_quadrature(bins: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Replace each bin with two weighted points that match its first three moments."""
    sd = np.sqrt(np.maximum(bins["variance"], 1e-20))
    half_skew = np.where(sd > 1e-7, bins["third_moment"] / sd**3 / 2, 0)
    upper_offset = np.exp(np.arcsinh(half_skew))
    points = bins["centre"] + sd * np.array([-1 / upper_offset, upper_offset])
    weights = (
        bins["size"]
        * np.array([upper_offset, 1 / upper_offset])
        / (upper_offset + 1 / upper_offset)
    )
    return points.ravel(), weights.ravel()


def _fit_maximum_likelihood(
    z: np.ndarray, size: np.ndarray, nu: float
) -> tuple[float, float]:
    """Iteratively reweight until mu and sigma converge (the accelerated EM of Kent, Tyler and Vardi)."""
    mu, sigma = 0.0, 1.0
    for _ in range(100_000):
        weight = size / (nu + ((z - mu) / sigma) ** 2)
        previous = (mu, sigma)
        mu = weight @ z / weight.sum()
        sigma = max(
            math.sqrt(weight @ (z - mu) ** 2 / weight.sum()), 1 / SIGMA_PRIOR_RANGE
        )
        if math.dist(previous, (mu, sigma)) < 1e-13:
            break
    return mu, sigma


@dataclass(frozen=True)
class _PosteriorGrid:
    """A grid over (mu, log sigma, log nu), with cell ``edges`` per axis and the log mass of each cell."""

    edges: tuple[np.ndarray, ...]
    log_mass: np.ndarray

    def roughness(self) -> np.ndarray:
        """Return the total drop in log mass from the peak cell to its two neighbours along each axis."""
        peak_index = np.unravel_index(self.log_mass.argmax(), self.log_mass.shape)
        neighbourhoods = [
            self.log_mass[
                (
                    *peak_index[:axis],
                    slice(max(i - 1, 0), i + 2),
                    *peak_index[axis + 1 :],
                )
            ]
            for axis, i in enumerate(peak_index)
        ]
        return np.array([np.sum(values.max() - values) for values in neighbourhoods])

    def doubt(self) -> float:
        """Return the log-mass margin below the peak within which a cell may hold mass at this resolution."""
        return _NEGLIGIBLE + self.roughness().sum() / 2

    def occupied_box(self) -> np.ndarray:
        """Return the bounding box of the cells that may hold non-negligible mass, padded by one cell."""
        occupied_indices = np.nonzero(
            self.log_mass >= self.log_mass.max() - self.doubt()
        )
        return np.array(
            [
                e[[max(i.min() - 1, 0), min(i.max() + 2, len(e) - 1)]]
                for e, i in zip(self.edges, occupied_indices)
            ]
        )


def _refine_grids(z: np.ndarray, size: np.ndarray) -> list[_PosteriorGrid]:
    """Return disjoint grids that cover the posterior mass and are fine enough to integrate it.

    Each grid shrinks to the bounding box of its mass. When that stops helping, as on a diagonal ridge,
    its under-resolved axes get more cells, or it is bisected if it is too large to refine.
    Under-resolved grids are never accepted. Grids far below the maximum log mass are pruned.
    """
    # Mu's posterior extends beyond three standard deviations only in the heavy tails of the smallest groups.
    sigma_bound = math.log(SIGMA_PRIOR_RANGE)
    mu_bound = 3 + 600 / size.sum() ** 2
    initial_bounds = [[-mu_bound, mu_bound], [-sigma_bound, sigma_bound]]
    # The lightest tails gain n / (2 nu) in log likelihood, which the prior outweighs for nu >= 4 sqrt(n).
    log_nu = np.log([*_NU_RANGES, 2000 + 8 * math.sqrt(size.sum())])
    pending = [
        (np.array([*initial_bounds, nu]), _FIRST_SHAPE)
        for nu in itertools.pairwise(log_nu)
    ]
    resolved, prune_threshold = [], -np.inf
    while pending:
        bounds, shape = pending.pop(0)
        grid = _evaluate_posterior(z, size, bounds, shape)
        prune_threshold = max(prune_threshold, grid.log_mass.max() - grid.doubt())
        if grid.log_mass.max() + 2 * grid.doubt() < prune_threshold:
            continue
        occupied_bounds = grid.occupied_box()
        needs_refinement = grid.roughness() > 1
        if (np.diff(occupied_bounds) < 0.7 * np.diff(bounds)).any():
            pending.append((occupied_bounds, shape))
        elif not needs_refinement.any():
            resolved.append(
                _evaluate_posterior(
                    z, size, occupied_bounds, np.multiply(shape, (3, 1, 1))
                )
            )
        elif 8 * grid.log_mass.size <= _MOST_CELLS:
            pending.append((occupied_bounds, np.where(needs_refinement, 2, 1) * shape))
        elif grid.roughness().max() < 1000 * math.ulp(grid.log_mass.max()):
            raise ArithmeticError(
                f"Double precision cannot resolve the posterior of {size.sum():.0e} values."
            )
        else:
            axis = grid.roughness().argmax()
            lower_half = occupied_bounds.copy()
            upper_half = occupied_bounds.copy()
            lower_half[axis, 1] = upper_half[axis, 0] = occupied_bounds[axis].mean()
            pending += [(lower_half, shape), (upper_half, shape)]
    return resolved


def _posterior_summary(z: np.ndarray, size: np.ndarray, mass: float) -> list[float]:
    """Return the posterior means of mu and sigma, and the bounds of mu's highest density interval."""
    grids = _refine_grids(z, size)
    max_log_mass = max(grid.log_mass.max() for grid in grids)
    mu_edges = np.unique(np.concatenate([grid.edges[0] for grid in grids]))
    cumulative_mass, weighted_sums = np.zeros(len(mu_edges)), np.zeros(2)
    for grid in grids:
        cell_mass = np.exp(grid.log_mass - max_log_mass)
        mu_marginal = cell_mass.sum(axis=(1, 2))
        sigma_marginal = cell_mass.sum(axis=(0, 2))
        cumulative_mass += np.interp(
            mu_edges, grid.edges[0], np.append(0, np.cumsum(mu_marginal))
        )
        weighted_sums += mu_marginal @ _midpoints(
            grid.edges[0]
        ), sigma_marginal @ np.exp(_midpoints(grid.edges[1]))
    lower_probs = np.linspace(0, 1 - mass, 201)
    low, high = (
        np.interp(p, cumulative_mass / cumulative_mass[-1], mu_edges)
        for p in (lower_probs, lower_probs + mass)
    )
    narrowest = np.argmin(high - low)
    return [*(weighted_sums / cumulative_mass[-1]), low[narrowest], high[narrowest]]


def _sample(
    grids: list[_PosteriorGrid], count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample (mu, log sigma, log nu) by choosing cells weighted by mass, then drawing uniformly within each."""
    max_log_mass = max(grid.log_mass.max() for grid in grids)
    masses = [np.exp(grid.log_mass - max_log_mass) for grid in grids]
    totals = np.array([mass.sum() for mass in masses])
    points = []
    for grid, mass, num_draws in zip(
        grids, masses, rng.multinomial(count, totals / totals.sum())
    ):
        cumulative_mass = mass.cumsum()
        cell_indices = np.unravel_index(
            cumulative_mass.searchsorted(
                rng.uniform(0, cumulative_mass[-1], num_draws)
            ),
            mass.shape,
        )
        points.append(
            [
                rng.uniform(edges[i], edges[i + 1])
                for edges, i in zip(grid.edges, cell_indices)
            ]
        )
    return rng.permutation(np.hstack(points).T)


def _evaluate_posterior(
    z: np.ndarray, size: np.ndarray, bounds: np.ndarray, shape: Sequence[int]
) -> _PosteriorGrid:
    """Evaluate the posterior on a grid over ``bounds``.

    Cells are finest at the median and at nu = 1, where many ties would produce a narrow spike. The data
    enter through one smooth function of mu and nu * sigma^2, which is interpolated in the latter.
    """
    n = size.sum()
    median = z[np.searchsorted(np.cumsum(size), n / 2)]
    warp_scale = np.ptp(bounds[0]) * math.exp(-np.ptp(bounds[1])) / 2
    warped_edges = np.linspace(
        *np.arcsinh((bounds[0] - median) / warp_scale), shape[0] + 1
    )
    edges = (
        median + warp_scale * np.sinh(warped_edges),
        np.linspace(*bounds[1], shape[1] + 1),
        bounds[2, 0]
        + np.ptp(bounds[2])
        * np.linspace(0, 1, shape[2] + 1) ** (3 if bounds[2, 0] == 0 else 1),
    )
    mu = _midpoints(edges[0])
    log_sigma = _midpoints(edges[1])[:, None]
    log_nu = _midpoints(edges[2])
    nu = np.exp(log_nu)
    log_width = 2 * log_sigma + log_nu

    centre = log_width.mean()
    half_range = np.ptp(log_width) / 2
    nodes = chebyshev.chebpts1(6 + math.ceil(1.5 * half_range))
    squared_residuals = (z - mu[:, None]) ** 2
    node_values = [
        np.log1p(squared_residuals * math.exp(-centre - half_range * node)) @ size
        for node in nodes
    ]
    coefficients = chebyshev.chebfit(nodes, np.log(node_values), len(nodes) - 1)
    residual_loss = np.exp(
        chebyshev.chebval((log_width - centre) / half_range, coefficients)
    )

    log_likelihood = n * (_log_gamma_ratio(nu) - log_width / 2)
    log_likelihood = log_likelihood - (nu + 1) / 2 * residual_loss
    # Each axis contributes its prior, its Jacobian and its cell widths.
    mu_term = np.log(np.diff(edges[0])) - (mu / MU_PRIOR_SCALE) ** 2 / 2
    sigma_term = np.log(np.diff(edges[1]))[:, None] + log_sigma
    nu_term = np.log(np.diff(edges[2])) + log_nu - nu / (NU_PRIOR_MEAN - 1)
    return _PosteriorGrid(
        edges, log_likelihood + mu_term[:, None, None] + sigma_term + nu_term
    )


def _log_gamma_ratio(nu: np.ndarray) -> np.ndarray:
    """Compute log Gamma((nu + 1) / 2) - log Gamma(nu / 2).

    For large nu the subtraction suffers from cancellation, and a very large group would amplify the
    rounding error into noise that no grid can resolve. The asymptotic series avoids this.
    """
    series = np.log(nu / 2) / 2 - 1 / (4 * nu) + 1 / (24 * nu**3) - 1 / (20 * nu**5)
    return np.where(nu > 100, series, log_gamma((nu + 1) / 2) - log_gamma(nu / 2))


def _midpoints(edges: np.ndarray) -> np.ndarray:
    return (edges[:-1] + edges[1:]) / 2
