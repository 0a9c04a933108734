"""Tests comparing the normal and Student-t models with dense grids and a Metropolis sampler."""

import math

import numpy as np
import pytest

from moodatlas.operators import normal_model, robust_model
from moodatlas.operators.robust_model import robust_location, robust_posterior
from moodatlas.plans import posteriors
from tests import brute_force
from tests.brute_force import cumulative_mass, bin_midpoints
from tests.samples import (
    create_scores_df,
    make_edge_case_groups,
    scores_by_state,
    create_jvm_df,
)
from tests.support import assert_rows_equal, collect_by_key

MEAN, SD = 0.1, 0.5
SAMPLE_SIZES = (3, 4, 5, 12, 300, 10**9)


@pytest.fixture(scope="module")
def summaries(spark):
    rows = [(str(n), n, MEAN, SD) for n in SAMPLE_SIZES]
    rows += [("one", 1, MEAN, None), ("two", 2, MEAN, SD), ("flat", 9, MEAN, 0.0)]
    return create_jvm_df(spark, rows, "state string, n long, mean double, sd double")


@pytest.fixture(scope="module")
def fitted_states(data_dir):
    """Map each state that has a posterior to its scores and the grid edges and CDF of mu."""
    return {
        state: (
            scores,
            *mu_posterior_cdf(len(scores), scores.mean(), scores.std(ddof=1)),
        )
        for state, scores in scores_by_state(data_dir).items()
        if len(scores) >= 3 and np.ptp(scores)
    }


def mu_posterior_cdf(n, mean=MEAN, sd=SD):
    mu_edges, _, cell_mass = brute_force.normal_posterior_grid(n)
    return mean + sd * mu_edges, cumulative_mass(cell_mass.sum(axis=1))


def sigma_posterior_cdf(n, sd=SD):
    _, sigma_edges, cell_mass = brute_force.normal_posterior_grid(n)
    return sd * sigma_edges, cumulative_mass(cell_mass.sum(axis=0))


def ks_distance(draws, edges, cdf):
    return abs(np.searchsorted(np.sort(draws), edges) / len(draws) - cdf).max()


@pytest.mark.parametrize("mass", [0.5, 0.95, 0.99])
def test_normal_estimates_match_dense_grid(summaries, mass):
    actual = collect_by_key(
        normal_model.with_posterior_estimates(summaries, mass), "state"
    )
    for n in SAMPLE_SIZES:
        row = actual[str(n)]
        assert row.mu_mean == row.mu_mode == MEAN
        expected_hdi = np.interp(
            [(1 - mass) / 2, (1 + mass) / 2], *mu_posterior_cdf(n)[::-1]
        )
        assert (row.hdi_low, row.hdi_high) == pytest.approx(
            expected_hdi, abs=0.001 * np.ptp(expected_hdi)
        )
        assert np.interp(row.sigma_median, *sigma_posterior_cdf(n)) == pytest.approx(
            0.5, abs=0.005
        )
    for state in ("one", "two", "flat"):
        assert actual[state][4:] == (None,) * 5


def test_draws_follow_joint_posterior(summaries):
    draws_df = normal_model.posterior_draws(
        summaries, ["state"], chains=3, draws=10_000, seed=2
    )
    draws_by_state = dict(list(draws_df.toPandas().groupby("state")))
    assert set(draws_by_state) == set(map(str, SAMPLE_SIZES))
    for n in SAMPLE_SIZES:
        draws = draws_by_state[str(n)]
        assert len(draws) == draws.mu.nunique() == 3 * 3_334
        assert ks_distance(draws.mu, *mu_posterior_cdf(n)) < 0.02
        assert ks_distance(draws.sigma, *sigma_posterior_cdf(n)) < 0.02
        assert draws.sigma.between(SD / 1000, SD * 1000).all()
        assert ((draws.mu - MEAN) * math.sqrt(n) / draws.sigma).std() == pytest.approx(
            1, abs=0.03
        )
    assert_rows_equal(
        draws_df,
        normal_model.posterior_draws(summaries.repartition(2), ["state"], 3, 10_000, 2),
    )


def test_state_posterior_draws_match_reference_cdf(spark, data_dir, fitted_states):
    actual = posteriors.state_posterior_draws(spark, data_dir).toPandas()
    assert set(actual.state) == {"NEW TARVESSA", "SOUTH ORVANE"}
    for state, draws in actual.groupby("state"):
        assert set(zip(draws.chain, draws.iter)) == {
            (c, i) for c in range(1, 5) for i in range(1, 5_001)
        }
        assert ks_distance(draws.mu, *fitted_states[state][1:]) < 0.02


def test_posterior_mean_density_matches_dense_grid(spark, data_dir, fitted_states):
    actual = (
        posteriors.posterior_mean_density(spark, data_dir)
        .toPandas()
        .sort_values("point")
    )
    assert set(actual.state) == set(fitted_states)
    for state, curve in actual.groupby("state"):
        scores, edges, cdf = fitted_states[state]
        points = scores.mean() + np.arange(-100, 101) * scores.std(ddof=1) / (
            10 * math.sqrt(len(scores))
        )
        expected_density = np.interp(
            points, bin_midpoints(edges), np.diff(cdf) / np.diff(edges)
        )
        np.testing.assert_allclose(curve.mu, points, atol=1e-12)
        np.testing.assert_allclose(
            curve.density, expected_density, atol=0.001 * expected_density.max()
        )


def test_posterior_rope_shares_match_dense_grid(spark, data_dir, fitted_states):
    actual = collect_by_key(posteriors.posterior_rope_shares(spark, data_dir), "state")
    assert set(actual) == set(scores_by_state(data_dir))
    for state, row in actual.items():
        if state in fitted_states:
            cdf_low, cdf_zero, cdf_high = np.interp(
                [-0.05, 0, 0.05], *fitted_states[state][1:]
            )
            assert row[3:] == pytest.approx(
                (1 - cdf_zero, cdf_low, cdf_high - cdf_low, 1 - cdf_high), abs=0.001
            )
        else:
            assert row[3:] == (None,) * 4


def test_posterior_state_contrasts_match_dense_grid(spark, data_dir, fitted_states):
    actual = collect_by_key(
        posteriors.posterior_state_contrasts(spark, data_dir), "state_a", "state_b"
    )
    assert len(actual) == math.comb(len(fitted_states), 2)
    for (state_a, state_b), row in actual.items():
        (scores_a, edges_a, cdf_a), (scores_b, edges_b, cdf_b) = (
            fitted_states[state_a],
            fitted_states[state_b],
        )
        assert state_a < state_b and row.mean_diff == pytest.approx(
            scores_a.mean() - scores_b.mean()
        )
        assert row.p_a_happier == pytest.approx(
            np.diff(cdf_a) @ np.interp(bin_midpoints(edges_a), edges_b, cdf_b),
            abs=0.001,
        )


def test_robust_posterior_matches_metropolis_sampler(spark):
    rng = np.random.default_rng(3)
    groups = {
        **make_edge_case_groups(),
        "six": np.array([0, 0, 0.2, -0.4, 0.5, 0.1]),
        "half zeros": np.append(np.zeros(100), rng.normal(0.2, 0.4, 100).round(2)),
        "collapsed": np.append(np.zeros(12_000), rng.normal(0.2, 0.4, 9_000).round(2)),
        "large": rng.normal(0.2, 0.4, 40_000).round(2),
    }
    actual = collect_by_key(
        robust_posterior(create_scores_df(spark, groups), "score", ["state"]), "state"
    )
    for name, scores in groups.items():
        row = actual[name]
        if len(scores) < 3 or not np.ptp(scores):
            assert row[-4:] == (None,) * 4
            continue
        mu, sigma = brute_force.sample_robust_posterior(scores)
        expected = (mu.mean(), *brute_force.highest_density_interval(mu, 0.95))
        assert (row.mu_mean, row.hdi_low, row.hdi_high) == pytest.approx(
            expected, abs=0.3 * mu.std()
        ), name
        assert row.sigma_mean == pytest.approx(
            sigma.mean(), abs=0.3 * sigma.std()
        ), name
    assert actual["collapsed"].sigma_mean == pytest.approx(
        actual["collapsed"].sd / 100, rel=0.01
    )


def test_robust_posterior_handles_very_large_groups(spark):
    values, counts = np.unique(make_edge_case_groups()["hot"], return_counts=True)
    rows = [
        (str(scale), x, count * scale)
        for scale in (10**3, 10**9)
        for x, count in zip(values, counts)
    ]
    # Exactly half the values are tied, so a sharp mode at nu = 1 narrowly outweighs a broad mode elsewhere.
    rows += [
        ("two peaks", 0.0, 30_000),
        ("two peaks", 0.25, 20_000),
        ("two peaks", 1.0, 10_000),
    ]
    scores_df = create_jvm_df(spark, rows, "state string, score double, lines long")
    actual = collect_by_key(
        robust_posterior(scores_df, "score", ["state"], weight="lines"), "state"
    )
    large = actual[str(10**3)]
    huge = actual[str(10**9)]
    bimodal = actual["two peaks"]
    assert (huge.mu_mean, huge.sigma_mean) == pytest.approx(
        (large.mu_mean, large.sigma_mean), abs=1e-5
    )
    assert huge.hdi_high - huge.hdi_low == pytest.approx(
        (large.hdi_high - large.hdi_low) / 1000, rel=0.02
    )
    assert abs(bimodal.mu_mean) < 1e-3 and bimodal.sigma_mean < bimodal.sd / 50


def test_coarse_grid_is_split_until_roughness_is_within_tolerance(monkeypatch):
    z = np.linspace(-6, 6, 601)
    weights = 1e5 * (1 + z * z / 1.5) ** -2.25
    expected = robust_model._posterior_summary(z, weights, 0.95)
    monkeypatch.setattr(robust_model, "_FIRST_SHAPE", (8, 8, 8))
    monkeypatch.setattr(robust_model, "_MOST_CELLS", 1)
    grids = robust_model._refine_grids(z, weights)
    assert len(grids) > 3 and all(grid.roughness().max() < 1.1 for grid in grids)
    assert robust_model._posterior_summary(z, weights, 0.95) == pytest.approx(
        expected, abs=0.1 * expected[3]
    )


def test_large_light_tailed_group_approaches_normal_posterior():
    n = 1e11
    summary = robust_model._posterior_summary(
        np.array([-1.0, 1.0]), np.full(2, n / 2), 0.95
    )
    assert summary == pytest.approx(
        [0, 1, -1.96 / n**0.5, 1.96 / n**0.5], abs=0.3 / n**0.5
    )


def test_grid_refinement_raises_when_rounding_error_dominates():
    with pytest.raises(ArithmeticError, match="cannot resolve"):
        robust_model._refine_grids(
            np.array([-1.5, 0, 1.4]), np.array([1e15, 2e15, 1e15])
        )


def test_robust_draws_match_metropolis_sampler(spark, data_dir):
    actual = posteriors.robust_posterior_draws(spark, data_dir).toPandas()
    state_scores = scores_by_state(data_dir)
    assert (
        len(actual)
        == len(actual.drop_duplicates(["state", "chain", "iter"]))
        == 2 * 3 * 3_334
    )
    assert actual.mu.is_unique and actual.nu.min() >= 1
    for state, draws in actual.groupby("state"):
        for sample, reference in zip(
            (draws.mu, draws.sigma),
            brute_force.sample_robust_posterior(state_scores[state]),
        ):
            assert (
                ks_distance(
                    sample, np.sort(reference), np.linspace(0, 1, len(reference))
                )
                < 0.08
            )


def test_state_fit_summary_recovers_posterior(spark, data_dir, fitted_states):
    actual = collect_by_key(
        posteriors.state_fit_summary(spark, data_dir), "state", "param"
    )
    assert len(actual) == 4
    for (state, param), row in actual.items():
        scores, *mu_grid = fitted_states[state]
        edges, cdf = (
            mu_grid
            if param == "mu"
            else sigma_posterior_cdf(len(scores), scores.std(ddof=1))
        )
        cdf_low, cdf_median, cdf_high = np.interp(
            [row.hdi_low, row.median, row.hdi_high], edges, cdf
        )
        assert (cdf_median, cdf_high - cdf_low, row.psrf) == pytest.approx(
            (0.5, 0.95, 1), abs=0.015
        )
        assert row.ess == pytest.approx(20_000, rel=0.15)


def assert_robust_location(actual, groups):
    assert set(actual) == set(groups)
    for name, scores in groups.items():
        if len(scores) < 3 or not np.ptp(scores):
            assert (actual[name].mu, actual[name].sigma) == (None, None)
            continue
        mu, sigma = scores.mean(), scores.std()
        for _ in range(2_000):
            weights = 31 / (30 + ((scores - mu) / sigma) ** 2)
            mu = np.average(scores, weights=weights)
            sigma = max(
                math.sqrt(np.mean(weights * (scores - mu) ** 2)),
                scores.std(ddof=1) / 100,
            )
        assert (actual[name].mu, actual[name].sigma) == pytest.approx(
            (mu, sigma), abs=2e-8
        ), name


def test_robust_location_maximises_likelihood(spark, any_size):
    groups = make_edge_case_groups()
    assert_robust_location(
        collect_by_key(
            robust_location(create_scores_df(spark, groups), "score", ["state"]),
            "state",
        ),
        groups,
    )


def test_robust_location_fit_matches_reference_per_state(spark, data_dir):
    actual = collect_by_key(posteriors.robust_location_fit(spark, data_dir), "state")
    assert_robust_location(actual, scores_by_state(data_dir))
