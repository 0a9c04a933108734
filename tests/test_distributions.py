"""Test moments, quantiles, intervals, densities and histograms against NumPy on edge-case samples."""

import math
import re

import numpy as np
import pytest

from moodatlas.operators import density, histograms
from moodatlas.operators.intervals import highest_density_intervals, sketched_interval
from moodatlas.operators.moments import merge_moments, compute_moments, threshold_shares
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.quantiles import describe, profile_columns
from moodatlas.plans import distributions, draws
from tests import brute_force
from tests.samples import (
    create_scores_df,
    make_edge_case_groups,
    scores_by_state,
    group_draws,
    create_jvm_df,
)
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    get_physical_plan,
    read_pandas_table,
)

GROUPS = make_edge_case_groups()
GROUP_COLUMNS = ["state"]


@pytest.fixture(scope="module")
def table(spark):
    return create_scores_df(spark, GROUPS)


def exact_moments(values):
    sd = None if len(values) == 1 else np.std(values, ddof=1) if np.ptp(values) else 0.0
    return len(values), np.mean(values), sd, values.min(), values.max()


def test_direct_merged_and_weighted_moments_match_numpy(table):
    expected = [(name, *exact_moments(values)) for name, values in GROUPS.items()]
    partial_df = compute_moments(
        table.selectExpr("*", "hash(score) % 3 AS part"), "score", ["state", "part"]
    )
    counts_df = table.groupBy("state", "score").count()
    for actual_df in (
        compute_moments(table, "score", GROUP_COLUMNS),
        merge_moments(partial_df, GROUP_COLUMNS),
        compute_moments(counts_df, "score", GROUP_COLUMNS, "count"),
    ):
        assert_rows_equal(actual_df, expected, tolerance=1e-16)


def test_quartiles_and_intervals_are_exact(table, any_size):
    distribution = compute_distribution(table, "score", GROUP_COLUMNS)
    masses = (0.5, 0.55, 0.95)
    assert_rows_equal(
        describe(distribution),
        [
            (name, *exact_moments(x), *np.quantile(x, [0.25, 0.5, 0.75]))
            for name, x in GROUPS.items()
        ],
    )
    assert_rows_equal(
        highest_density_intervals(distribution, masses),
        [
            (name, mass, len(x), *brute_force.highest_density_interval(x, mass))
            for name, x in GROUPS.items()
            for mass in masses
        ],
        rel=0,
        tolerance=0,
    )


def test_density_curves_match_brute_force(spark, any_size):
    groups = {
        **GROUPS,
        "residue": np.concatenate(
            [np.zeros(60), np.full(30, 1e-17), [-1, -0.3, 0.4, 1]]
        ),
    }
    distribution = compute_distribution(
        create_scores_df(spark, groups), "score", GROUP_COLUMNS
    )
    curves = dict(
        list(
            density.density_curve(distribution, adjust=2)
            .toPandas()
            .sort_values("point")
            .groupby("state")
        )
    )
    assert set(curves) == set(groups) - {"single"}
    for name, curve in curves.items():
        x, expected_density = brute_force.density(
            groups[name], 2 * brute_force.bandwidth(groups[name])
        )
        np.testing.assert_allclose(curve.x, x, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(
            curve.density, expected_density, rtol=1e-9, atol=1e-13
        )
    assert_rows_equal(
        density.density_mode(distribution).select("state", "mode"),
        [(name, brute_force.mode(x)) for name, x in groups.items()],
    )


def test_operators_work_without_group_columns(spark, any_size):
    x = GROUPS["smooth"]
    df = create_jvm_df(spark, [(value,) for value in x], "score double")
    distribution = compute_distribution(df, "score")
    assert_rows_equal(
        density.density_mode(distribution).select("median", "mode"),
        [(np.median(x), brute_force.mode(x))],
    )
    assert_rows_equal(
        highest_density_intervals(distribution),
        [(0.95, len(x), *brute_force.highest_density_interval(x, 0.95))],
    )
    for histogram_df in (
        histograms.interval_histogram(distribution),
        histograms.sturges_histogram(df, "score"),
    ):
        assert sum(row.n for row in histogram_df.collect()) == len(x)


def test_threshold_shares_use_exclusive_bounds(spark):
    df = create_scores_df(spark, {"a": np.array([-0.5, -0.0, 1e-17, 0.25, 0.5])})
    shares_df = threshold_shares(
        df, "score", GROUP_COLUMNS, comparison=0, rope=(0, 0.5)
    )
    assert_rows_equal(shares_df, [("a", 5, 0.6, 0.4, 0.4, 0.4, 0.2)])
    assert_rows_equal(
        threshold_shares(df, "score", GROUP_COLUMNS), [("a", 5, *[None] * 5)]
    )
    with pytest.raises(ValueError, match="low to high"):
        threshold_shares(df, "score", GROUP_COLUMNS, rope=(1, 0))


def test_profile_includes_columns_with_only_missing_values(spark):
    df = create_jvm_df(
        spark, [(1, None), (3, math.nan), (None, None)], "a int, b double"
    )
    assert_rows_equal(
        profile_columns(df, ["a", "b"]),
        [("a", 2, 1, 1, 1.5, 2, 2, 2.5, 3), ("b", 0, 3, *[None] * 6)],
    )


def test_histogram_bins_are_right_closed(spark):
    in_range_values = [-1e-9, 1, 1 + 1e-9, 1 + 1e-7, 6 + 1e-9]
    df = create_scores_df(
        spark, {"a": in_range_values, "b": [-9, *in_range_values, 6.1]}
    )
    expected_bins = [(1, 0, 1, 3), (2, 1, 2, 1), (3, 2, 4, 0), (4, 4, 6, 1)]
    assert_rows_equal(
        histograms.histogram(df, "score", GROUP_COLUMNS, [0, 1, 2, 4, 6]),
        [
            ("a", *row, 0, bin_density)
            for row, bin_density in zip(expected_bins, [0.6, 0.2, 0, 0.1])
        ]
        + [("b", *row, 2, None) for row in expected_bins],
    )
    with pytest.raises(ValueError, match="increasing"):
        histograms.histogram(df, "score", GROUP_COLUMNS, [0, 0, 1])


def test_histogram_with_outlier_repartitions_bins_or_raises_with_group_key(spark):
    def build_histogram(outlier):
        df = create_scores_df(
            spark,
            {"far": np.append(np.random.default_rng(0).normal(size=999), outlier)},
        )
        return histograms.interval_histogram(
            compute_distribution(df, "score", GROUP_COLUMNS)
        )

    histogram_df = build_histogram(1e5)
    assert re.search(
        r"Exchange hashpartitioning\(state#\d+, run#\d+, [5-8]\)",
        get_physical_plan(histogram_df),
    )
    assert histogram_df.selectExpr("count(*) = max(bin)", "sum(n)").first() == (
        True,
        1000,
    )
    with pytest.raises(Exception, match='outlier in {"state":"far"}'):
        build_histogram(1e9)


def test_automatic_histograms_have_contiguous_bins_and_unit_area(table, any_size):
    interval_pdf = histograms.interval_histogram(
        compute_distribution(table, "score", GROUP_COLUMNS)
    ).toPandas()
    for histogram_pdf in (
        interval_pdf,
        histograms.sturges_histogram(table, "score", GROUP_COLUMNS).toPandas(),
    ):
        assert set(histogram_pdf.state) == set(GROUPS)
        for name, bins in histogram_pdf.sort_values("bin").groupby("state"):
            low, high = bins.bin_low.to_numpy(), bins.bin_high.to_numpy()
            assert list(bins.bin) == list(range(1, len(bins) + 1))
            assert (low[1:] == high[:-1]).all()
            assert list(bins.n.cumsum()) == [
                (GROUPS[name] <= edge + 1e-10).sum() for edge in high
            ]
            assert bins.density @ (high - low) == pytest.approx(1)
    first_bin = interval_pdf.query("state == 'smooth' and bin == 1").iloc[0]
    assert 18 * (first_bin.bin_high - first_bin.bin_low) == pytest.approx(
        np.ptp(brute_force.highest_density_interval(GROUPS["smooth"], 0.95))
    )


def make_large_samples():
    """Return samples large enough to make the sketches inexact, including one with a quartile between two modes."""
    rng = np.random.default_rng(5)
    return {
        "skewed": rng.gamma(2, 1, 30_000),
        "gap": np.append(rng.normal(0, 0.01, 3_000), rng.normal(1, 0.01, 9_000)),
        "tied": np.append(np.zeros(9_000), rng.normal(0, 1, 1_000)),
    }


def assert_approx_interval(row, values):
    x = np.sort(values)
    k = min(math.ceil(0.96 * len(values)), len(values) - 1)
    assert row.n == len(x)
    if len(x) < 20:
        assert (row.hdi_low, row.hdi_high) == (None, None)
    else:
        assert np.mean((x >= row.hdi_low) & (x <= row.hdi_high)) >= 0.945
        assert row.hdi_high - row.hdi_low <= (x[k:] - x[:-k]).min()


def assert_approx_density(curve, values):
    bandwidth = curve.bandwidth.iloc[0]
    assert bandwidth == pytest.approx(brute_force.bandwidth(values), rel=0.011)
    x, expected_density = brute_force.density(values, bandwidth)
    np.testing.assert_allclose(curve.sort_values("point").x, x, atol=1e-9)
    np.testing.assert_allclose(
        curve.sort_values("point").density,
        expected_density,
        atol=1e-3 * expected_density.max(),
    )


def test_large_sample_sketches_stay_within_error_bounds(spark):
    groups = {**make_large_samples(), **GROUPS}
    df = create_scores_df(spark, groups)
    intervals = collect_by_key(sketched_interval(df, "score", GROUP_COLUMNS), "state")
    curves = density.sketched_density_curve(df, "score", GROUP_COLUMNS).toPandas()
    for name, values in groups.items():
        assert_approx_interval(intervals[name], values)
        if len(values) > 1:
            assert_approx_density(curves[curves.state == name], values)


def test_posterior_draw_sketches_stay_within_error_bounds(spark, data_dir):
    intervals = collect_by_key(
        draws.approx_draw_hdi(spark, data_dir), "fit_id", "param"
    )
    curves = (
        draws.approx_draw_density(spark, data_dir)
        .toPandas()
        .groupby(["fit_id", "param"])
    )
    for key, values in group_draws(
        read_pandas_table(data_dir, "draws"), "fit_id", "param"
    ).items():
        assert_approx_interval(intervals[key], values)
        if len(values) > 1:
            assert_approx_density(curves.get_group(key), values)


def test_approx_state_quantiles_have_bounded_rank_error(spark, data_dir):
    state_scores = scores_by_state(data_dir)
    quantiles = collect_by_key(
        distributions.approx_state_quantiles(spark, data_dir), "state", "percent"
    )
    assert len(quantiles) == 5 * len(state_scores)
    for (state, percent), row in quantiles.items():
        assert row.n == len(state_scores[state])
        assert (state_scores[state] < row.value).sum() <= (
            percent / 100 + 0.001
        ) * row.n + 1
        assert (state_scores[state] <= row.value).sum() >= (
            percent / 100 - 0.001
        ) * row.n - 1
