"""Check rank tests, comparisons of means, correlations and regression against textbook formulas."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from moodatlas.operators import anova, rank_tests
from moodatlas.operators.correlation import (
    drop_incomplete_rows,
    correlations,
    member_correlations,
)
from moodatlas.operators.moments import compute_moments
from moodatlas.operators.ranking import (
    with_colour_classes,
    with_label_index,
    with_midranks,
)
from moodatlas.operators.regression import fit_ols_from_moments
from moodatlas.plans import comparisons, living_conditions
from moodatlas.sources.tables import FACTORS
from tests import brute_force
from tests.samples import (
    create_scores_df,
    make_edge_case_groups,
    scores_by_state,
    create_jvm_df,
)
from tests.support import assert_rows_equal, collect_by_key, read_pandas_table

THREE_GROUPS = {"a": [-0.5, 0, 0, 0], "b": [0, 0.25, 0.25, 0.5], "c": [0.5, 0.75, 1, 1]}
MOMENTS_SCHEMA = "n long, mean double, sd double, min_value double, max_value double"


def state_moments(spark, groups):
    return compute_moments(create_scores_df(spark, groups), "score", ["state"])


def reference_kruskal_wallis(groups):
    rows = pd.DataFrame(
        [(name, x + 0.0) for name, values in groups.items() for x in values],
        columns=["g", "x"],
    )
    n = len(rows)
    ties = rows.x.value_counts().to_numpy(float)
    ranks = rows.x.rank().groupby(rows.g)
    ss_between = (ranks.size() * (ranks.mean() - (n + 1) / 2) ** 2).sum()
    return ranks.mean(), 12 / (n * (n + 1)) * ss_between / (
        1 - (ties**3 - ties).sum() / (n**3 - n)
    )


def pooled_variance(groups):
    ss_within = sum(((values - values.mean()) ** 2).sum() for values in groups.values())
    return ss_within / (sum(map(len, groups.values())) - len(groups))


def test_rank_tests_match_worked_example(spark):
    ranks_df = rank_tests.mean_ranks(
        create_scores_df(spark, THREE_GROUPS), "score", "state"
    )
    assert_rows_equal(
        rank_tests.kruskal_wallis_test(ranks_df),
        [(12, 3, 9.096154, 2, 0.010588)],
        tolerance=1e-6,
    )
    assert_rows_equal(
        rank_tests.pairwise_rank_test(ranks_df, "state"),
        [
            ("a", "b", 2.875, 6.25, 3.375, 6.103475, False),
            ("a", "c", 2.875, 10.375, 7.5, 6.103475, True),
            ("b", "c", 6.25, 10.375, 4.125, 6.103475, False),
        ],
        tolerance=1e-6,
    )


def test_ranks_are_correct_across_partitions(spark, as_if_huge):
    groups = make_edge_case_groups()
    scores_df, (mean_ranks, statistic) = create_scores_df(
        spark, groups
    ), reference_kruskal_wallis(groups)
    ranks_df = rank_tests.mean_ranks(scores_df, "score", "state")
    assert_rows_equal(ranks_df.select("state", "mean_rank"), list(mean_ranks.items()))
    assert rank_tests.kruskal_wallis_test(ranks_df).first().statistic == pytest.approx(
        statistic, rel=1e-12
    )
    ranked = with_midranks(scores_df, "score").toPandas()
    assert len(ranked) == sum(map(len, groups.values())) + 1
    assert (ranked.midrank == ranked.score.rank()).all()


def test_kruskal_wallis_handles_row_counts_in_the_trillions(spark):
    counts = [
        ("a", 0.0, 3 * 10**12),
        ("a", 1.0, 10**12),
        ("b", 0.0, 10**12),
        ("b", 1.0, 3 * 10**12),
    ]
    counts_df = create_jvm_df(spark, counts, "state string, score double, lines long")
    result_df = rank_tests.kruskal_wallis_test(
        rank_tests.mean_ranks(counts_df, "score", "state", weight="lines")
    )
    assert_rows_equal(result_df, [(8 * 10**12, 2, (8e12 - 1) / 4, 1, 0.0)])


@pytest.mark.parametrize(
    "groups", [{}, {"a": [1, 2]}, {"a": [0.1] * 3, "b": [0.1] * 2}], ids=len
)
def test_undefined_statistics_are_null(spark, groups):
    ranks_df = rank_tests.mean_ranks(create_scores_df(spark, groups), "score", "state")
    assert_rows_equal(
        rank_tests.kruskal_wallis_test(ranks_df).select("statistic", "p_value"),
        [(None, None)],
    )
    moments_df = state_moments(spark, groups)
    assert_rows_equal(
        anova.f_test(moments_df).select("f_value", "p_value"), [(None, None)]
    )
    assert_rows_equal(
        anova.tukey_test(moments_df, "state"),
        [("a", "b", 0.0, *[None] * 5)] * (len(groups) // 2),
    )
    pooled_df = anova.partially_pooled_means(moments_df, "state").select(
        "pooled_mean", "grand_mean", "tau2"
    )
    assert_rows_equal(pooled_df, [(None, None, None)] * len(groups))


def test_approx_rank_test_is_close_to_exact(spark, data_dir):
    groups = scores_by_state(data_dir)
    mean_ranks, statistic = reference_kruskal_wallis(groups)
    actual = collect_by_key(comparisons.approx_rank_test(spark, data_dir), "state")
    total_rows = sum(row.n for row in actual.values())
    assert {state: row.n for state, row in actual.items()} == {
        state: len(x) for state, x in groups.items()
    }
    for state, row in actual.items():
        assert row.mean_rank == pytest.approx(mean_ranks[state], abs=0.001 * total_rows)
        assert row.statistic == pytest.approx(statistic, rel=0.005)


def test_label_index_and_colour_classes_preserve_all_rows(spark, any_size):
    rows = [
        ("b", 1.0),
        ("a", 1.0),
        ("É", 2.0),
        (None, 3.0),
        ("b", None),
        ("Z", math.nan),
    ]
    df = create_jvm_df(spark, rows, "state string, score double")
    levels = [3, 2, 4, None, 3, 1]
    classes = [1, 1, 5, 7, None, None]
    assert_rows_equal(
        with_label_index(df, "state", "level"),
        [(*row, level) for row, level in zip(rows, levels)],
    )
    assert_rows_equal(
        with_colour_classes(df, "score"),
        [(*row, class_id) for row, class_id in zip(rows, classes)],
    )


def test_anova_and_tukey_match_worked_example(spark):
    moments_df = state_moments(
        spark, {name: np.array(values) + 1e6 for name, values in THREE_GROUPS.items()}
    )
    p_value = (1 + 2 * 16.548387 / 9) ** -4.5
    assert_rows_equal(
        anova.f_test(moments_df),
        [(12, 2, 9, 1.78125, 0.484375, 16.548387, p_value)],
        rel=1e-6,
    )
    pair = collect_by_key(anova.tukey_test(moments_df, "state"), "state_a", "state_b")[
        "a", "b"
    ]
    assert pair.q == pytest.approx(3.232895)
    # Tabulated 95% critical value of the studentised range for 3 means and 9 degrees of freedom.
    assert (pair.diff_high - pair.diff) / pair.std_error == pytest.approx(
        3.9485, rel=2e-4
    )


def test_anova_and_tukey_match_reference_on_stored_scores(spark, data_dir):
    groups = scores_by_state(data_dir)
    k = len(groups)
    all_scores = np.concatenate(list(groups.values()))
    mse = pooled_variance(groups)
    ss_between = sum(
        len(x) * (x.mean() - all_scores.mean()) ** 2 for x in groups.values()
    )
    result = comparisons.one_way_anova(spark, data_dir).first()
    dof = len(all_scores) - k
    assert result[:6] == pytest.approx(
        (len(all_scores), k - 1, dof, ss_between, mse * dof, ss_between / (k - 1) / mse)
    )
    expected_p_value = np.interp(
        math.log(result.f_value), *brute_force.f_tail_curve(k - 1, dof)
    )
    assert result.p_value == pytest.approx(expected_p_value, rel=0.05, abs=1e-300)

    rng = np.random.default_rng(0)
    simulated_q = np.ptp(rng.normal(size=(200_000, k)), axis=1) / np.sqrt(
        rng.chisquare(dof, 200_000) / dof
    )
    pairs = collect_by_key(
        comparisons.tukey_pairwise(spark, data_dir), "state_a", "state_b"
    )
    assert set(pairs) == set(itertools.combinations(sorted(groups), 2))
    for (a, b), row in pairs.items():
        diff = groups[b].mean() - groups[a].mean()
        std_error = (mse / 2 * (1 / len(groups[a]) + 1 / len(groups[b]))) ** 0.5
        assert (row.diff, row.std_error, row.q) == pytest.approx(
            (diff, std_error, abs(diff) / std_error)
        )
        assert row.p_adj == pytest.approx((simulated_q > row.q).mean(), abs=0.004)


def test_partial_pooling_satisfies_estimating_equation(spark, data_dir):
    groups = scores_by_state(data_dir)
    actual = comparisons.partial_pooled_means(spark, data_dir).toPandas()
    tau2 = actual.tau2[0]
    means = np.array([groups[state].mean() for state in actual.state])
    weights = 1 / (tau2 + pooled_variance(groups) / actual.n)
    grand_mean = np.average(means, weights=weights)
    q_statistic = weights @ (means - grand_mean) ** 2
    assert (
        q_statistic == pytest.approx(len(groups) - 1, rel=1e-9)
        if tau2
        else q_statistic <= len(groups) - 1
    )
    np.testing.assert_allclose(actual.grand_mean, grand_mean)
    np.testing.assert_allclose(
        actual.pooled_mean, grand_mean + tau2 * weights * (means - grand_mean)
    )


def test_similar_groups_are_completely_pooled(spark):
    pooled_df = anova.partially_pooled_means(
        state_moments(spark, {"a": [0, 2], "b": [0.2, 2.2]}), "state"
    )
    assert_rows_equal(
        pooled_df,
        [("a", 2, 1.0, 1.1, 1.1, 0.0), ("b", 2, 1.2, 1.1, 1.1, 0.0)],
        tolerance=0,
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 1e9 + 2, 0.1),
        (2.0, 1e9 + 1, 0.1),
        (4.0, 1e9 + 7, 0.1),
        (9.0, None, 0.1),
        (math.inf, 1e9, 0.1),
    ]
    df = create_jvm_df(spark, rows, "a double, b double, flat double")
    columns = ["a", "b", "flat"]
    actual = collect_by_key(correlations(df, columns), "var_a", "var_b")
    assert len(actual) == 9
    assert (
        actual["a", "b"][2:]
        == actual["b", "a"][2:]
        == (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]))
    )
    assert (actual["a", "a"][2:], actual["a", "flat"].r, actual["flat", "flat"].r) == (
        (4, 1.0),
        None,
        None,
    )
    assert {
        row.n
        for row in correlations(drop_incomplete_rows(df, columns), columns).collect()
    } == {3}
    assert_rows_equal(correlations(df.limit(0), ["a"]), [("a", "a", 0, None)])


def test_computes_correlation_matrix_per_group_on_wide_table(spark):
    rng = np.random.default_rng(0)
    columns = ["x", "y", "n", "r", *(f"factor.{i}" for i in range(20))]
    values = rng.normal(size=(2, 40, len(columns)))
    values[rng.random(values.shape) < 0.2] = math.nan
    rows = [
        (group, *row) for group, group_rows in enumerate(values) for row in group_rows
    ]
    df = create_jvm_df(
        spark, rows, ", ".join(["team int", *(f"`{name}` double" for name in columns)])
    )
    actual = correlations(df, columns, ["team"]).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 2 * len(columns) ** 2
    for row in actual:
        pair = values[row.team][:, [columns.index(row.var_a), columns.index(row.var_b)]]
        pair = pair[np.isfinite(pair).all(axis=1)]
        assert (row.n, row.r) == (len(pair), pytest.approx(np.corrcoef(pair.T)[0, 1]))


def test_regression_matches_row_level_ols(spark, data_dir):
    groups = scores_by_state(data_dir)
    factors = read_pandas_table(data_dir, "state_codes").merge(
        read_pandas_table(data_dir, "state_factors"), on="code"
    )
    factors = factors.set_index(factors.state.str.upper())[list(FACTORS)]
    factors = factors[np.isfinite(factors).all(axis=1) & factors.index.isin(groups)]
    y = np.concatenate([groups[state] for state in factors.index])
    x = np.column_stack([np.ones(len(factors)), factors]).repeat(
        [len(groups[s]) for s in factors.index], axis=0
    )
    coefficients, (ss_residual,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(
        ss_residual / (len(y) - 7) * (np.linalg.pinv(x) ** 2).sum(axis=1)
    )
    expected = [
        (*term, len(y), 1 - ss_residual / len(y) / y.var())
        for term in zip(["intercept", *FACTORS], coefficients, std_errors)
    ]
    assert_rows_equal(
        living_conditions.factor_regression(spark, data_dir), expected, rel=1e-8
    )


def test_collinear_or_all_null_factors_yield_nulls(spark):
    rows = [
        (9, mean, 1.0, -3.0, 3.0, x, 2 * x + 1, None)
        for mean, x in [(0.1, 1.0), (0.5, 2.5), (0.2, 7.0)]
    ]
    moments_df = create_jvm_df(
        spark, rows, f"{MOMENTS_SCHEMA}, x double, twin double, absent double"
    )
    for factors, n in ((["x", "twin"], 27), (["absent"], 0)):
        expected = [(term, None, None, n, None) for term in ["intercept", *factors]]
        assert_rows_equal(fit_ols_from_moments(moments_df, factors), expected)
    assert_rows_equal(
        member_correlations(moments_df, ["absent"]), [("absent", 0, 0, None)]
    )
