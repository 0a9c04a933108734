"""Tests for row sampling and bootstrap resampling."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from moodatlas.operators.bootstrap import bootstrap_means
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.sampling import explode_counts, sample_per_group, sample_rows
from moodatlas.plans import comparisons
from moodatlas.session import ROWS_PER_TASK_KEY
from tests.samples import create_scores_df, scores_by_state, create_jvm_df
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    read_pandas_table,
    collect_rows,
    settings,
)


def assert_count_within_tolerance(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 5


def test_sample_rows_returns_exact_size_regardless_of_partitioning(spark):
    df = spark.range(50_000)
    sampled_ids = sorted(
        row.id for row in sample_rows(df, ["id"], 1_000, seed=4).collect()
    )
    assert len(set(sampled_ids)) == 1_000
    for count in np.bincount(np.array(sampled_ids) // 5_000):
        assert_count_within_tolerance(count, 100)
    assert_rows_equal(
        sample_rows(df.repartition(3), ["id"], 1_000, seed=4),
        [(row_id,) for row_id in sampled_ids],
    )
    assert (
        sorted(row.id for row in sample_rows(df, ["id"], 1_000, seed=5).collect())
        != sampled_ids
    )
    assert sample_rows(spark.range(7), ["id"], 1_000).count() == 7


def test_sample_per_group_caps_each_group_at_sample_size(spark, any_size):
    df = spark.range(30_000).selectExpr(
        "id", "if(id < 4, 'tiny', if(id < 90, 'small', 'hot')) AS state"
    )
    sample_df = sample_per_group(df, ["id"], ["state"], 50)
    assert_rows_equal(
        sample_df.distinct().groupBy("state").count(),
        [("tiny", 4), ("small", 50), ("hot", 50)],
    )
    assert_rows_equal(
        sample_df, sample_per_group(df.repartition(5), ["id"], ["state"], 50)
    )


def test_explode_counts_produces_numbered_copies(spark):
    exploded_df = explode_counts(
        create_jvm_df(spark, [("a", 1), ("b", 10_000)], "name string, lines long"),
        "lines",
    )
    assert_rows_equal(
        exploded_df,
        [("a", 1), *(("b", copy_number) for copy_number in range(1, 10_001))],
    )


def test_explode_counts_spreads_large_count_across_partitions(spark):
    exploded_df = explode_counts(
        create_jvm_df(spark, [(0.0, 1_000_000)], "score double, lines long"), "lines"
    )
    assert (
        max(
            row["count"]
            for row in exploded_df.groupBy(spark_partition_id()).count().collect()
        )
        < 700_000
    )


def test_bootstrap_is_independent_of_rows_per_task(spark):
    scores_df = create_scores_df(
        spark, {"a": np.random.default_rng(0).normal(size=3000)}
    )
    results = []
    for rows_per_task in ("100000", "50"):
        with settings(spark, {ROWS_PER_TASK_KEY: rows_per_task}):
            results.append(
                collect_rows(
                    bootstrap_means(
                        compute_distribution(scores_df, "score", ["state"]), 20
                    )
                )
            )
    assert_rows_equal(*results)


def test_simple_and_stratified_score_samples_are_unbiased(spark, data_dir):
    scores = read_pandas_table(data_dir, "scores")
    state_scores = scores_by_state(data_dir)
    sample = comparisons.sample_scores(spark, data_dir, size=1_500).toPandas()
    assert len(sample.merge(scores)) == sample.score_id.nunique() == 1_500
    assert_count_within_tolerance(
        (sample.score == 0).sum(), 1_500 * (scores.score == 0).mean()
    )

    balanced = comparisons.balanced_state_sample(spark, data_dir).toPandas()
    assert dict(balanced.groupby("state").score_id.nunique()) == {
        state: min(len(x), 100) for state, x in state_scores.items()
    }
    assert_count_within_tolerance(
        (balanced.score == 0).sum(),
        sum(min(len(x), 100) * (x == 0).mean() for x in state_scores.values()),
    )


def test_every_resample_has_exactly_n_draws(spark, any_size):
    # The values are powers of 16, so each hex digit of a resample's sum is the draw count of one value.
    groups = {"digits": 16.0 ** np.arange(8), "single": [0.3], "constant": [0.1] * 40}
    distribution = compute_distribution(
        create_scores_df(spark, groups), "score", ["state"]
    )
    resamples_df = bootstrap_means(distribution, 2_000, seed=1)
    actual = dict(list(resamples_df.toPandas().groupby("state")))
    draw_counts = (
        np.rint(actual["digits"].boot_mean.to_numpy() * 8).astype(int)[:, None]
        >> 4 * np.arange(8)
    ) % 16
    assert (draw_counts.sum(axis=1) == 8).all()
    np.testing.assert_allclose(draw_counts.mean(axis=0), 1, atol=0.1)
    np.testing.assert_allclose(np.cov(draw_counts.T), np.eye(8) - 1 / 8, atol=0.13)
    expected_se = [
        np.std(groups["digits"].repeat(counts), ddof=1) / math.sqrt(8)
        for counts in draw_counts
    ]
    np.testing.assert_allclose(
        actual["digits"].boot_se, expected_se, rtol=1e-6, atol=0.1
    )
    assert (
        set(actual["single"].boot_mean) == {0.3}
        and actual["single"].boot_se.isna().all()
    )
    assert set(actual["constant"].boot_mean) == {0.1} and set(
        actual["constant"].boot_se
    ) == {0}
    assert_rows_equal(
        resamples_df, bootstrap_means(distribution, 2_000, seed=1), rel=1e-6
    )


def test_std_of_bootstrap_means_matches_standard_error(spark, data_dir):
    state_scores = scores_by_state(data_dir)
    actual = comparisons.bootstrap_moments(spark, data_dir).toPandas()
    assert len(actual) == 100 * len(state_scores)
    for state, resamples in actual[actual.n >= 100].groupby("state"):
        expected_se = state_scores[state].std(ddof=1) / math.sqrt(
            len(state_scores[state])
        )
        assert resamples.boot_mean.mean() == pytest.approx(
            state_scores[state].mean(), abs=0.5 * expected_se
        )
        assert resamples.boot_mean.std() == pytest.approx(expected_se, rel=0.35)
        assert resamples.boot_se.mean() == pytest.approx(expected_se, rel=0.1)


def test_rank_intervals_match_reference_bootstrap(spark, data_dir):
    state_scores = dict(sorted(scores_by_state(data_dir).items()))
    rng = np.random.default_rng(0)
    means = np.array(
        [
            [x.mean(), *(rng.choice(x, len(x)).mean() for _ in range(3_000))]
            for x in state_scores.values()
        ]
    )
    ranks = np.argsort(np.argsort(-means.round(9), axis=0, kind="stable"), axis=0) + 1
    actual = collect_by_key(
        comparisons.bootstrap_rank_stability(spark, data_dir), "state"
    )
    for state, (observed_rank, *resampled_ranks) in zip(state_scores, ranks):
        min_rank, low, high, max_rank = np.quantile(resampled_ranks, [0, 0.12, 0.88, 1])
        assert actual[state].happy_rank == observed_rank
        assert (
            min_rank <= actual[state].rank_low <= low
            and high <= actual[state].rank_high <= max_rank
        )
