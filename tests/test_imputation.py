"""Test imputation by chained equations with predictive mean matching."""

import math

import numpy as np
import pytest

from moodatlas.operators.imputation import impute, impute_multiple, impute_summary
from moodatlas.plans import living_conditions
from moodatlas.session import ROWS_PER_TASK_KEY
from moodatlas.sources.tables import FACTORS
from tests.samples import create_jvm_df
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    read_pandas_table,
    collect_rows,
    settings,
)


@pytest.fixture(scope="module")
def areas(data_dir):
    factors = (
        read_pandas_table(data_dir, "area_factors")
        .set_index("area_id")
        .sort_index()[list(FACTORS)]
    )
    return factors.where(np.isfinite(factors))


def test_imputation_samples_uniformly_from_five_nearest_donors(spark):
    x = np.random.default_rng(0).uniform(0, 100, 2_000)
    rows = [(i, value, None if i % 2 else 3 * value) for i, value in enumerate(x)]
    imputed_rows = impute(
        create_jvm_df(spark, rows, "id long, x double, y double"), "id", ["y"], ["x"]
    ).collect()
    donor_ranks = [
        list(3 * x[::2][np.argsort(abs(x[::2] - row.x))]).index(row.y)
        for row in imputed_rows
        if row.id % 2
    ]
    assert list(np.bincount(donor_ranks)) == pytest.approx([200] * 5, abs=50)


def test_imputation_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    data = rng.multivariate_normal(
        [0, 50, 9], [[1, 0.8, 0.3], [0.8, 1, 0.2], [0.3, 0.2, 1]], 9_000
    ).round(1)
    data[:3_000] = data[0]
    data[rng.random(data.shape) < [0.1, 0.3, 0.999]] = math.nan
    df = create_jvm_df(
        spark,
        [(i, *row) for i, row in enumerate(data)],
        "id long, a double, b double, c double",
    )

    def collect_imputed_rows(input_df):
        return collect_rows(
            impute_multiple(input_df, "id", ["a", "b", "c"], times=2, sweeps=2, seed=3)
        )

    baseline_rows = collect_imputed_rows(df)
    single_partition_df = impute_summary(df, "id", ["a", "b", "c"], sweeps=2, seed=3)
    assert_rows_equal(
        single_partition_df,
        [row[:4] for row in baseline_rows if row[4] == 1],
        rel=0,
        tolerance=0,
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        assert_rows_equal(
            collect_imputed_rows(df.repartition(5)), baseline_rows, rel=0, tolerance=0
        )
    assert (
        len(baseline_rows)
        == 2 * len(data)
        > len({row[:4] for row in baseline_rows})
        > len(data)
    )


def test_finds_nearest_donor_without_complete_cases(spark):
    x = np.random.default_rng(2).uniform(0, 100, 6_000)
    rows = [
        (i, value, None if i % 50 else -value, None if i % 50 == 0 else 1.0)
        for i, value in enumerate(x)
    ]
    with settings(spark, {ROWS_PER_TASK_KEY: "500"}):
        df = create_jvm_df(spark, rows, "id long, x double, y double, z double")
        imputed_rows = impute(df, "id", ["y", "z"], ["x"], sweeps=2, donors=1).collect()
    assert all(
        row.y == -x[::50][abs(x[::50] - row.x).argmin()] and row.z == 1
        for row in imputed_rows
    )


def test_imputations_share_one_shuffle_per_step(spark):
    column_exprs = (
        "if(id % 5 = 0, NULL, id % 37) AS a",
        "if(id % 7 = 0, NULL, id % 11) AS b",
    )
    df = spark.range(500).selectExpr("id", *column_exprs)

    def count_spark_jobs(num_imputations: int, num_sweeps: int) -> int:
        spark.sparkContext.setJobGroup(
            job_group := f"impute {num_imputations} {num_sweeps}", ""
        )
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            impute_multiple(
                df, "id", ["a", "b"], times=num_imputations, sweeps=num_sweeps
            )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        count_spark_jobs(5, 3) == count_spark_jobs(1, 3) == count_spark_jobs(1, 1) + 4
    )


def test_handles_edge_case_columns_and_empty_input(spark, any_size):
    rows = [
        (str(i), None, 7 if i == 0 else None, math.inf if i == 1 else 0.1, float(i))
        for i in range(9)
    ]
    df = create_jvm_df(
        spark, rows, "id string, empty double, lone int, flat double, full double"
    )
    imputed_df = impute(df, "id", ["empty", "lone", "flat", "full"], sweeps=1)
    assert imputed_df.dtypes == df.dtypes
    assert_rows_equal(imputed_df, [(str(i), None, 7, 0.1, i) for i in range(9)])
    assert_rows_equal(impute(df, "id", ["full"]), rows)
    assert_rows_equal(impute(df.limit(0), "id", ["lone"]), [])


def test_imputed_area_factors_are_plausible(spark, data_dir, areas):
    imputed_pdf = (
        living_conditions.impute_area_factors(spark, data_dir)
        .toPandas()
        .set_index("area_id")
        .sort_index()
    )
    assert (imputed_pdf.n_missing == areas.isna().sum(axis=1)).all()
    complete_cases = areas.dropna()
    for factor in FACTORS:
        observed = areas[factor].dropna()
        assert (imputed_pdf[factor][observed.index] == observed).all()
        assert imputed_pdf[factor].isin(observed).all()
        only_factor_missing = areas[factor].isna() & (imputed_pdf.n_missing == 1)
        if only_factor_missing.sum() >= 50:
            design_matrix = areas.assign(**{factor: 1.0})
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix.loc[complete_cases.index], complete_cases[factor]
            )
            residuals = (
                imputed_pdf[factor][only_factor_missing]
                - design_matrix[only_factor_missing] @ coefficients
            )
            assert (
                0.6
                < math.sqrt((residuals**2).mean() / (rss / len(complete_cases)))
                < 1.6
            )


def test_state_factors_are_imputed_from_observed_values(spark, data_dir):
    original_pdf, imputed_pdf = (
        plan(spark, data_dir).toPandas().set_index("state").sort_index()
        for plan in (
            living_conditions.state_factor_table,
            living_conditions.completed_state_factors,
        )
    )
    assert original_pdf.isna().any(axis=None)
    for factor in FACTORS:
        assert (
            original_pdf[factor].fillna(imputed_pdf[factor]) == imputed_pdf[factor]
        ).all()
        assert imputed_pdf[factor].isin(original_pdf[factor].dropna()).all()


def test_pooled_correlations_are_close_to_observed(spark, data_dir, areas):
    correlations = collect_by_key(
        living_conditions.pooled_imputed_correlation(spark, data_dir), "var_a", "var_b"
    )
    assert len(correlations) == 15
    for (a, b), row in correlations.items():
        assert a < b and row.n_observed == len(areas[[a, b]].dropna())
        assert row.r_observed == pytest.approx(areas[a].corr(areas[b]))
        assert row.r_min < row.r_mean < row.r_max
        assert row.r_mean == pytest.approx(
            row.r_observed, abs=0.03 + 2 / math.sqrt(row.n_observed)
        )


def test_imputation_outperforms_mean_fill_on_held_out_correlated_factors(
    spark, data_dir, areas
):
    metrics = collect_by_key(
        living_conditions.imputation_holdout(spark, data_dir), "factor"
    )
    for i, factor in enumerate(FACTORS):
        observed = areas[factor].dropna()
        holdout = observed[observed.index % 6 == i]
        row = metrics[factor]
        assert row.n_hidden == len(holdout)
        assert row.rmse_mean_fill == pytest.approx(
            ((holdout - observed.drop(holdout.index).mean()) ** 2).mean() ** 0.5
        )
        has_correlated_factor = areas.dropna().corr()[factor].drop(factor).max() > 0.85
        assert (
            0
            < row.rmse_imputed
            < (1 if has_correlated_factor else 2) * row.rmse_mean_fill
        )
