"""Tests for regression coefficient draws and pooling of estimates across imputations."""

import math

import numpy as np
import pytest

from moodatlas import cli
from moodatlas.operators.imputation import impute_multiple
from moodatlas.operators.pooling import pool_estimates, pooled_means
from moodatlas.plans import living_conditions
from moodatlas.session import ROWS_PER_TASK_KEY
from moodatlas.sources.folders import read_tables
from moodatlas.sources.tables import FACTORS
from tests.samples import create_jvm_df
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    read_pandas_table,
    collect_rows,
    settings,
)

ESTIMATES_SCHEMA = "name string, estimate double, variance double, df long"


def student_t_central_probability(t: float, dof: float) -> float:
    """Return P(|T| < t) for a Student-t distribution, using the trapezoid rule."""
    x = np.sinh(np.linspace(0, math.asinh(t), 20_001))
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 2 * np.trapezoid(norm_constant * (1 + x**2 / dof) ** (-(dof + 1) / 2), x)


@pytest.mark.parametrize(
    ("complete_df", "level"), [(1, 0.95), (9, 0.5), (97, 0.99), (10**9, 0.95)]
)
def test_pool_estimates_matches_hand_computed_values(spark, complete_df, level):
    rows = [
        ("a", estimate, variance, complete_df)
        for estimate, variance in [(1.0, 3.0), (2.0, 4.0), (3.0, 5.0)]
    ]
    row = pool_estimates(
        create_jvm_df(spark, rows, ESTIMATES_SCHEMA), level=level
    ).first()
    observed_dof = (complete_df + 1) / (complete_df + 3) * complete_df * 0.75
    assert row[:4] == pytest.approx(
        (3, 2, math.sqrt(16 / 3), 32 * observed_dof / (32 + observed_dof))
    )
    assert (row.missing_share, row.low + row.high) == pytest.approx((0.25, 4))
    assert student_t_central_probability(
        (row.high - 2) / row.se, row.df
    ) == pytest.approx(level, abs=1e-6)


def test_pool_estimates_handles_groups_with_insufficient_data(spark):
    rows = [("lone", 1.0, 2.0, 9), ("lone", math.nan, 2.0, 9), ("none", None, None, 0)]
    rows += [(None, 5.0, 0.0, 9), ("one row", 3.0, None, 0)] * 2
    estimates_df = create_jvm_df(spark, rows, ESTIMATES_SCHEMA)
    nulls = [None] * 5
    expected = [
        ("lone", 1, 1, *nulls),
        ("none", 0, None, *nulls),
        ("one row", 2, 3, *nulls),
    ]
    assert_rows_equal(
        pool_estimates(estimates_df, ["name"]),
        [*expected, (None, 2, 5, 0, 7.5, 5, 5, 0)],
    )
    assert_rows_equal(pool_estimates(estimates_df.limit(0), ["name"]), [])


def test_coefficient_draws_reflect_regression_uncertainty(spark):
    rng = np.random.default_rng(0)
    x = np.linspace(-3, 3, 601)
    y = 2 * x + rng.standard_normal(len(x))
    rows = [*zip(range(len(x)), x, y), (-1, 0.0, None), (-2, 2.5, None)]
    input_df = create_jvm_df(spark, rows, "id long, x double, y double")
    imputed_df = impute_multiple(
        input_df,
        "id",
        ["y"],
        ["x"],
        times=60,
        sweeps=1,
        donors=1,
        draw_coefficients=True,
    )
    imputed_rows = imputed_df.where("id < 0").collect()
    donor_x = dict(zip(y, x))
    for target_x in (0.0, 2.5):
        donor_offsets = [
            donor_x[row.y] - target_x for row in imputed_rows if row.x == target_x
        ]
        expected = math.sqrt((1 + target_x**2 / x.var()) / len(x)) / 2
        assert math.sqrt(np.mean(np.square(donor_offsets))) == pytest.approx(
            expected, rel=0.25
        )


def test_coefficient_draws_are_independent_of_partitioning(spark):
    column_exprs = (
        "if(id % 5 = 0, NULL, id % 37) AS a",
        "if(id % 7 = 0, NULL, id % 37 + id % 11) AS b",
    )
    input_df = spark.range(900).selectExpr(
        "id", *column_exprs, "if(id = 0, 1, NULL) AS lone", "0 AS flat"
    )

    def collect_imputed_rows(df) -> list[tuple]:
        options = {"times": 2, "sweeps": 1, "draw_coefficients": True, "seed": -1}
        return collect_rows(impute_multiple(df, "id", input_df.columns[1:], **options))

    baseline_rows = collect_imputed_rows(input_df)
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        assert sorted(collect_imputed_rows(input_df.repartition(5))) == sorted(
            baseline_rows
        )
    assert not any(None in row for row in baseline_rows)


def test_pooled_means_follow_rubins_rules_and_cover_true_mean(spark):
    rng, num_groups = np.random.default_rng(1), 500
    x = rng.standard_normal(40 * num_groups)
    y = np.where(
        rng.random(len(x)) < 0.55, math.nan, 0.5 * x + rng.standard_normal(len(x))
    )
    rows = zip(range(len(x)), list(range(num_groups)) * 40, x, y)
    input_df = create_jvm_df(spark, list(rows), "id long, g int, x double, y double")
    imputed_df = impute_multiple(
        input_df, "id", ["y"], ["x"], sweeps=1, draw_coefficients=True
    ).checkpoint()
    actual = (
        pooled_means(imputed_df, ["x", "y"], ["g"])
        .toPandas()
        .set_index(["variable", "g"])
        .sort_index()
    )

    imputation_stats = (
        imputed_df.toPandas()
        .groupby(["g", "imputation"])
        .y.agg(["mean", "var"])
        .groupby("g")
    )
    variance = (
        imputation_stats["var"].mean() / 40 + 1.2 * imputation_stats["mean"].var()
    )
    assert actual.estimate["y"].to_numpy() == pytest.approx(
        imputation_stats["mean"].mean().to_numpy()
    )
    assert actual.se["y"].to_numpy() == pytest.approx(np.sqrt(variance).to_numpy())
    assert (
        actual.missing_share["x"].max() < 1e-12
        and 0.25 < actual.missing_share["y"].mean() < 0.5
    )
    assert ((actual.low < 0) & (actual.high > 0)).groupby(
        "variable"
    ).mean().min() > 0.93


def test_pooled_state_factors_are_close_to_observed_means(spark, data_dir):
    areas = read_pandas_table(data_dir, "area_factors").replace(
        [math.inf, -math.inf], math.nan
    )
    actual = collect_by_key(
        living_conditions.pooled_state_factors(spark, data_dir), "code", "factor"
    )
    assert len(actual) == areas.code.nunique(dropna=False) * len(FACTORS)
    covered = []
    for code, state_areas in areas.groupby("code"):
        for factor in FACTORS:
            row = actual[code, factor]
            assert (row.n, row.imputations) == (len(state_areas), 5)
            if state_areas[factor].notna().all():
                assert row.estimate == pytest.approx(state_areas[factor].mean())
            elif state_areas[factor].count() >= 10:
                covered.append(row.low < state_areas[factor].mean() < row.high)
    assert np.mean(covered) > 0.95


def test_complete_factors_cli_imputes_missing_values(spark, tmp_path):
    (tmp_path / "factors.csv").write_text(
        "code,cost.of.life,sun%\nNO,120,40\nSO,90,70\nWS,101,\nEA,99,55\n"
    )
    args = [
        "complete-factors",
        "--factors",
        f"{tmp_path}/factors.csv",
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(ValueError, match="lacks the columns area_id"):
        cli.main(args)
    cli.main([*args, "--key", "code", "--sweeps", "1"])
    tables = read_tables(spark, f"{tmp_path}/out")
    imputed_values = [
        row.sun_pct for row in tables["completed"].collect() if row.code == "WS"
    ]
    assert len(imputed_values) == 5 and set(imputed_values) <= {40, 55, 70}
    means = collect_by_key(tables["means"], "variable")
    assert means["sun_pct"].estimate == pytest.approx(
        (165 + np.mean(imputed_values)) / 4
    )
    assert means["cost_of_life"].se == pytest.approx(
        np.std([120, 90, 101, 99], ddof=1) / 2
    )
