"""Living-condition factors: missing values, correlations and their relationship to sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from moodatlas.functions.numeric import clamp, finite_or_null
from moodatlas.functions.sql import named
from moodatlas.operators.correlation import (
    drop_incomplete_rows,
    correlations,
    member_correlations,
)
from moodatlas.operators.imputation import impute, impute_multiple, impute_summary
from moodatlas.operators.pooling import pooled_means
from moodatlas.operators.quantiles import profile_columns
from moodatlas.operators.ranking import with_colour_classes
from moodatlas.operators.regions import with_factors
from moodatlas.operators.regression import fit_ols_from_moments
from moodatlas.plans.inputs import load_score_moments
from moodatlas.sources.tables import FACTORS, load


def state_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state's mean score with its code and factors, before any imputation."""
    return _load_state_factors(spark, data_dir).select(
        "state", "code", "n", *named(avg_sent="mean"), *FACTORS
    )


def completed_state_factors(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Impute missing state factors, using mean score and score count as additional predictors."""
    return impute_summary(
        state_factor_table(spark, data_dir),
        "state",
        FACTORS,
        ["avg_sent", "n"],
        seed=seed,
    )


def score_factor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate individual scores with their state's factors, so states are weighted by score count."""
    return member_correlations(
        _load_state_factors(spark, data_dir), FACTORS
    ).withColumnRenamed("groups", "states")


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress scores on all factors to estimate each effect while controlling for the others."""
    return fit_ols_from_moments(_load_state_factors(spark, data_dir), FACTORS)


def area_factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each area factor with its missing-value count and exact six-number summary."""
    return profile_columns(load(spark, data_dir, "area_factors"), FACTORS, "factor")


def area_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor correlation matrix over areas with no missing factors."""
    return correlations(
        drop_incomplete_rows(load(spark, data_dir, "area_factors"), FACTORS), FACTORS
    )


def area_quantile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each area to one of nine quantile colour classes by cost of living."""
    areas = load(spark, data_dir, "area_factors").select(
        "area_id", *named(value=finite_or_null("cost_of_life"))
    )
    return with_colour_classes(areas, "value")


def impute_area_factors(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Impute all missing area factors with plausible observed values."""
    missing_count_expr = " + ".join(
        f"int({finite_or_null(factor)} IS NULL)" for factor in FACTORS
    )
    areas = load(spark, data_dir, "area_factors").select(
        "area_id", "code", *named(n_missing=missing_count_expr), *FACTORS
    )
    return impute(areas, "area_id", FACTORS, seed=seed)


def pooled_imputed_correlation(
    spark: SparkSession, data_dir: str, times: int = 5, seed: int = 0
) -> DataFrame:
    """Run multiple imputation on the areas and report how each correlation varies across imputations."""
    areas = load(spark, data_dir, "area_factors").drop("code")
    imputed = impute_multiple(areas, "area_id", FACTORS, times=times, seed=seed)
    imputed_stats = (
        correlations(imputed, FACTORS, ["imputation"])
        .groupBy("var_a", "var_b")
        .agg(
            *named(
                r_mean=clamp("avg(r)", "min(r)", "max(r)"),
                r_min="min(r)",
                r_max="max(r)",
            )
        )
    )
    observed_stats = correlations(areas, FACTORS).withColumnsRenamed(
        {"n": "n_observed", "r": "r_observed"}
    )
    return observed_stats.join(imputed_stats, ["var_a", "var_b"], "left").where(
        "var_a < var_b"
    )


def pooled_state_factors(
    spark: SparkSession,
    data_dir: str,
    times: int = 5,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Estimate each state's factor means from its areas, with intervals that reflect imputation uncertainty.

    Returns one row per code and factor; areas with a null code form one group.
    """
    areas = load(spark, data_dir, "area_factors")
    imputed = impute_multiple(
        areas, "area_id", FACTORS, times=times, draw_coefficients=True, seed=seed
    )
    return pooled_means(imputed, FACTORS, ["code"], level).withColumnRenamed(
        "variable", "factor"
    )


def imputation_holdout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hold out one observed factor per area, impute it, and compare the RMSE with mean imputation.

    The held-out factor rotates with ``area_id``, so every area and every factor is covered.
    """
    column_exprs, error_structs = {}, []
    for index, factor in enumerate(FACTORS):
        is_holdout = f"pmod(area_id, {len(FACTORS)}) = {index}"
        holdout_col = f"hidden_{factor}"
        train_col = f"seen_{factor}"
        column_exprs[factor] = column_exprs[train_col] = (
            f"if({is_holdout}, NULL, {finite_or_null(factor)})"
        )
        column_exprs[holdout_col] = (
            f"if({is_holdout}, double({finite_or_null(factor)}), NULL)"
        )
        error_structs.append(f"""struct(
            '{factor}' AS factor, count({holdout_col}) AS n_hidden,
            sqrt(var_pop({holdout_col}) + pow(avg({holdout_col}) - avg({train_col}), 2)) AS rmse_mean_fill,
            sqrt(avg(pow({factor} - {holdout_col}, 2))) AS rmse_imputed)""")
    masked = load(spark, data_dir, "area_factors").select(
        "area_id", *named(**column_exprs)
    )
    return (
        impute(masked, "area_id", FACTORS, seed=seed)
        .agg(*named(errors=f"array({', '.join(error_structs)})"))
        .select(inline("errors"))
    )


def _load_state_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_factors(
        load_score_moments(spark, data_dir),
        load(spark, data_dir, "state_codes"),
        load(spark, data_dir, "state_factors"),
    )
