"""Bayesian and robust estimates of each state's mean score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators import normal_model
from moodatlas.operators.chains import from_matrix
from moodatlas.operators.draw_summaries import convergence_report, shape_summary
from moodatlas.operators.regions import select_states
from moodatlas.operators.robust_model import robust_draws, robust_location
from moodatlas.operators.series import pack_series, sort_group_values
from moodatlas.plans.inputs import (
    EXAMPLE_STATES,
    NEUTRAL_RANGE,
    NEUTRAL_SCORE,
    STATE,
    load_scores,
    load_score_moments,
)


def state_posterior_draws(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = EXAMPLE_STATES,
    chains: int = 4,
    draws: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Sample chains of mu and sigma from the given states' posteriors for diagnostics and plots."""
    moments = select_states(load_score_moments(spark, data_dir), states)
    return normal_model.posterior_draws(moments, STATE, chains, draws, seed)


def robust_posterior_draws(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = EXAMPLE_STATES,
    chains: int = 3,
    draws: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample chains of mu, sigma and nu from the given states' posteriors under a Student-t model."""
    scores = select_states(load_scores(spark, data_dir), states)
    return robust_draws(scores, "score", STATE, chains, draws, seed)


def state_fit_summary(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = EXAMPLE_STATES,
    seed: int = 0,
) -> DataFrame:
    """Sample the given states' posteriors and return summary statistics with convergence diagnostics."""
    wide_draws = state_posterior_draws(spark, data_dir, states, seed=seed)
    group_cols = [*STATE, "param"]
    chains = pack_series(
        from_matrix(wide_draws, STATE, {"mu": "mu", "sigma": "sigma"}),
        [*group_cols, "chain"],
    )
    summary = shape_summary(sort_group_values(chains, group_cols)).select(
        *group_cols, "mean", "median", "mode", "hdi_low", "hdi_high"
    )
    diagnostics = convergence_report(chains, group_cols)
    return summary.join(
        diagnostics.select(*group_cols, "ess", "mcse", "psrf"), group_cols
    )


def posterior_mean_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posterior density of each state's mean score for plotting."""
    return normal_model.mean_density(load_score_moments(spark, data_dir), STATE)


def posterior_rope_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities that each state's mean is positive, and below, within or above the neutral range."""
    return (
        normal_model.threshold_probabilities(
            load_score_moments(spark, data_dir), NEUTRAL_SCORE, NEUTRAL_RANGE
        )
        .drop("sd", "min_value", "max_value")
        .withColumnRenamed("mean", "sample_mean")
    )


def posterior_state_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of states, return the probability that the first has the higher mean score."""
    contrasts = normal_model.pairwise_contrasts(
        load_score_moments(spark, data_dir), "state"
    )
    return contrasts.withColumnRenamed("p_a_higher", "p_a_happier")


def robust_location_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's location and scale under a Student-t model with 30 degrees of freedom."""
    return robust_location(load_scores(spark, data_dir), "score", STATE).select(
        "state", "n", "mu", "sigma"
    )
