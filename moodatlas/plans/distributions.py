"""Score distributions, overall and per state. State names are matched case-insensitively."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators import density, score_checks
from moodatlas.operators.histograms import histogram
from moodatlas.operators.intervals import highest_density_intervals
from moodatlas.operators.moments import threshold_shares
from moodatlas.operators.ordering import Distribution, compute_distribution
from moodatlas.operators.quantiles import describe, approx_percentiles
from moodatlas.operators.ranking import with_label_index
from moodatlas.plans.inputs import (
    NEUTRAL_RANGE,
    NEUTRAL_SCORE,
    STATE,
    load_scores,
    load_score_moments,
)
from moodatlas.sources.tables import load


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scores: row count, state count, missing values and the exact six-number summary."""
    return score_checks.profile_scores(load_scores(spark, data_dir))


def states_with_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states that have missing scores, to help trace upstream data issues."""
    return score_checks.count_missing_by_state(load_scores(spark, data_dir))


def state_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scores' state labels against the reference table: known, unknown or absent."""
    return score_checks.check_state_labels(
        load(spark, data_dir, "scores"), load(spark, data_dir, "state_codes")
    )


def encode_state_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each row's state in alphabetical order, for statistical tests and models."""
    return with_label_index(
        load_scores(spark, data_dir).drop("score"), "state", "state_level"
    )


def state_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model inputs for every state: count, mean, standard deviation and range."""
    return load_score_moments(spark, data_dir).withColumnsRenamed(
        {"min_value": "min_score", "max_value": "max_score"}
    )


def state_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of each state's scores, regardless of group size."""
    return describe(_distribution_by_state(spark, data_dir)).select(
        "state", "n", "q1", "median", "q3"
    )


def approx_state_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five quantiles of each state's scores in one pass, with at most 0.05% rank error."""
    return approx_percentiles(
        load_scores(spark, data_dir), "score", STATE, (5, 25, 50, 75, 95)
    )


def state_rope_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each state's scores that are positive, and below, in and above the neutral range."""
    return threshold_shares(
        load_scores(spark, data_dir),
        "score",
        STATE,
        comparison=NEUTRAL_SCORE,
        rope=NEUTRAL_RANGE,
    )


def state_score_hdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50% and 95% highest-density intervals of each state's scores."""
    return highest_density_intervals(
        _distribution_by_state(spark, data_dir), (0.5, 0.95)
    )


def state_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's scores in twenty fixed bins from -1 to 1, excluding out-of-range scores."""
    breaks = [i / 10 for i in range(-10, 11)]
    in_range = load_scores(spark, data_dir).where("score BETWEEN -1 AND 1")
    return histogram(in_range, "score", STATE, breaks).drop("n_outside")


def state_density_curve(
    spark: SparkSession, data_dir: str, adjust: float = 2.0
) -> DataFrame:
    """Estimate the kernel density of each state's scores, scaling the default bandwidth by ``adjust``."""
    return density.density_curve(_distribution_by_state(spark, data_dir), adjust).drop(
        "n"
    )


def state_density_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mode of each state's scores as the peak of their kernel density."""
    return density.density_mode(_distribution_by_state(spark, data_dir)).select(
        "state", "n", "bandwidth", "mode", "peak_density"
    )


def _distribution_by_state(spark: SparkSession, data_dir: str) -> Distribution:
    return compute_distribution(load_scores(spark, data_dir), "score", STATE)
