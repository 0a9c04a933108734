"""Diagnostics and summaries of the MCMC draws from earlier model fits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodatlas.checkpoints import resolve_output_dir
from moodatlas.jobs.diagnostics import (
    PARAMETER_KEYS,
    SERIES_KEYS,
    diagnose_chains,
    summarise_draws,
)
from moodatlas.operators import autocorrelation, chains, convergence, histograms
from moodatlas.operators.density import sketched_density_curve
from moodatlas.operators.draw_summaries import (
    chain_densities,
    curves_with_intervals,
    plot_labels,
    shape_summary,
)
from moodatlas.operators.intervals import sketched_interval
from moodatlas.operators.series import (
    Series,
    SortedValues,
    pack_series,
    sort_group_values,
)
from moodatlas.plans.inputs import NEUTRAL_RANGE, NEUTRAL_SCORE
from moodatlas.sources.tables import load, table_path

# Maps each parameter in a fit's draw matrix to its column name.
MATRIX_COLUMNS = {"mu": "mu", "sigma": "sigma", "lp__": "lp"}
# Bin edges that cover the full polarity range and are finest around typical score means and spreads.
COMPARISON_BREAKS = (
    -1,
    -0.05,
    0,
    0.025,
    0.05,
    0.075,
    0.1,
    0.2,
    0.25,
    0.3,
    0.35,
    0.5,
    1,
)


def chain_diagnostics(
    spark: SparkSession,
    data_dir: str,
    param: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report each parameter's effective sample size, Monte Carlo error and scale reduction factor.

    The report and its four detail tables are written to ``output``, by default a new shared directory.
    """
    output = resolve_output_dir(spark, output, "chain-diagnostics")
    return diagnose_chains(spark, table_path(data_dir, "draws"), param, output)[
        "report"
    ]


def draw_summary(
    spark: SparkSession,
    data_dir: str,
    mass: float = 0.95,
    comparison: float | None = NEUTRAL_SCORE,
    rope: tuple[float, float] | None = NEUTRAL_RANGE,
) -> DataFrame:
    """Summarise each parameter's draws: central tendency, interval, and shares around the neutral score."""
    return summarise_draws(
        spark, table_path(data_dir, "draws"), None, mass, comparison, rope
    )


def posterior_plot_labels(
    spark: SparkSession, data_dir: str, centre: str = "mode"
) -> DataFrame:
    """Format the labels for each parameter's posterior plot, with values rounded."""
    summary = shape_summary(
        _load_pooled_draws(spark, data_dir),
        comparison=NEUTRAL_SCORE,
        rope=NEUTRAL_RANGE,
    )
    return plot_labels(summary, PARAMETER_KEYS, centre)


def draw_trace(
    spark: SparkSession, data_dir: str, param: str = "mu", chain: int | None = None
) -> DataFrame:
    """Number one parameter's draws within each chain, for trace plots."""
    param_draws = chains.select_parameter(load(spark, data_dir, "draws"), param, chain)
    return chains.trace(pack_series(param_draws, ["fit_id", "chain"]))


def draws_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each fit's chains and pivot them into one matrix with a column per parameter."""
    return chains.to_matrix(load(spark, data_dir, "draws"), ["fit_id"], MATRIX_COLUMNS)


def draws_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stacked matrices back into long format, split by chain."""
    return chains.from_matrix(draws_wide(spark, data_dir), ["fit_id"], MATRIX_COLUMNS)


def chain_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each chain at the default lags."""
    return autocorrelation.autocorrelation(_load_chains(spark, data_dir))


def chain_effective_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective sample size of each chain."""
    return autocorrelation.effective_sample_size(_load_chains(spark, data_dir))


def scale_reduction_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scale reduction factor at increasing chain lengths, to track each fit's convergence."""
    return convergence.scale_reduction_curve(
        _load_chains(spark, data_dir), PARAMETER_KEYS
    )


def chain_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's density curve and 95% interval, to check whether the chains overlap."""
    return chain_densities(_load_chains(spark, data_dir))


def posterior_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each parameter's draws, with 18 bins across its 95% highest-density interval."""
    return histograms.interval_histogram(_load_pooled_draws(spark, data_dir))


def posterior_histogram_breaks(
    spark: SparkSession, data_dir: str, breaks: Sequence[float] = COMPARISON_BREAKS
) -> DataFrame:
    """Bin each parameter's draws using the given bin edges, so that fits can be compared bin by bin."""
    return histograms.histogram(
        load(spark, data_dir, "draws"), "value", PARAMETER_KEYS, breaks
    )


def posterior_smooth_curve(
    spark: SparkSession, data_dir: str, adjust: float = 2.0
) -> DataFrame:
    """Compute each parameter's density (bandwidth scaled by ``adjust``) and the draws' 95% interval."""
    return curves_with_intervals(_load_pooled_draws(spark, data_dir), adjust=adjust)


def draw_histogram_sturges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each parameter's draws using rounded bin edges, with the bin count from Sturges' rule."""
    return histograms.sturges_histogram(
        load(spark, data_dir, "draws"), "value", PARAMETER_KEYS
    )


def approx_draw_hdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each parameter's 95% highest-density interval without sorting its draws."""
    return sketched_interval(load(spark, data_dir, "draws"), "value", PARAMETER_KEYS)


def approx_draw_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curve of each parameter's pooled draws, for plotting very long runs."""
    return sketched_density_curve(
        load(spark, data_dir, "draws"), "value", PARAMETER_KEYS
    )


def _load_chains(spark: SparkSession, data_dir: str) -> Series:
    return pack_series(load(spark, data_dir, "draws"), SERIES_KEYS)


def _load_pooled_draws(spark: SparkSession, data_dir: str) -> SortedValues:
    return sort_group_values(_load_chains(spark, data_dir), PARAMETER_KEYS)
