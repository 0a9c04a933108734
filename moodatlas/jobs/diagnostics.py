"""Jobs that compute convergence diagnostics and posterior summaries from sampler output."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.operators.autocorrelation import autocorrelation
from moodatlas.operators.chains import select_parameter, trace
from moodatlas.operators.convergence import scale_reduction_curve
from moodatlas.operators.draw_summaries import (
    chain_densities,
    convergence_report,
    posterior_summary,
)
from moodatlas.operators.series import Series, pack_series, sort_group_values
from moodatlas.session import run_concurrently
from moodatlas.sources.draws import read_draws
from moodatlas.sources.folders import write_tables_if_requested

PARAMETER_KEYS = ("fit_id", "param")
SERIES_KEYS = (*PARAMETER_KEYS, "chain")

_log = logging.getLogger(__name__)


def diagnose_chains(
    spark: SparkSession, draws: str, param: str | None = None, output: str | None = None
) -> dict[str, DataFrame]:
    """Compute convergence diagnostics for all parameters, or a single parameter, in every fit.

    Returns the ``report`` table and the data for the four standard plots: ``trace``,
    ``autocorrelation``, ``scale_reduction`` and ``chain_density``. The draws may be in long format
    or wide format (one column per parameter).
    """
    chains, param_keys = read_chains(spark, draws, param)
    chains = chains.placed_once()
    report, plot_tables = run_concurrently(
        spark,
        [
            partial(checked_report, chains, param_keys),
            partial(detail_tables, chains, param_keys),
        ],
    )
    return write_tables_if_requested({"report": report, **plot_tables}, output)


def summarise_draws(
    spark: SparkSession,
    draws: str,
    param: str | None = None,
    mass: float = 0.95,
    comparison: float | None = None,
    rope: tuple[float, float] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Summarise each parameter's draws: point estimates, credible interval and threshold probabilities."""
    chains, param_keys = read_chains(spark, draws, param)
    summary = posterior_summary(
        chains, sort_group_values(chains, param_keys), mass, comparison, rope
    )
    return write_tables_if_requested({"summary": summary}, output)["summary"]


def read_chains(
    spark: SparkSession, path: str, param: str | None = None
) -> tuple[Series, list[str]]:
    """Return saved draws packed into one series per chain, and the key columns of a fit's parameter."""
    draws_df, param_keys = read_draws(spark, path)
    filtered_df = draws_df if param is None else select_parameter(draws_df, param)
    return pack_series(filtered_df, [*param_keys, "chain"]), param_keys


def checked_report(chains: Series, parameter: Sequence[str]) -> DataFrame:
    """Build the convergence report. If scale reduction (PSRF) is undefined, warn and leave it null."""
    report, metrics = checkpoint_with_metrics(
        convergence_report(chains, parameter),
        undefined="count_if(psrf IS NULL)",
        total="count(*)",
    )
    if metrics["undefined"]:
        _log.warning(
            "Scale reduction is undefined for %(undefined)d of %(total)d parameters: they have one"
            " chain, a very short chain or no variation within chains.",
            metrics,
        )
    return report


def detail_tables(chains: Series, parameter: Sequence[str]) -> dict[str, DataFrame]:
    """Build the tables for the four standard diagnostic plots."""
    builders = {
        "trace": partial(trace, chains),
        "autocorrelation": partial(autocorrelation, chains),
        "scale_reduction": partial(scale_reduction_curve, chains, parameter),
        "chain_density": partial(chain_densities, chains),
    }
    return dict(
        zip(
            builders,
            run_concurrently(chains.blocks.sparkSession, list(builders.values())),
        )
    )
