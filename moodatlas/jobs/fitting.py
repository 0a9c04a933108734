"""Model fitting jobs over score files: posterior sampling, diagnostics, summaries and predictive checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import INFINITY, named
from moodatlas.jobs.diagnostics import checked_report, detail_tables, read_chains
from moodatlas.operators.draw_summaries import posterior_summary
from moodatlas.operators.histograms import interval_histogram
from moodatlas.operators.model_checks import check_predictions, predictive_curves
from moodatlas.operators.moments import compute_moments
from moodatlas.operators.normal_model import posterior_draws
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.regions import select_states
from moodatlas.operators.robust_model import robust_draws
from moodatlas.operators.series import sort_group_values
from moodatlas.session import run_concurrently
from moodatlas.sources.folders import (
    Folder,
    write_tables_if_requested,
    mark_unfinished,
    write_tables,
    create_writer,
)
from moodatlas.sources.scores import read_scores

_SCORE_RANGE = (-1.0, 1.0)
_IS_MU = "param = 'mu'"
_OVERVIEW_COLUMNS = (
    "n",
    "chains",
    "draws",
    "ess",
    "mcse",
    "psrf",
    "mean",
    "median",
    "mode",
    "hdi_low",
    "hdi_high",
)


def fit_states(
    spark: SparkSession,
    scores: str,
    output: str,
    states: Sequence[str] | None = None,
    robust: bool = True,
    chains: int = 3,
    draws: int = 20_000,
    seed: int = 0,
    mass: float = 0.95,
    comparison: float | None = None,
    rope: tuple[float, float] | None = None,
) -> DataFrame:
    """Fit the Student-t or normal model to all or selected states, and report on the posterior draws.

    Draws of mu and sigma are written to ``output/draws``, and all other tables are computed from
    those files: the report, the summary, and the histogram and four diagnostic tables for mu.
    Existing or partial output is overwritten. States with fewer than three scores or zero variance
    cannot be fitted. Returns one row per fitted state and parameter.

    ``mass`` sets the credible interval for both the summary and the histogram. If ``comparison`` or
    ``rope`` is set, the written summary also includes the proportions of draws relative to that
    value or range.
    """
    if Folder(spark, scores).overlaps(Folder(spark, output)):
        raise ValueError("The scores and the output must lie apart from each other.")
    score_counts = checkpoint(
        _read_state_scores(spark, scores, states).groupBy("state", "score").count()
    )
    state_moments = compute_moments(score_counts, "score", ["state"], weight="count")
    if robust:
        draws_df = robust_draws(
            score_counts, "score", ["state"], chains, draws, seed, weight="count"
        ).drop("nu")
    else:
        draws_df = posterior_draws(state_moments, ["state"], chains, draws, seed)
    mark_unfinished(spark, output)
    create_writer(draws_df, f"{output}/draws", overwrite=True).parquet(
        f"{output}/draws"
    )

    series, keys = read_chains(spark, f"{output}/draws")

    def build_summaries() -> dict[str, DataFrame]:
        pooled_draws = sort_group_values(series, keys)
        return {
            "summary": posterior_summary(series, pooled_draws, mass, comparison, rope),
            "histogram": interval_histogram(pooled_draws.where(_IS_MU), mass),
        }

    report, summary_tables, plot_tables = run_concurrently(
        spark,
        [
            partial(checked_report, series, keys),
            build_summaries,
            partial(detail_tables, series.where(_IS_MU), keys),
        ],
    )
    tables = write_tables({"report": report, **summary_tables, **plot_tables}, output)
    return (
        tables["report"]
        .withColumnRenamed("n", "draws")
        .join(tables["summary"].drop("ess"), keys)
        .join(state_moments.select("state", "n"), "state")
        .select(*keys, *_OVERVIEW_COLUMNS)
    )


def check_models(
    spark: SparkSession,
    scores: str,
    states: Sequence[str] | None = None,
    neutral: tuple[float, float] = (-0.05, 0.05),
    draws: int = 10_000,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Fit both models to all or selected states and run posterior predictive checks.

    Returns one row per state and model, with the observed and predicted proportions of ``neutral``
    scores, the predicted proportion of out-of-range scores, and the maximum distance between the two
    distributions. States with fewer than three scores or zero variance cannot be fitted and are omitted.
    """
    dist = compute_distribution(
        _read_state_scores(spark, scores, states), "score", ["state"]
    )
    normal = posterior_draws(
        compute_moments(dist.counts, "value", ["state"], weight="weight"),
        ["state"],
        1,
        draws,
        seed,
    )
    robust = robust_draws(
        dist.counts, "value", ["state"], 1, draws, seed, weight="weight"
    )
    draws_df = normal.select("*", *named(nu=INFINITY, model="'normal'")).union(
        robust.select("*", *named(model="'robust'"))
    )
    checks = check_predictions(
        dist,
        predictive_curves(draws_df, ["state", "model"]),
        "model",
        neutral,
        _SCORE_RANGE,
    )
    return write_tables_if_requested({"checks": checks}, output)["checks"]


def _read_state_scores(
    spark: SparkSession, scores: str, states: Sequence[str] | None
) -> DataFrame:
    scores_df = read_scores(spark, scores)
    return scores_df if states is None else select_states(scores_df, states)
