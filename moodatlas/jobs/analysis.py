"""Analysis jobs over score files: state rankings, significance tests, correlations and mean estimates.

Each job returns its tables keyed by name and writes them under ``output`` if it is set.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, upper

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import double, named
from moodatlas.operators import normal_model, regions, score_checks
from moodatlas.operators.correlation import correlations
from moodatlas.operators.imputation import impute_summary
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.moments import compute_moments
from moodatlas.operators.ordering import filter_valid_rows
from moodatlas.operators.rank_tests import (
    kruskal_wallis_test,
    mean_ranks,
    pairwise_rank_test,
)
from moodatlas.operators.robust_model import robust_posterior
from moodatlas.operators.sampling import explode_counts, sample_rows
from moodatlas.session import run_concurrently
from moodatlas.sources.factors import read_factors
from moodatlas.sources.folders import write_tables_if_requested, write_tables
from moodatlas.sources.scores import read_scores
from moodatlas.sources.state_codes import read_state_codes

Tables = dict[str, DataFrame]

_SAMPLE_COLUMN_RENAMES = {"mean": "sample_mean", "sd": "sample_sd"}


def rank_states(spark: SparkSession, scores: str, output: str | None = None) -> Tables:
    """Profile the score files and rank the states.

    Returns the ``ranking``, ``bar_chart``, ``states`` and ``score_summary`` tables.
    """
    return write_tables_if_requested(
        _ranking_tables(_count_scores(read_scores(spark, scores))), output
    )


def map_states(
    spark: SparkSession,
    scores: str,
    codes: str | None = None,
    output: str | None = None,
) -> Tables:
    """Build the state choropleth table with value, code, colour class and hover text."""
    state_moments = compute_moments(read_scores(spark, scores), "score", ["state"])
    return write_tables_if_requested(
        _map_tables(state_moments, read_state_codes(spark, codes)), output
    )


def correlate_factors(
    spark: SparkSession,
    scores: str,
    factors: str,
    codes: str | None = None,
    output: str | None = None,
    seed: int = 0,
) -> Tables:
    """Correlate sentiment with living conditions, imputing missing values.

    Returns the ``correlations`` and ``completed_states`` tables.
    """
    state_moments = compute_moments(read_scores(spark, scores), "score", ["state"])
    lookup_tables = read_state_codes(spark, codes), read_factors(spark, factors)
    return write_tables_if_requested(
        _correlation_tables(state_moments, *lookup_tables, seed), output
    )


def compare_states(
    spark: SparkSession,
    scores: str,
    pattern: str = "",
    output: str | None = None,
    state: str | None = None,
) -> Tables:
    """Test for differences between states with Kruskal-Wallis and pairwise rank tests.

    Returns the ``rank_test``, ``all_pairs`` and ``chosen_pairs`` tables. A pair is included in
    ``chosen_pairs`` if its ``A-B`` label matches the regex ``pattern`` and, when ``state`` is set,
    one of its two states has exactly that name. Both filters are case-insensitive.
    """
    ranks = mean_ranks(read_scores(spark, scores), "score", "state")
    return write_tables_if_requested(_difference_tables(ranks, pattern, state), output)


def estimate_means(
    spark: SparkSession,
    scores: str,
    state: str | None = None,
    mass: float = 0.95,
    output: str | None = None,
) -> Tables:
    """Estimate the mean score of each state, or a single state, under the normal model.

    Returns the ``posterior`` table.
    """
    state_moments = compute_moments(
        _filter_by_state(read_scores(spark, scores), state), "score", ["state"]
    )
    return write_tables_if_requested(_posterior_tables(state_moments, mass), output)


def estimate_robust_means(
    spark: SparkSession,
    scores: str,
    state: str | None = None,
    mass: float = 0.95,
    output: str | None = None,
) -> Tables:
    """Estimate the robust mean score of each state, or a single state, under the Student-t model.

    Returns the ``posterior`` table.
    """
    score_counts = _count_scores(_filter_by_state(read_scores(spark, scores), state))
    estimates = robust_posterior(score_counts, "score", ["state"], mass, weight="lines")
    posterior = estimates.drop("min_value", "max_value").withColumnsRenamed(
        _SAMPLE_COLUMN_RENAMES
    )
    return write_tables_if_requested({"posterior": posterior}, output)


def estimate_national_mean(
    spark: SparkSession,
    scores: str,
    sample_size: int = 40_000,
    seed: int = 0,
    output: str | None = None,
) -> Tables:
    """Estimate the national mean score from a random sample of rows.

    Returns the ``posterior`` table.
    """
    score_counts, metrics = checkpoint_with_metrics(
        filter_valid_rows(read_scores(spark, scores), "score", ["state"])
        .groupBy("score")
        .count(),
        total="coalesce(sum(count), 0)",
        mean="sum(count * score) / sum(count)",
    )
    exploded_df = explode_counts(score_counts, "count")
    sample_df = sample_rows(
        exploded_df, ["score", "copy"], sample_size, seed, metrics["total"]
    )
    posterior = normal_model.with_posterior_estimates(
        compute_moments(sample_df, "score")
    ).select(
        *named(
            n_total=f"{metrics['total']}L",
            full_mean=double(metrics["mean"]),
            n_sample="n",
            sample_mean="mean",
            sample_sd="sd",
        ),
        "mu_mode",
        "hdi_low",
        "hdi_high",
    )
    return write_tables_if_requested({"posterior": posterior}, output)


def analysis_report(
    spark: SparkSession,
    scores: str,
    factors: str,
    output: str,
    codes: str | None = None,
    pattern: str = "",
    seed: int = 0,
) -> DataFrame:
    """Run the full analysis with a single scan of the score files and write all result tables.

    Returns an overview with one row per state, built from the written tables.
    """
    score_counts = _count_scores(read_scores(spark, scores))
    codes_df = read_state_codes(spark, codes)
    state_moments = checkpoint(
        compute_moments(score_counts, "score", ["state"], weight="lines")
    )
    results = run_concurrently(
        spark,
        [
            partial(_ranking_tables, score_counts),
            partial(_map_tables, state_moments, codes_df),
            lambda: _correlation_tables(
                state_moments, codes_df, read_factors(spark, factors), seed
            ),
            lambda: _difference_tables(
                mean_ranks(score_counts, "score", "state", weight="lines"), pattern
            ),
            partial(_posterior_tables, state_moments),
        ],
    )
    tables = write_tables(
        {name: df for result in results for name, df in result.items()}, output
    )
    difference_counts = (
        tables["all_pairs"]
        .where("differs")
        .select(*named(state="explode(array(state_a, state_b))"))
        .groupBy("state")
        .count()
    )
    return (
        tables["posterior"]
        .join(tables["ranking"].drop("n"), "state")
        .join(tables["map"], expr("region = lower(state)"))
        .join(difference_counts, "state", "left")
        .select(
            "state",
            "code",
            "n",
            "avg_sent",
            "happy_rank",
            "map_class",
            *named(differs_from="int(coalesce(count, 0))"),
            "hdi_low",
            "hdi_high",
        )
    )


def _count_scores(scores_df: DataFrame) -> DataFrame:
    """Count rows per state and score, and checkpoint the counts so that the files are read only once."""
    return checkpoint(scores_df.groupBy("state", "score").agg(*named(lines="count(*)")))


def _filter_by_state(scores: DataFrame, state: str | None) -> DataFrame:
    return scores if state is None else regions.select_states(scores, [state])


def _ranking_tables(tally: DataFrame) -> Tables:
    ranking = regions.state_ranking(tally, weight="lines")
    return {
        "ranking": ranking,
        "bar_chart": regions.build_bar_chart_table(ranking, "state", "avg_sent"),
        "states": ranking.select("state", "n").orderBy("n", "state"),
        "score_summary": score_checks.profile_scores(tally, weight="lines"),
    }


def _map_tables(states: DataFrame, codes: DataFrame) -> Tables:
    region_values = regions.with_state_codes(states, codes).select(
        *named(region="lower(state)", value="mean"), "code"
    )
    return {"map": regions.build_choropleth_table(region_values)}


def _correlation_tables(
    states: DataFrame, codes: DataFrame, factors: DataFrame, seed: int
) -> Tables:
    factor_cols = [
        name for name, dtype in factors.dtypes if name != "code" and dtype != "string"
    ]
    state_means = states.select("state", "n", *named(avg_sent="mean"))
    observed_df = checkpoint(
        regions.with_factors(state_means, codes, factors.select("code", *factor_cols))
    )
    imputed_df = impute_summary(
        observed_df, "state", factor_cols, ["avg_sent", "n"], seed=seed
    )
    observed_corr = correlations(observed_df, ["avg_sent", *factor_cols])
    imputed_corr = correlations(imputed_df, ["avg_sent", *factor_cols]).drop("n")
    joined_corr = observed_corr.withColumnsRenamed(
        {"n": "n_observed", "r": "r_observed"}
    ).join(imputed_corr, ["var_a", "var_b"])
    return {
        "correlations": with_scalar_columns(
            joined_corr, observed_df.agg(*named(n_states="count(*)"))
        ).select(
            "var_a",
            "var_b",
            "n_states",
            "n_observed",
            "r_observed",
            *named(r="if(n_observed = n_states, r_observed, r)"),
        ),
        "completed_states": imputed_df,
    }


def _difference_tables(
    ranks: DataFrame, pattern: str, state: str | None = None
) -> Tables:
    ranks = checkpoint(ranks)
    rank_test = kruskal_wallis_test(ranks).withColumnRenamed("groups", "states")
    pairs = pairwise_rank_test(ranks, "state").select(
        "state_a",
        "state_b",
        *named(pair="concat(state_a, '-', state_b)"),
        "obs_dif",
        "critical_dif",
        "differs",
    )
    filtered_pairs = pairs.where(col("pair").rlike(f"(?iu){pattern}"))
    if state is not None:
        filtered_pairs = filtered_pairs.where(
            upper(lit(state)).isin(col("state_a"), col("state_b"))
        )
    return {
        "rank_test": rank_test,
        "all_pairs": pairs,
        "chosen_pairs": with_scalar_columns(
            filtered_pairs, rank_test.select("statistic", "df", "p_value")
        ),
    }


def _posterior_tables(states: DataFrame, mass: float = 0.95) -> Tables:
    estimates = normal_model.with_posterior_estimates(
        states.drop("min_value", "max_value"), mass
    )
    return {"posterior": estimates.withColumnsRenamed(_SAMPLE_COLUMN_RENAMES)}
