"""Statistical comparisons between states: omnibus tests, pairwise tests and ranking stability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, upper

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import named, over
from moodatlas.operators import anova, rank_tests
from moodatlas.operators.bootstrap import bootstrap_means
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.ranking import order_by_mean, with_midranks
from moodatlas.operators.regions import with_happy_rank
from moodatlas.operators.sampling import sample_per_group, sample_rows
from moodatlas.plans.inputs import (
    STATE,
    load_scores,
    load_score_moments,
    load_valid_scores,
)
from moodatlas.sources.tables import load


def score_midranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scores globally, assigning ties their average rank."""
    return with_midranks(load_valid_scores(spark, data_dir), "score").drop("score")


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test for any difference in scores between states."""
    return rank_tests.kruskal_wallis_test(
        _mean_ranks(spark, data_dir)
    ).withColumnRenamed("groups", "states")


def kruskal_pairwise(
    spark: SparkSession, data_dir: str, alpha: float = 0.05
) -> DataFrame:
    """Test each pair of states for a difference in mean rank, at family-wise error rate ``alpha``."""
    return rank_tests.pairwise_rank_test(_mean_ranks(spark, data_dir), "state", alpha)


def exact_state_pairs(
    spark: SparkSession, data_dir: str, state: str = "Velmora", alpha: float = 0.05
) -> DataFrame:
    """Compare ``state`` (full name, case-insensitive) with every other state by mean rank."""
    pairs = rank_tests.rank_test_against(
        _mean_ranks(spark, data_dir), "state", upper(lit(state)), alpha
    )
    return pairs.select(
        *named(state="state_a", other_state="state_b", n="n_a", other_n="n_b"),
        *named(mean_rank="mean_rank_a", other_mean_rank="mean_rank_b"),
        "obs_dif",
        "critical_dif",
        "differs",
    )


def approx_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the states' mean ranks and the Kruskal-Wallis statistic without ranking every score."""
    ranks = checkpoint(
        rank_tests.approx_mean_ranks(load_scores(spark, data_dir), "score", "state")
    )
    statistic = rank_tests.kruskal_wallis_test(ranks).select("statistic")
    return with_scalar_columns(ranks.select("state", "n", "mean_rank"), statistic)


def one_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA F-test for differences in mean score between states."""
    return anova.f_test(load_score_moments(spark, data_dir))


def tukey_pairwise(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Run Tukey's test on all pairs of state means, with simultaneous intervals and adjusted p-values."""
    return anova.tukey_test(load_score_moments(spark, data_dir), "state", level)


def partial_pooled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink state means toward the overall mean, so that small samples do not rank first by chance."""
    pooled = anova.partially_pooled_means(load_score_moments(spark, data_dir), "state")
    return pooled.withColumnRenamed("mean", "avg_sent")


def sample_scores(
    spark: SparkSession, data_dir: str, size: int = 40_000, seed: int = 0
) -> DataFrame:
    """Draw a simple random sample of exactly ``size`` rows."""
    return sample_rows(load(spark, data_dir, "scores"), ["score_id"], size, seed)


def balanced_state_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample the same number of scores from each state, for analyses sensitive to unequal group sizes."""
    return sample_per_group(
        load_valid_scores(spark, data_dir), ["score_id"], STATE, size, seed
    )


def bootstrap_moments(
    spark: SparkSession, data_dir: str, replicates: int = 100, seed: int = 0
) -> DataFrame:
    """Bootstrap each state's scores and return the mean and standard error of each replicate."""
    return bootstrap_means(
        compute_distribution(load_scores(spark, data_dir), "score", STATE),
        replicates,
        seed,
    )


def bootstrap_rank_stability(
    spark: SparkSession, data_dir: str, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Return each state's rank with its 95% bootstrap percentile interval."""
    distribution = compute_distribution(load_scores(spark, data_dir), "score", STATE)
    tail_index = max(replicates // 40, 1)
    rank_window = over(["replicate"], ", ".join(order_by_mean("boot_mean", "state")))
    rank_intervals = (
        bootstrap_means(distribution, replicates, seed)
        .select("state", *named(place=f"row_number() {rank_window}"))
        .groupBy("state")
        .agg(*named(places="sort_array(collect_list(place))"))
        .select(
            "state",
            *named(
                rank_low=f"element_at(places, {tail_index})",
                rank_high=f"element_at(places, -{tail_index})",
            ),
        )
    )
    means = distribution.counts.groupBy("state").agg(
        *named(n="sum(weight)", avg_sent="sum(weight * value) / sum(weight)")
    )
    return with_happy_rank(means).join(rank_intervals, "state")


def _mean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_tests.mean_ranks(load_scores(spark, data_dir), "score", "state")
