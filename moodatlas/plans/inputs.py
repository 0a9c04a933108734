"""Input loaders and defaults shared by several analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from moodatlas.operators.moments import compute_moments
from moodatlas.operators.nearest_place import Gazetteer
from moodatlas.operators.ordering import filter_valid_rows
from moodatlas.operators.post_scoring import StateScorer
from moodatlas.session import ensure_parallelism
from moodatlas.sources.posts import filter_geotagged
from moodatlas.sources.tables import load

STATE = ("state",)
# A score of zero is neutral; scores within the range are practically equivalent to neutral.
NEUTRAL_SCORE = 0.0
NEUTRAL_RANGE = (-0.05, 0.05)
# Default states for single-state analyses: one large and one small.
EXAMPLE_STATES = ("New Tarvessa", "South Orvane")


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows of ``scores`` with the state upper-cased."""
    return load(spark, data_dir, "scores").withColumn("state", upper("state"))


def load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`load_scores` that have a state and a finite score."""
    return filter_valid_rows(load_scores(spark, data_dir), "score", STATE)


def load_score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments of each state's valid scores."""
    return compute_moments(load_scores(spark, data_dir), "score", STATE)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows of ``posts``, without deduplication."""
    return ensure_parallelism(load(spark, data_dir, "posts"))


def load_geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of ``posts`` that have text and coordinates, without deduplication."""
    return filter_geotagged(load_posts(spark, data_dir))


def matched_posts(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0
) -> DataFrame:
    """Return the geotagged posts with their nearest place, in any country."""
    gazetteer = Gazetteer(load(spark, data_dir, "places"), tolerance)
    return gazetteer.match(load_geotagged_posts(spark, data_dir))


def build_state_scorer(spark: SparkSession, data_dir: str) -> StateScorer:
    """Build a scorer from the gazetteer and lexicon in ``data_dir``."""
    return StateScorer(
        load(spark, data_dir, "places"), load(spark, data_dir, "lexicon")
    )


def load_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geotagged posts matched to a state, with their place, state and score."""
    return build_state_scorer(spark, data_dir).score(
        load_geotagged_posts(spark, data_dir)
    )
