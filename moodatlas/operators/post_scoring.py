"""Reverse geocode posts to states and score the sentiment of their text."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from moodatlas.operators.nearest_place import Gazetteer
from moodatlas.operators.polarity import Lexicon
from moodatlas.session import run_concurrently

HOME_COUNTRY = "US"


def filter_to_states(matched_df: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Keep posts whose nearest place is in a state of ``country`` and add the uppercase ``state`` name.

    The country filter runs after matching against all places, so foreign posts are not snapped to
    the nearest state.
    """
    domestic_df = matched_df.where((col("cc") == country) & col("admin1").isNotNull())
    return domestic_df.withColumn("state", upper("admin1"))


class StateScorer:
    """Geocode and score posts with a gazetteer and lexicon built once and reused across batches."""

    def __init__(
        self,
        places: DataFrame,
        lexicon: DataFrame,
        country: str = HOME_COUNTRY,
        store: str | None = None,
    ):
        self._country = country
        self.gazetteer, self.lexicon = run_concurrently(
            places.sparkSession,
            [partial(Gazetteer, places, store=store), partial(Lexicon, lexicon)],
        )

    def place(self, posts_df: DataFrame) -> DataFrame:
        """Add the nearest place and ``state`` from ``lat`` and ``lon``, dropping posts outside a state."""
        return filter_to_states(self.gazetteer.match(posts_df), self._country)

    def score(self, posts_df: DataFrame) -> DataFrame:
        """Apply :meth:`place`, then add ``assessments`` and ``score`` for each remaining ``text``."""
        return self.lexicon.score(self.place(posts_df))
