"""Jobs that score and geocode posts."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named
from moodatlas.operators.outlines import PolygonIndex
from moodatlas.operators.post_scoring import HOME_COUNTRY, StateScorer
from moodatlas.operators.regions import with_state_codes, with_happy_rank
from moodatlas.session import ensure_parallelism
from moodatlas.sources.boundaries import STATE_LEVEL, read_boundaries
from moodatlas.sources.folders import (
    Folder,
    write_tables_if_requested,
    fingerprint,
    create_writer,
)
from moodatlas.sources.lexicon import read_lexicon
from moodatlas.sources.places import read_places
from moodatlas.sources.posts import (
    read_post_lines,
    split_valid_posts,
    parse_valid_posts,
    filter_valid_coordinates,
)
from moodatlas.sources.scores import (
    read_score_csv,
    read_score_metadata,
    write_score_csv,
)
from moodatlas.sources.state_codes import read_state_codes
from moodatlas.sources.tables import read_table


def score_posts(
    spark: SparkSession,
    posts: str,
    places: str,
    lexicon: str,
    output: str,
    quarantine: str | None = None,
    country: str = HOME_COUNTRY,
    resume: bool = False,
    strict: bool = False,
    tiling: str | None = None,
) -> DataFrame:
    """Score JSON Lines post files and write the state,score CSV files used by the analysis.

    Invalid lines are skipped, and written to ``quarantine`` if it is set. Existing or partial output
    is overwritten; with ``resume``, complete output built from the same input files is reused.
    With ``strict``, any malformed line fails the run before anything is written. ``tiling`` is a directory
    that caches the prepared gazetteer between runs. Returns the scores read back from ``output``.
    """
    folders = [
        Folder(spark, path)
        for path in (posts, places, lexicon, output, quarantine, tiling)
        if path
    ]
    if any(a.overlaps(b) for a, b in itertools.combinations(folders, 2)):
        raise ValueError(
            "The inputs and the folders to write must lie apart from each other."
        )
    input_fingerprint = f"{country}-{fingerprint(spark, posts, places, lexicon)}"
    if not (
        resume
        and (read_score_metadata(spark, output) or {}).get("origin")
        == input_fingerprint
    ):
        lines_df = read_post_lines(spark, posts)
        valid_df, rejected_df = (
            split_valid_posts(lines_df, strict)
            if strict or quarantine
            else (parse_valid_posts(lines_df), None)
        )
        if quarantine:
            create_writer(rejected_df, quarantine, overwrite=True).parquet(quarantine)
        scores_df = read_scorer(spark, places, lexicon, country, tiling).score(valid_df)
        write_score_csv(scores_df, output, overwrite=True, origin=input_fingerprint)
    return read_score_csv(spark, output)


def happiest_states(
    spark: SparkSession,
    posts: str,
    places: str,
    lexicon: str,
    scores: str,
    codes: str | None = None,
) -> DataFrame:
    """Write post scores to the ``scores`` directory, then rank the states by average score.

    A restarted run reuses complete output and recomputes the scores otherwise.
    """
    state_stats_df = (
        score_posts(spark, posts, places, lexicon, scores, resume=True)
        .groupBy("state")
        .agg(*named(n="count(*)", avg_sent="avg(score)"))
    )
    ranked_df = with_happy_rank(
        with_state_codes(state_stats_df, read_state_codes(spark, codes))
    )
    return ranked_df.select("state", "code", "n", "avg_sent", "happy_rank")


def geocode_by_outline(
    spark: SparkSession, posts: str, boundaries: str | None, output: str | None = None
) -> DataFrame:
    """Assign each decoded post to the state whose polygon contains it, or null if there is none."""
    state_index = state_outlines(read_boundaries(spark, boundaries))
    geocoded_df = state_index.locate(
        filter_valid_coordinates(ensure_parallelism(read_table(spark, posts, "posts")))
    ).select(
        "post_id",
        "lon",
        "lat",
        "feature_id",
        *named(state="name_1", aliases="varname_1"),
    )
    return write_tables_if_requested({"located_posts": geocoded_df}, output)[
        "located_posts"
    ]


def state_outlines(features: DataFrame) -> PolygonIndex:
    """Build a polygon index of the state-level features. Overlaps resolve to the name that sorts first."""
    states_df = features.where(f"adm_level = {STATE_LEVEL}")
    return PolygonIndex(states_df, ["name_1", "feature_id", "varname_1"])


def read_scorer(
    spark: SparkSession,
    places: str,
    lexicon: str,
    country: str = HOME_COUNTRY,
    tiling: str | None = None,
) -> StateScorer:
    """Build a scorer from gazetteer and lexicon files.

    If ``tiling`` is set, the gazetteer's cells are cached there, keyed by the fingerprint of its files.
    """
    cache_path = tiling and f"{tiling}/{fingerprint(spark, places)}"
    return StateScorer(
        read_places(spark, places), read_lexicon(spark, lexicon), country, cache_path
    )
