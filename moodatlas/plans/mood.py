"""Post sentiment queries: text scores and their aggregates by state, county, place and day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from moodatlas.checkpoints import checkpoint, resolve_output_dir
from moodatlas.functions.numeric import round_for_ranking
from moodatlas.functions.sql import named, over
from moodatlas.functions.text import emoticon_balance
from moodatlas.functions.times import utc_date
from moodatlas.jobs.scoring import state_outlines
from moodatlas.operators.homes import (
    infer_home_states,
    mood_shifts,
    aggregate_user_states,
)
from moodatlas.operators.neighbours import local_moran, find_adjacent_pairs
from moodatlas.operators.ordering import with_positions
from moodatlas.operators.outlines import PolygonIndex
from moodatlas.operators.polarity import Lexicon, score_with
from moodatlas.operators.post_scoring import HOME_COUNTRY, filter_to_states
from moodatlas.operators.rank_tests import kruskal_wallis_test, mean_ranks
from moodatlas.operators.ranking import order_by_mean, with_colour_classes
from moodatlas.operators.zones import find_mood_zones
from moodatlas.plans.inputs import (
    STATE,
    load_posts,
    load_geotagged_posts,
    matched_posts,
    load_scored_posts,
    build_state_scorer,
)
from moodatlas.session import run_concurrently
from moodatlas.sources.boundaries import COUNTY_LEVEL, with_polygons
from moodatlas.sources.folders import write_tables
from moodatlas.sources.posts import filter_nonempty_text
from moodatlas.sources.tables import load

_MEAN_SCORE = {"n": "count(*)", "avg_sent": "avg(score)"}


def polarity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post, accounting for modifiers, negation, exclamation marks and emoticons."""
    scored = _load_lexicon(spark, data_dir).score(load_posts(spark, data_dir))
    return scored.select("post_id", "assessments", "score")


def polarity_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post as the unweighted mean polarity of its words found in the lexicon."""
    scored = _load_lexicon(spark, data_dir).plain_score(load_posts(spark, data_dir))
    return scored.select("post_id", "words", "known_words", *named(score="plain_score"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per language, the lexicon's word coverage and the number of posts with no matches."""
    return (
        _load_lexicon(spark, data_dir)
        .plain_score(filter_nonempty_text(load_posts(spark, data_dir)))
        .groupBy("lang")
        .agg(
            *named(
                n_posts="count(*)",
                words="sum(words)",
                known_words="sum(known_words)",
                posts_unknown="count_if(known_words = 0)",
            )
        )
        .select("*", *named(coverage="try_divide(known_words, words)"))
    )


def post_state_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: each domestic post with its author, time, place, state and score."""
    return load_scored_posts(spark, data_dir).select(
        "post_id", "user_id", "created_at", "place_id", "state", "score"
    )


def happiest_places(
    spark: SparkSession, data_dir: str, top: int = 3, min_posts: int = 5
) -> DataFrame:
    """Return each state's ``top`` places by mean sentiment, among those with at least ``min_posts`` posts."""
    rank_window = over(STATE, ", ".join(order_by_mean("avg_sent", "place_id")))
    return (
        load_scored_posts(spark, data_dir)
        .groupBy("state", "place_id", "place_name")
        .agg(*named(**_MEAN_SCORE))
        .where(col("n") >= min_posts)
        .select(
            "state",
            *named(place_rank=f"row_number() {rank_window}"),
            "place_id",
            "place_name",
            "n",
            "avg_sent",
        )
        .where(col("place_rank") <= top)
    )


def custom_scorer_ranking(
    spark: SparkSession,
    data_dir: str,
    scorer: Callable[[Column], Column] = emoticon_balance,
) -> DataFrame:
    """Compute mean sentiment per state using ``scorer`` instead of the lexicon."""
    return (
        score_with(filter_to_states(matched_posts(spark, data_dir)), scorer)
        .groupBy("state")
        .agg(
            *named(
                n="count(*)", n_nonzero="count_if(score != 0)", avg_sent="avg(score)"
            )
        )
    )


def state_word_drivers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the words with the largest positive and negative contributions to each state's sentiment."""
    scorer = build_state_scorer(spark, data_dir)
    rank_window = over(["state", "side"], "abs(contribution) DESC, word")
    return (
        scorer.lexicon.occurrences(scorer.place(load_geotagged_posts(spark, data_dir)))
        .where("polarity != 0")
        .groupBy("state", "word", "polarity")
        .agg(*named(occurrences="count(*)"))
        .select(
            "*",
            *named(
                side="if(polarity > 0, 'positive', 'negative')",
                contribution="occurrences * polarity",
            ),
        )
        .select(
            "state",
            "side",
            *named(word_rank=f"row_number() {rank_window}"),
            "word",
            "occurrences",
            "contribution",
        )
        .where(col("word_rank") <= top)
    )


def scorer_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states three ways: by rule-based score, by plain mean polarity, and using assessed posts only."""
    scorer = build_state_scorer(spark, data_dir)
    state_stats = (
        scorer.lexicon.plain_score(scorer.score(load_geotagged_posts(spark, data_dir)))
        .groupBy("state")
        .agg(
            *named(
                n="count(*)",
                n_assessed="count_if(assessments > 0)",
                avg_rules="avg(score)",
                avg_plain="avg(plain_score)",
                avg_assessed="avg(if(assessments > 0, score, NULL))",
            )
        )
    )
    return with_positions(
        state_stats,
        rank_rules=order_by_mean("avg_rules", "state"),
        rank_plain=order_by_mean("avg_plain", "state"),
        rank_assessed=order_by_mean("avg_assessed", "state"),
    )


def author_weighted_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states with authors weighted equally, so that no high-volume account dominates a state's mean."""
    state_stats = (
        load_scored_posts(spark, data_dir)
        .groupBy("state", "user_id")
        .agg(*named(posts="count(*)", total="sum(score)"))
        .groupBy("state")
        .agg(
            *named(
                n="sum(posts)",
                authors="count(*)",
                avg_sent="sum(total) / sum(posts)",
                author_avg="avg(total / posts)",
                top_author_share="max(posts) / sum(posts)",
            )
        )
    )
    return with_positions(state_stats, author_rank=order_by_mean("author_avg", "state"))


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's highest- and lowest-scoring post, for spot-checking the scorer."""

    def first_post_by(sort_expr: str) -> str:
        return f"min(struct({sort_expr}, post_id, received_at, score, text))"

    fields = [
        (extreme, field)
        for extreme in ("best", "worst")
        for field in ("post_id", "score", "text")
    ]
    return (
        load_scored_posts(spark, data_dir)
        .select("*", *named(rounded=round_for_ranking("score")))
        .groupBy("state")
        .agg(*named(best=first_post_by("-rounded"), worst=first_post_by("rounded")))
        .select(
            "state",
            *named(
                **{
                    f"{extreme}_{field}": f"{extreme}.{field}"
                    for extreme, field in fields
                }
            ),
        )
    )


def daily_state_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test per UTC day to check whether differences between states persist."""
    dated_scores = load_scored_posts(spark, data_dir).select(
        "state",
        *named(post_date=utc_date("created_at"), score=round_for_ranking("score")),
    )
    test_results = kruskal_wallis_test(
        mean_ranks(dated_scores, "score", "state", ["post_date"]), ["post_date"]
    )
    return test_results.select(
        "post_date", "n", *named(states="groups"), "statistic", "p_value"
    )


def polygon_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states using boundary polygons instead of the gazetteer, taking state codes from their aliases."""
    boundaries = load(spark, data_dir, "boundaries")
    codes = (
        boundaries.selectExpr(
            "feature_id", "posexplode(split(varname_1, '[|]')) AS (place, code)"
        )
        .join(load(spark, data_dir, "state_codes"), "code", "left_semi")
        .groupBy("feature_id")
        .agg(*named(code="min_by(code, place)"))
    )
    state_stats = (
        _mood_by_feature(spark, data_dir, state_outlines(with_polygons(boundaries)))
        .join(
            boundaries.select("feature_id", *named(state="upper(name_1)")), "feature_id"
        )
        .join(codes, "feature_id", "left")
        .select("feature_id", "state", "code", "n", "avg_sent")
    )
    return with_positions(
        state_stats, happy_rank=order_by_mean("avg_sent", "state", "feature_id")
    )


def county_sentiment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county choropleth data: post count, mean score and colour class for every county."""
    counties = load(spark, data_dir, "boundaries").where(f"adm_level = {COUNTY_LEVEL}")
    county_stats = _mood_by_feature(
        spark, data_dir, PolygonIndex(with_polygons(counties), ["feature_id"])
    )
    classified = with_colour_classes(
        checkpoint(county_stats), round_for_ranking("avg_sent")
    )
    return counties.join(classified, "feature_id", "left").select(
        "feature_id",
        "name_1",
        "name_2",
        *named(n="coalesce(n, 0)"),
        "avg_sent",
        "map_class",
    )


def geographic_influence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure spatial autocorrelation (local Moran's I) of mean scores between adjacent counties.

    The result and the ``neighbours`` table are written under ``output``, by default a new shared directory.
    """
    counties = checkpoint(
        with_polygons(
            load(spark, data_dir, "boundaries").where(f"adm_level = {COUNTY_LEVEL}")
        )
    )
    adjacent_pairs, county_stats = run_concurrently(
        spark,
        [
            lambda: checkpoint(find_adjacent_pairs(counties)),
            lambda: checkpoint(
                _mood_by_feature(
                    spark, data_dir, PolygonIndex(counties, ["feature_id"])
                )
            ),
        ],
    )
    all_county_stats = (
        counties.select("feature_id")
        .join(county_stats, "feature_id", "left")
        .fillna(0, "n")
    )
    tables = {
        "influence": local_moran(all_county_stats, adjacent_pairs, "avg_sent"),
        "neighbours": adjacent_pairs,
    }
    return write_tables(
        tables, resolve_output_dir(spark, output, "geographic-influence")
    )["influence"]


def place_zones(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Find zones, regardless of borders, where sentiment is clearly above or below the national level."""
    places = load(spark, data_dir, "places").where(col("cc") == HOME_COUNTRY)
    return find_mood_zones(places, load_scored_posts(spark, data_dir), radius_km)


def home_and_away(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how the same authors' sentiment changes when they post outside their home state.

    The result and the authors' ``homes`` table are written under ``output``, by default a new shared directory.
    """
    user_states = checkpoint(aggregate_user_states(load_scored_posts(spark, data_dir)))
    home_states = checkpoint(infer_home_states(user_states))
    tables = {"shifts": mood_shifts(user_states, home_states), "homes": home_states}
    return write_tables(tables, resolve_output_dir(spark, output, "home-and-away"))[
        "shifts"
    ]


def _mood_by_feature(
    spark: SparkSession, data_dir: str, outlines: PolygonIndex
) -> DataFrame:
    located_posts = outlines.locate(load_geotagged_posts(spark, data_dir)).where(
        "feature_id IS NOT NULL"
    )
    return (
        _load_lexicon(spark, data_dir)
        .score(located_posts)
        .groupBy("feature_id")
        .agg(*named(**_MEAN_SCORE))
    )


def _load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(load(spark, data_dir, "lexicon"))
