"""Reverse geocoding of posts by nearest place and by point-in-polygon lookup, with quality audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import named
from moodatlas.jobs.scoring import geocode_by_outline, state_outlines
from moodatlas.operators.outlines import ring_extents
from moodatlas.operators.post_scoring import HOME_COUNTRY, filter_to_states
from moodatlas.plans.inputs import matched_posts
from moodatlas.session import run_concurrently
from moodatlas.sources.boundaries import with_polygons
from moodatlas.sources.tables import load, table_path

# Distinct counts use HyperLogLog sketches with 2^14 buckets, giving a standard error of 0.8%.
_SKETCH_BITS = 14


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every geotagged post to its nearest gazetteer place, in any country."""
    return matched_posts(spark, data_dir).select(
        "post_id", "lat", "lon", "place_id", "cc", "admin1", "d2"
    )


def approx_nearest_place(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Match every geotagged post to a place at most ``tolerance`` degrees farther than the nearest."""
    return matched_posts(spark, data_dir, tolerance).select(
        "post_id", "lat", "lon", "place_id", "cc", "admin1", *named(distance="sqrt(d2)")
    )


def geocode_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise post counts and distance to the matched place, in degrees, by country and province."""
    return (
        matched_posts(spark, data_dir)
        .groupBy("cc", "admin1")
        .agg(
            *named(
                n="count(*)",
                places_hit="count(DISTINCT place_id)",
                n_far="count_if(sqrt(d2) > 1)",
                mean_distance="avg(sqrt(d2))",
                max_distance="max(sqrt(d2))",
            )
        )
    )


def approx_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors and texts per state, as a measure of how much independent data it has."""

    def approx_distinct_sql(column: str) -> str:
        return clamp(
            f"hll_sketch_estimate(hll_sketch_agg({column}, {_SKETCH_BITS}))",
            1,
            "count(*)",
        )

    return (
        filter_to_states(matched_posts(spark, data_dir))
        .groupBy("state")
        .agg(
            *named(
                n="count(*)",
                authors=approx_distinct_sql("user_id"),
                texts=approx_distinct_sql("xxhash64(text)"),
            )
        )
    )


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each boundary into rings, including islands and holes, with vertex count and bounding box."""
    return ring_extents(
        with_polygons(
            load(spark, data_dir, "boundaries").select("feature_id", "geojson")
        )
    )


def containing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the containing state polygon for each post that has coordinates."""
    return geocode_by_outline(
        spark, table_path(data_dir, "posts"), table_path(data_dir, "boundaries")
    )


def geocoder_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the state of the nearest place against the state of the containing polygon."""
    features = with_polygons(load(spark, data_dir, "boundaries"))
    polygon_index, posts = run_concurrently(
        spark,
        [partial(state_outlines, features), partial(matched_posts, spark, data_dir)],
    )
    return (
        polygon_index.locate(posts)
        .groupBy(
            *named(
                place_state=f"if(cc = '{HOME_COUNTRY}', upper(admin1), NULL)",
                outline_state="upper(name_1)",
            )
        )
        .agg(*named(n="count(*)"))
        .select("*", *named(agree="place_state <=> outline_state"))
    )
