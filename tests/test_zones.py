"""Test radius aggregations, mood zones and home states against brute-force and hand-computed results."""

import datetime
import math

import numpy as np
import pytest

from moodatlas.operators.homes import (
    infer_home_states,
    mood_shifts,
    aggregate_user_states,
)
from moodatlas.operators.surroundings import join_within_radius
from moodatlas.operators.zones import find_fdr_threshold, find_mood_zones
from moodatlas.plans import mood
from moodatlas.plans.inputs_sql import SCORED_POSTS
from moodatlas.sources.folders import read_tables
from tests.brute_force import smallest_reachable
from tests.samples import create_jvm_df
from tests.support import assert_rows_equal, collect_rows, run_sql

PLACES = "place_id long, lat double, lon double"
POSTS = "lat double, lon double, score double"


def is_within_radius(
    centre: tuple, points: np.ndarray, radius_km: float = 25
) -> np.ndarray:
    (lat, lon), (lats, lons) = np.radians(centre), np.radians(points).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= radius_km


def reference_zones(places: list[tuple], posts: list[tuple]) -> list[tuple]:
    points = np.array(posts)[:, :2]
    scores = np.array(posts)[:, 2]
    stats = {}
    for place_id, *centre in places:
        nearby_scores = scores[is_within_radius(centre, points)]
        n, mean, z = (
            len(nearby_scores),
            nearby_scores.mean().item() if len(nearby_scores) else None,
            None,
        )
        if 30 <= n < len(scores) and scores.std() >= 1e-9:
            z = float(
                (mean - scores.mean())
                / scores.std()
                / math.sqrt((len(scores) - n) / n / (len(scores) - 1))
            )
        stats[place_id] = n, mean, z
    p_values = sorted(
        (math.erfc(abs(z) / math.sqrt(2)), place_id)
        for place_id, (*_, z) in stats.items()
        if z is not None
    )
    cutoff_rank = max(
        (
            rank
            for rank, (p, _) in enumerate(p_values, 1)
            if p <= 0.05 * rank / len(p_values)
        ),
        default=0,
    )
    moods = {
        place_id: "happier" if stats[place_id][2] > 0 else "unhappier"
        for _, place_id in p_values[:cutoff_rank]
    }
    significant_places = {
        place_id: centre for place_id, *centre in places if place_id in moods
    }
    ids = np.array(list(significant_places))
    centres = np.array(list(significant_places.values()))
    edges = [
        (a, b)
        for a in significant_places
        for b in ids[is_within_radius(significant_places[a], centres)].tolist()
        if moods[a] == moods[b]
    ]
    zone_ids = smallest_reachable(significant_places, edges)
    return [
        (place_id, *stats[place_id], moods.get(place_id), zone_ids.get(place_id))
        for place_id in stats
    ]


def test_place_zones_match_reference_implementation(spark, data_dir):
    places = collect_rows(
        run_sql(data_dir, "SELECT place_id, lat, lon FROM places WHERE cc = 'US'")
    )
    posts = collect_rows(
        run_sql(data_dir, f"SELECT lat, lon, score FROM ({SCORED_POSTS})")
    )
    assert_rows_equal(
        mood.place_zones(spark, data_dir),
        reference_zones(places, posts),
        tolerance=1e-9,
    )


def test_zones_span_antimeridian_and_pole_without_merging_opposite_moods(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)

    def generate_points(count: int) -> np.ndarray:
        antimeridian = rng.uniform([51.9, 178.5], [52.1, 181.5], (count, 2))
        pole = rng.uniform([89.6, -180], [90, 180], (count, 2))
        city = np.vstack([rng.normal(0, 0.15, (count, 2)), np.zeros((count // 2, 2))])
        return (
            np.vstack([antimeridian, pole, city, rng.uniform(10, 14, (count, 2))]) + 180
        ) % 360 - 180

    places = [
        (int(place_id), *point)
        for place_id, point in zip(rng.permutation(999), generate_points(120).tolist())
    ]
    point_means = (
        (lat, lon, 0.3 * (lat > 50) + np.sign(lon) * (abs(lat) < 1))
        for lat, lon in generate_points(1500)
    )
    posts = [(lat, lon, rng.normal(mean_score)) for lat, lon, mean_score in point_means]
    expected = reference_zones(places, posts)
    assert 3 <= len({row[-1] for row in expected}) < 12
    assert {row[-2] for row in expected} == {None, "happier", "unhappier"}
    assert_rows_equal(
        find_mood_zones(
            create_jvm_df(spark, places, PLACES), create_jvm_df(spark, posts, POSTS)
        ),
        expected,
        tolerance=1e-9,
    )


def test_radius_join_preaggregates_dense_points(spark):
    points = np.random.default_rng(1).normal(40, 0.1, (40_000, 2))
    posts_df = create_jvm_df(spark, [(*point, 1.0) for point in points], POSTS)
    centre_df = create_jvm_df(spark, [(1, 40.1, 40.0)], PLACES)
    partial_sums = collect_rows(
        join_within_radius(centre_df, posts_df, 25, {"score": "sum"})
    )
    assert (
        sum(row[-1] for row in partial_sums)
        == is_within_radius((40.1, 40.0), points).sum()
        > 15 * len(partial_sums)
    )


@pytest.mark.parametrize(
    "posts",
    [
        [],
        [(0.0, 0.0, 0.5)] * 40 + [(9.0, 9.0, 0.5)],
        [(0.0, 0.0, n / 40) for n in range(40)],
    ],
)
def test_no_zone_for_empty_input_zero_variance_or_all_posts_within_radius(spark, posts):
    result = find_mood_zones(
        create_jvm_df(spark, [(1, 0.0, 0.0)], PLACES),
        create_jvm_df(spark, posts, POSTS),
    ).first()
    assert (result.n, result.z, result.mood, result.zone_id) == (
        40 if posts else 0,
        None,
        None,
        None,
    )


def test_fdr_threshold_uses_step_up_procedure(spark):
    z_scores_df = create_jvm_df(
        spark, list(enumerate([2.2, -2.15, 2.1, 0.5, None])), "id long, z double"
    )
    assert (
        find_fdr_threshold(z_scores_df, "id", 0.05) == 2.1
        and find_fdr_threshold(z_scores_df, "id", 0.01) is None
    )


def test_home_state_is_chosen_by_active_days_then_post_count_then_name(spark):
    def make_post_row(user_id: int, state: str, hours: float, score: float) -> tuple:
        return (
            user_id,
            state,
            datetime.datetime(2020, 1, 1, tzinfo=datetime.UTC)
            + datetime.timedelta(hours=hours),
            score,
        )

    rows = [
        make_post_row(1, "A", 23.9, 0.0),
        make_post_row(1, "A", 24, 0.5),
        *[make_post_row(1, "B", 1, 1.0)] * 3,
    ]
    rows += [
        make_post_row(2, "A", 1, 0.0),
        make_post_row(2, "B", 17, 0.5),
        make_post_row(2, "B", 19, 0.5),
    ]
    rows += [
        make_post_row(3, "B", 1, 0.25),
        make_post_row(3, "A", 1, 0.0),
        make_post_row(3, "Á", 1, -1.0),
    ]
    user_states_df = aggregate_user_states(
        create_jvm_df(
            spark,
            rows,
            "user_id long, state string, created_at timestamp, score double",
        )
    )
    assert_rows_equal(
        infer_home_states(user_states_df),
        [(1, "A", 2, 2, 0.25), (2, "B", 1, 2, 0.5), (3, "A", 1, 1, 0.0)],
    )
    assert_rows_equal(
        mood_shifts(user_states_df, infer_home_states(user_states_df)),
        [
            ("A", "A", 3, 2, 0.5 / 3, None, None),
            ("A", "B", 4, 2, 3.25 / 4, 0.5, 0.25),
            ("A", "Á", 1, 1, -1.0, -1.0, None),
            ("B", "A", 1, 1, 0.0, -0.5, None),
            ("B", "B", 2, 1, 0.5, None, None),
        ],
    )


def test_home_state_is_written_for_every_author(spark, data_dir, tmp_path):
    at_home_df = mood.home_and_away(spark, data_dir, f"{tmp_path}/out").where(
        "state = home_state"
    )
    home_states_df = read_tables(spark, f"{tmp_path}/out")["homes"]
    assert_rows_equal(
        home_states_df.groupBy("home_state").count(),
        at_home_df.select("home_state", "authors"),
    )
