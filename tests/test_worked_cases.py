"""Test analyses against hand-computed results on synthetic data with ties, nulls, duplicates and empty regions."""

import datetime
import json
import math

import pytest

from moodatlas.plans import charts, comparisons, distributions, geography, intake, mood
from tests.small_world import make_post_line, write_table
from tests.support import assert_rows_equal, collect_by_key


def box(west, south, east, north):
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def make_post_row(post_id, user_id, text, point, lang="qaa", day=4):
    created_at = datetime.datetime(2024, 3, day, 23, 59, tzinfo=datetime.UTC)
    return (
        post_id,
        user_id,
        created_at,
        created_at,
        lang,
        text,
        point and {"type": "Point", "coordinates": point},
    )


LINES = [
    "",
    "{",
    "{}",
    '{"text": "a"}',
    *(make_post_line(1, "a", point) for point in ([50, 0], [0, -30], [0, 0], [0, 0])),
]
TABLES = {
    "places": [
        (1, 10, 0, "Upton", "North", None, "US"),
        (2, 10, 2, "Upton", "North", None, "US"),
        (3, 0, 0, "Midway", "South", None, "US"),
        (4, 0, 50, "Faraway", "North", None, "ZZ"),
        (5, -30, 0, "Rock", None, None, "US"),
    ],
    "lexicon": [
        (word, polarity, 1, False)
        for word, polarity in dict(good=0.5, nice=0.5, flat=0, bad=-1).items()
    ],
    "state_codes": [
        ("NO", "North"),
        ("SO", "South"),
        ("WS", "West South"),
        ("EA", "East"),
    ],
    "boundaries": [
        (1, 1, "North", None, "Nth|NO", box(-5, 6, 5, 15)),
        (2, 1, "South", None, None, box(-5, -5, 5, 6)),
        (3, 1, "East", None, "EA", box(-96, 37.5, -95, 38.5)),
        (4, 1, "Void", None, None, None),
        (11, 2, "North", "Left", None, box(-5, 6, 1, 15)),
        (12, 2, "North", "Right", None, box(1, 6, 5, 15)),
        (13, 2, "South", "Whole", None, box(-5, -5, 5, 6)),
        (14, 2, "South", "Corner", None, box(5, -9, 9, -5)),
        (15, 2, "Void", None, None, None),
    ],
    "posts": [
        *[make_post_row(1, 1, "good", [0, 10])] * 2,
        make_post_row(2, 2, "nice nice", [2, 10]),
        # The nearest place is in North, but the point is inside the South polygon.
        make_post_row(3, 1, "not bad", [0, 5.5], lang=None),
        make_post_row(4, 3, "bad", [0, 0]),
        make_post_row(5, 3, "123", [0, 0], lang="und", day=5),
        make_post_row(6, 4, "good flat", [50, 0]),
        make_post_row(7, 4, "rock", [0, -31]),
        make_post_row(8, 4, None, [0, 0]),
        make_post_row(9, 4, "", [0, 0]),
        make_post_row(10, 4, "good", None),
    ],
    "post_lines": list(enumerate(LINES)),
    "scores": [
        (1, "North", 0.5),
        (2, "NORTH", 0.5),
        (3, "north ", math.inf),
        (4, "South", math.nan),
        (5, "South", None),
        (6, "South", -1),
        (7, "South", -0.0),
        (8, "West South", 0),
        (9, None, None),
    ],
}

EXPECTED = {
    intake.post_line_funnel: [
        (outcome, stage, n, n / 8)
        for stage, (outcome, n) in enumerate(
            zip(intake.OUTCOMES, [1, 1, 1, 1, 0, 1, 1, 2]), 1
        )
    ],
    geography.geocode_distance_audit: [
        ("US", "North", 4, 2, 1, 4.5 / 4, 4.5),
        ("US", "South", 2, 1, 0, 0, 0),
        ("US", None, 1, 1, 0, 1, 1),
        ("ZZ", "North", 1, 1, 0, 0, 0),
    ],
    geography.geocoder_agreement: [
        ("NORTH", "NORTH", 3, True),
        ("NORTH", "SOUTH", 1, False),
        ("SOUTH", "SOUTH", 2, True),
        (None, None, 2, True),
    ],
    mood.polygon_state_ranking: [
        (1, "NORTH", "NO", 3, 0.5, 1),
        (2, "SOUTH", None, 3, -1 / 6, 2),
    ],
    mood.county_sentiment_map: [
        (11, "North", "Left", 2, 0.5, 4),
        (12, "North", "Right", 1, 0.5, 4),
        (13, "South", "Whole", 3, -1 / 6, 1),
        (14, "South", "Corner", 0, None, None),
        (15, "Void", None, 0, None, None),
    ],
    mood.geographic_influence: [
        (11, 2, 0.5, 2, 2, 1 / 6, -0.25, -0.5),
        (12, 1, 0.5, 2, 2, 1 / 6, -0.25, -0.5),
        (13, 3, -1 / 6, 3, 2, 0.5, -1, -0.5),
        (14, 0, None, 1, 1, -1 / 6, None, -0.5),
        (15, 0, None, 0, 0, None, None, -0.5),
    ],
    mood.lexicon_coverage: [
        ("qaa", 7, 9, 8, 1, 8 / 9),
        ("und", 1, 0, 0, 1, None),
        (None, 1, 2, 1, 0, 0.5),
    ],
    mood.state_word_drivers: [
        ("NORTH", "positive", 1, "good", 2, 1),
        ("NORTH", "positive", 2, "nice", 2, 1),
        ("NORTH", "negative", 1, "bad", 1, -1),
        ("SOUTH", "negative", 1, "bad", 1, -1),
    ],
    mood.scorer_sensitivity: [
        ("NORTH", 4, 4, 0.5, 0.125, 0.5, 1, 1, 1),
        ("SOUTH", 2, 1, -0.5, -0.5, -1, 2, 2, 2),
    ],
    mood.author_weighted_ranking: [
        ("NORTH", 4, 2, 0.5, 0.5, 0.75, 1),
        ("SOUTH", 2, 1, -0.5, -0.5, 1, 2),
    ],
    mood.extreme_posts: [
        ("NORTH", 1, 0.5, "good", 1, 0.5, "good"),
        ("SOUTH", 5, 0, "123", 4, -1, "bad"),
    ],
    mood.daily_state_difference: [
        (datetime.date(2024, 3, 4), 5, 2, 4, math.erfc(math.sqrt(2))),
        (datetime.date(2024, 3, 5), 1, 1, None, None),
    ],
    distributions.state_label_check: [
        ("NORTH", "NO", "known", 2, 2),
        ("NORTH ", None, "unknown", 1, 1),
        ("SOUTH", "SO", "known", 4, 1),
        ("WEST SOUTH", "WS", "known", 1, 1),
        ("EAST", "EA", "absent", 0, 0),
    ],
    distributions.states_with_missing_scores: [
        ("NORTH ", 1, 0, 1, 1),
        ("SOUTH", 4, 1, 1, 0.5),
        (None, 1, 1, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("world")
    for name, rows in TABLES.items():
        write_table(spark, dataset_dir / f"{name}.parquet", name, rows)
    return str(dataset_dir)


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda plan: plan.__name__)
def test_plan_matches_hand_computed_result(spark, world, plan):
    assert_rows_equal(plan(spark, world), EXPECTED[plan])


@pytest.mark.parametrize(
    "plan",
    [geography.geocoder_agreement, mood.scorer_sensitivity],
    ids=lambda p: p.__name__,
)
def test_geocoding_and_scoring_with_lookups_too_large_to_broadcast(
    spark, world, plan, as_if_huge
):
    assert_rows_equal(plan(spark, world), EXPECTED[plan])


def test_tied_places_with_same_name_are_ranked_separately(spark, world):
    assert_rows_equal(
        mood.happiest_places(spark, world, min_posts=1),
        [
            ("NORTH", 1, 1, "Upton", 3, 0.5),
            ("NORTH", 2, 2, "Upton", 1, 0.5),
            ("SOUTH", 1, 3, "Midway", 2, -0.5),
        ],
    )


def test_exact_state_pairs_compares_one_state_with_all_others(spark, world):
    z = 2.3939797998185  # Standard normal critical value for an upper-tail probability of 0.05 / 6.
    assert_rows_equal(
        comparisons.exact_state_pairs(spark, world, "south"),
        [
            ("SOUTH", "NORTH", 2, 2, 1.75, 4.5, 2.75, z * math.sqrt(2.5), False),
            ("SOUTH", "WEST SOUTH", 2, 1, 1.75, 2.5, 0.75, z * math.sqrt(3.75), False),
        ],
    )
    assert comparisons.exact_state_pairs(spark, world, "S.*").count() == 0


def test_map_projection_preserves_origin_and_area(spark, world):
    vertices = collect_by_key(
        charts.state_map_shapes(spark, world), "state", "vertex_no"
    )
    state_classes = {
        (row.state, row.avg_sent, row.map_class) for row in vertices.values()
    }
    assert len(vertices) == 15 and state_classes == {
        ("NORTH", 0.5, 7),
        ("SOUTH", -0.5, 1),
        ("EAST", None, None),
    }
    ring = [vertices["EAST", vertex_no] for vertex_no in range(1, 6)]
    area = sum(a.x * b.y - b.x * a.y for a, b in zip(ring, ring[1:])) / 2
    spherical_area = math.radians(1) * (
        math.sin(math.radians(38.5)) - math.sin(math.radians(37.5))
    )
    assert (ring[0].x, ring[0].y, area) == pytest.approx(
        (0, 0, spherical_area), rel=1e-4
    )
