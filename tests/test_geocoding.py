"""Test nearest-place and point-in-polygon lookups against brute force on synthetic geodata."""

import json
import math

import numpy as np
import pytest

from moodatlas.operators.nearest_place import Gazetteer
from moodatlas.operators.outlines import PolygonIndex, ring_extents
from moodatlas.operators.post_scoring import filter_to_states
from moodatlas.plans import geography
from moodatlas.plans.geography_sql import EXACT_STATE_REACH, NEAREST_DISTANCES
from moodatlas.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from moodatlas.sources.boundaries import read_boundaries, with_polygons
from tests import brute_force
from tests.samples import create_jvm_df
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    read_pandas_table,
    collect_rows,
    run_sql,
    settings,
)

PLACES_SCHEMA = "place_id long, lat double, lon double"
POINTS_SCHEMA = "lat double, lon double"


def make_bbox_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


@pytest.fixture(scope="module")
def world():
    """Return place IDs, place coordinates and query points.

    The places include a dense cluster, a grid with distance ties, a circle and
    duplicate coordinates, and leave large regions empty.
    """
    rng = np.random.default_rng(1)
    angles = np.linspace(0, 2 * math.pi, 40, endpoint=False)
    place_coords = np.concatenate(
        [
            rng.normal([40, -74], 0.02, (600, 2)),
            rng.uniform([-60, -170], [70, 20], (200, 2)),
            [(lat, lon) for lat in range(-4, 5) for lon in range(-4, 5)],
            np.column_stack([30 + np.sin(angles), 100 + np.cos(angles)]),
            np.tile([-20.0, 60.0], (400, 1)),
            [(90, 180), (0, 179.5)],
        ]
    )
    points = np.concatenate(
        [
            rng.normal([40, -74], 0.05, (500, 2)),
            rng.uniform([-90, -180], [90, 180], (500, 2)),
            rng.integers(-10, 10, (200, 2)) / 2,
            [
                (30, 100),
                (90, 180),
                (-90, -180),
                (90, -180),
                (0, -180),
                (-0.0, -0.0),
                (64, 128),
            ],
            [(-5e-324, -5e-324), (-5e-324, 120)],
            place_coords[::9],
        ]
    )
    return rng.permutation(len(place_coords)) + 2**40, place_coords, points


def match(spark, world, tolerance=0.0):
    place_ids, place_coords, points = world
    places_df = create_jvm_df(
        spark, list(zip(place_ids, *place_coords.T)), PLACES_SCHEMA
    )
    matched_df = Gazetteer(places_df, tolerance).match(
        create_jvm_df(spark, points.tolist(), POINTS_SCHEMA)
    )
    return collect_rows(matched_df.select("lat", "lon", "place_id", "d2"))


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_KEY: "0", ROWS_PER_TASK_KEY: "620"}],
    ids=["small", "huge"],
)
def test_nearest_place_matches_brute_force(spark, world, limits):
    place_ids, place_coords, points = world
    expected = [
        (*point, *min(zip(((place_coords - point) ** 2).sum(axis=1), place_ids))[::-1])
        for point in points
    ]
    with settings(spark, limits):
        assert_rows_equal(match(spark, world), expected, rel=0, tolerance=0)


def test_distance_error_stays_within_tolerance(spark, world):
    _, place_coords, points = world
    matches = match(spark, world, tolerance=0.05)
    errors = [
        math.sqrt(d2) - np.hypot(*(place_coords - (lat, lon)).T).min()
        for lat, lon, _, d2 in matches
    ]
    assert len(errors) == len(points)
    assert 0.001 < max(errors) <= 0.05


def test_foreign_post_is_not_assigned_to_a_state(spark):
    places = [
        (1, 0.0, 0.0, "US", "Home"),
        (2, 0.0, 2.0, "CA", "Away"),
        (3, 9.0, 0.0, "US", None),
    ]
    gazetteer = Gazetteer(
        create_jvm_df(spark, places, f"{PLACES_SCHEMA}, cc string, admin1 string")
    )
    points_df = create_jvm_df(
        spark, [(0.0, 1.0), (0.0, 1.5), (8.0, 0.0)], POINTS_SCHEMA
    )
    assert_rows_equal(
        filter_to_states(gazetteer.match(points_df)).select("lon", "state"),
        [(1.0, "HOME")],
    )


def test_approx_nearest_place_is_close_to_exact_sql(spark, data_dir):
    expected = run_sql(data_dir, NEAREST_DISTANCES)
    actual = geography.approx_nearest_place(spark, data_dir).toArrow()
    assert_rows_equal(
        actual.select(["post_id", "lat", "lon", "distance"]),
        collect_rows(expected),
        tolerance=0.05,
    )
    joined = actual.to_pandas().merge(
        read_pandas_table(data_dir, "places"), on="place_id"
    )
    assert np.allclose(
        joined.distance,
        np.hypot(joined.lat_x - joined.lat_y, joined.lon_x - joined.lon_y),
    )


def test_approx_state_reach_is_close_to_exact_sql(spark, data_dir):
    expected = collect_rows(run_sql(data_dir, EXACT_STATE_REACH))
    actual = collect_by_key(geography.approx_state_reach(spark, data_dir), "state")
    assert len(actual) == len(expected)
    for state, n, author_count, text_count in expected:
        assert actual[state].n == n
        assert (actual[state].authors, actual[state].texts) == pytest.approx(
            (author_count, text_count), rel=0.05
        )


def test_point_in_polygon_matches_brute_force(spark, any_size):
    rng = np.random.default_rng(2)
    angles = np.linspace(0, 2 * math.pi, 300, endpoint=False)
    radii = rng.uniform(1, 4, 300)
    star_vertices = np.column_stack(
        [radii * np.cos(angles) - 3, radii * np.sin(angles)]
    ).tolist()
    self_intersecting_vertices = (rng.integers(-12, 12, (40, 2)) / 2).tolist()
    features = {
        "a lake with an island": [
            [make_bbox_ring(0, 0, 4, 4), make_bbox_ring(1, 1, 3, 3)],
            [make_bbox_ring(1.5, 1.5, 2, 2)],
        ],
        "b neighbour": [[make_bbox_ring(4, 0, 6, 4)]],
        "c star": [[[*star_vertices, star_vertices[0]]]],
        "d tangle on cell borders": [
            [[*self_intersecting_vertices, self_intersecting_vertices[0]]]
        ],
        "e across the antimeridian": [
            [make_bbox_ring(179, 0, 180, 1)],
            [make_bbox_ring(-180, 0, -179, 1)],
        ],
        "f without shape": None,
    }
    points = np.concatenate(
        [
            rng.uniform(-7, 7, (1500, 2)),
            rng.integers(-28, 28, (1500, 2)) / 4,
            np.fliplr(star_vertices),
        ]
    ).tolist() + [[0.5, 179.5], [0.5, -180.0], [0.5, 180.0], [0.5, 90.0]]

    def find_containing_feature(lat, lon):
        matches = (
            name
            for name, polygons in features.items()
            if brute_force.contains_point(polygons or [], lon, lat)
        )
        return next(matches, None)

    features_df = create_jvm_df(
        spark,
        list(features.items()),
        "name string, polygons array<array<array<array<double>>>>",
    )
    located_df = PolygonIndex(features_df, ["name"]).locate(
        create_jvm_df(spark, points, POINTS_SCHEMA)
    )
    assert_rows_equal(
        located_df,
        [(lat, lon, find_containing_feature(lat, lon)) for lat, lon in points],
    )


def test_ring_extents_include_multipolygon_parts_and_holes(spark):
    geometries = [
        (
            1,
            json.dumps(
                {
                    "coordinates": [
                        make_bbox_ring(0, 0, 4, 4),
                        make_bbox_ring(1, 1, 2, 3),
                    ],
                    "type": "Polygon",
                }
            ),
        ),
        (
            2,
            json.dumps(
                {
                    "type": "MultiPolygon",
                    "coordinates": [
                        [make_bbox_ring(8, 8, 9, 9)],
                        [make_bbox_ring(0, 0, 5, 5)],
                    ],
                }
            ),
        ),
        (3, None),
    ]
    assert_rows_equal(
        ring_extents(
            with_polygons(
                create_jvm_df(spark, geometries, "feature_id long, geojson string")
            )
        ),
        [
            (1, 1, 1, False, 5, 0, 4, 0, 4),
            (1, 1, 2, True, 5, 1, 2, 1, 3),
            (2, 1, 1, False, 5, 8, 9, 8, 9),
            (2, 2, 1, False, 5, 0, 5, 0, 5),
        ],
    )


def test_reads_boundaries_from_newline_delimited_geojson(spark, tmp_path):
    feature = {
        "type": "Feature",
        "properties": {"NAME_1": "Northland", "VARNAME_1": "Nor.|NL", "ID_1": 4},
        "geometry": {
            "type": "Polygon",
            "coordinates": [make_bbox_ring(0, 0, 1.123456789012345, 1)],
        },
    }
    (tmp_path / "states.geojsonl").write_text(json.dumps(feature) + "\n")
    boundary = read_boundaries(spark, str(tmp_path / "states.geojsonl")).first()
    assert (boundary.adm_level, boundary.name_1, boundary.varname_1) == (
        1,
        "Northland",
        "Nor.|NL",
    )
    assert boundary.polygons == [feature["geometry"]["coordinates"]]


def test_missing_boundary_source_raises(spark):
    with pytest.raises(ValueError, match="No boundary source"):
        read_boundaries(spark, None)
