"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.geography`."""

from moodatlas.plans.inputs_sql import (
    DOMESTIC_POSTS,
    MATCHED_POSTS,
    POSITIONED_POSTS,
    RINGS,
    with_state_outline,
)

NEAREST_PLACE = (
    f"SELECT post_id, lat, lon, place_id, cc, admin1, d2 FROM ({MATCHED_POSTS})"
)

NEAREST_DISTANCES = (
    f"SELECT post_id, lat, lon, sqrt(d2) AS distance FROM ({MATCHED_POSTS})"
)

EXACT_STATE_REACH = f"""
    SELECT state, count(*) AS n, count(DISTINCT user_id) AS authors, count(DISTINCT text) AS texts
    FROM ({DOMESTIC_POSTS}) GROUP BY state"""

GEOCODE_DISTANCE_AUDIT = f"""
    SELECT cc, admin1, count(*) AS n, count(DISTINCT place_id) AS places_hit,
        count(*) FILTER (sqrt(d2) > 1) AS n_far, avg(sqrt(d2)) AS mean_distance,
        max(sqrt(d2)) AS max_distance
    FROM ({MATCHED_POSTS}) GROUP BY ALL"""

BOUNDARY_RINGS = f"""
    SELECT feature_id, polygon_no, ring_no, ring_no > 1 AS is_hole, count(*)::INT AS vertices,
        min(vertex[1]) AS min_lon, max(vertex[1]) AS max_lon,
        min(vertex[2]) AS min_lat, max(vertex[2]) AS max_lat
    FROM (SELECT feature_id, polygon_no, ring_no, unnest(ring) AS vertex FROM ({RINGS}))
    GROUP BY ALL"""

CONTAINING_STATES = f"""
    SELECT post_id, lon, lat, feature_id, name_1 AS state, varname_1 AS aliases
    FROM ({with_state_outline(POSITIONED_POSTS)})"""

GEOCODER_AGREEMENT = f"""
    SELECT if(cc = 'US', upper(admin1), NULL) AS place_state, upper(name_1) AS outline_state,
        count(*) AS n, place_state IS NOT DISTINCT FROM outline_state AS agree
    FROM ({with_state_outline(MATCHED_POSTS)}) GROUP BY 1, 2"""
