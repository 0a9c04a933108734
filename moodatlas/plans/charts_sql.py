"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.charts`."""

from moodatlas.plans.inputs_sql import RINGS, SCORE_MOMENTS, rank_by_mean_sql

STATE_BAR_CHART = f"""
    SELECT {rank_by_mean_sql("-mean")} AS position, state AS label, mean AS value FROM ({SCORE_MOMENTS})"""

STATE_MAP_SHAPES = f"""
    WITH cone AS (
        SELECT (sin(radians(29.5)) + sin(radians(45.5))) / 2 AS n,
            cos(radians(29.5)) ^ 2 + 2 * n * sin(radians(29.5)) AS c,
            sqrt(c - 2 * n * sin(radians(37.5))) / n AS origin),
    vertices AS (
        SELECT feature_id, polygon_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no,
            unnest(ring) AS vertex
        FROM ({RINGS}) WHERE adm_level = 1),
    polar AS (
        SELECT *, sqrt(c - 2 * n * sin(radians(vertex[2]))) / n AS radius,
            n * radians(vertex[1] + 96 - if(vertex[1] >= 84, 360, 0)) AS angle
        FROM vertices, cone),
    shades AS (
        SELECT state, mean,
            (1 + 9 * (rank() OVER (ORDER BY round(mean, 9)) - 1) // count(*) OVER ())::INT AS map_class
        FROM ({SCORE_MOMENTS}))
    SELECT feature_id, polygon_no, ring_no, vertex_no, radius * sin(angle) AS x,
        origin - radius * cos(angle) AS y, upper(name_1) AS state, mean AS avg_sent, map_class
    FROM polar JOIN boundaries USING (feature_id) LEFT JOIN shades ON shades.state = upper(name_1)"""
