"""Exact aggregates over all points within a great-circle distance of each centre, without enumerating pairs.

In a city, millions of points are near each of hundreds of centres, so points are pre-aggregated into a
hierarchical grid. A centre uses a cell's aggregates as soon as the whole cell is within its radius. Only
cells that cross the circle's boundary are subdivided, and per-point distances are computed only in the
smallest ones. The cells are cubes around the unit sphere, so the poles and the antimeridian need no
special handling.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import double, named

EARTH_RADIUS_KM = 6371.0

# Top-level cells are as wide as the search circle. Each lower level divides the side by 2 ** _BITS_PER_LEVEL.
_LEVELS = 3
_BITS_PER_LEVEL = 3
_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def join_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float,
    aggs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each centre to partial aggregates of the points within ``radius_km``, one row per matched cell.

    Both DataFrames need ``lat`` and ``lon``; ``by`` lists additional equi-join keys. ``aggs`` maps columns
    of ``points`` to ``sum``, ``min`` or ``max``. A centre's cells cover each point in range exactly once.
    Points in a matched cell are also in range of each other, and share a matched cell when any of them
    is the centre.
    """
    if not 0 < radius_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            f"The radius must be positive and at most half the globe, got {radius_km} km."
        )
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    bits = _BITS_PER_LEVEL * _LEVELS
    chord_sq = double(chord * chord)
    cell_size = double(2 * chord / 2**bits)

    def squared_distance(delta_template: str) -> str:
        return " + ".join(f"pow({delta_template.format(a=axis)}, 2)" for axis in _AXES)

    min_dist_sq = squared_distance("greatest(0D, _low_{a} - _{a}, _{a} - _high_{a})")
    max_dist_sq = squared_distance("greatest(_{a} - _low_{a}, _high_{a} - _{a})")
    is_full_match = f"{max_dist_sq} <= {chord_sq} AND {squared_distance('_high_{a} - _low_{a}')} <= {chord_sq}"

    probes = centres.select(
        "*", *named(**{f"_{axis}": expr for axis, expr in _AXES.items()})
    )
    probe_columns, matches = probes.columns, []
    for axis in _AXES:
        bounds = (
            f"shiftright(floor((_{axis} {sign} {double(chord)}) / {cell_size}), {bits})"
            for sign in "-+"
        )
        probes = probes.select(
            "*", *named(**{f"_at_{axis}": f"explode(sequence({', '.join(bounds)}))"})
        )
    probes = probes.select(*probe_columns, *named(_parent=_cell("_at_{a}")))
    for cells in reversed(_build_cell_hierarchy(points, cell_size, aggs, by)):
        candidates = probes.join(cells, [*by, "_parent"]).where(
            f"{min_dist_sq} <= {chord_sq}"
        )
        candidates = checkpoint(
            candidates.select(
                *probe_columns, *aggs, *named(_parent="_cell", _is_whole=is_full_match)
            )
        )
        matches.append(candidates.where("_is_whole").select(*centres.columns, *aggs))
        probes = candidates.where("NOT _is_whole").select(*probe_columns, "_parent")
    return reduce(DataFrame.union, matches)


def _build_cell_hierarchy(
    points: DataFrame, cell_size: str, aggs: Mapping[str, str], by: Sequence[str]
) -> list[DataFrame]:
    """Build the grid levels from distinct points upward, each with aggregates, bounding boxes and ``_parent``."""
    agg_exprs = [
        F.expr(f"{function}({name})").alias(name) for name, function in aggs.items()
    ]
    extents = {
        f"_{bound}_{axis}": expr
        for axis, expr in _AXES.items()
        for bound in ("low", "high")
    }
    extent_aggs = named(
        **{
            name: f"{'min' if name.startswith('_low') else 'max'}({name})"
            for name in extents
        }
    )
    distinct_points = (
        points.groupBy(*by, "lat", "lon")
        .agg(*agg_exprs)
        .select(*by, *aggs, *named(**extents))
    )
    levels = [
        checkpoint(
            distinct_points.select(
                "*",
                *named(_cell="NULL", _parent=_cell(f"floor(_low_{{a}} / {cell_size})")),
            )
        )
    ]
    for _ in range(_LEVELS):
        cells = (
            levels[-1]
            .groupBy(*by, *named(_cell="_parent"))
            .agg(*agg_exprs, *extent_aggs)
        )
        parent = _cell(f"shiftright(_cell.{{a}}, {_BITS_PER_LEVEL})")
        levels.append(checkpoint(cells.select("*", *named(_parent=parent))))
    return levels


def _cell(index_template: str) -> str:
    return f"struct({', '.join(f'{index_template.format(a=axis)} AS {axis}' for axis in _AXES)})"
