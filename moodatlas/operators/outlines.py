"""Point-in-polygon joins using ray casting (the even-odd rule).

A point lies in a feature if a ray from it to the east crosses an odd number of edges, over all
rings. Islands are thus inside and holes outside; west and south edges are inside, east and north
edges outside.

Features are split into grid cells. A cell stores only the edges that pass near it, and reduces all
edges farther east to the few latitudes at which their crossing count changes parity. A point is
tested only against its own cell, so the lookup cost does not grow with the size of the polygon.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodatlas.functions.sql import (
    INFINITY,
    double,
    named_without_pushdown,
    join_column_names,
    named,
    quoted,
)
from moodatlas.operators.joins import LookupTable
from moodatlas.session import get_compute_partitions

# Degrees. Edges this close to a cell count as near it, so rounding cannot move a crossing past it.
_EDGE_TOLERANCE = 1e-9


def explode_rings(features: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per ``ring``, with one-based ``polygon_no`` and ``ring_no``."""
    other_cols = [quoted(name) for name in features.columns if name != "polygons"]
    return (
        features.selectExpr(
            *other_cols, "posexplode(polygons) AS (polygon_no, polygon)"
        )
        .selectExpr(*other_cols, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(
            *other_cols,
            "polygon_no + 1 AS polygon_no",
            "ring_no + 1 AS ring_no",
            "ring",
        )
    )


def map_vertices(
    features: DataFrame, project: Callable[[str, str], tuple[str, str]]
) -> DataFrame:
    """Transform every vertex of ``polygons``; ``project`` maps lon and lat SQL expressions to x and y."""
    x, y = project("vertex[0]", "vertex[1]")
    projected = f"""transform(polygons, polygon -> transform(polygon,
        ring -> transform(ring, vertex -> array({x}, {y}))))"""
    return features.withColumn("polygons", expr(projected))


def ring_extents(features: DataFrame) -> DataFrame:
    """Return ``is_hole``, the number of ``vertices`` and the bounding box per :func:`explode_rings` row."""
    return (
        explode_rings(features)
        .select(
            "*",
            *named(
                lons="transform(ring, v -> v[0])", lats="transform(ring, v -> v[1])"
            ),
        )
        .select(
            "*",
            *named(
                is_hole="ring_no > 1",
                vertices="size(ring)",
                min_lon="array_min(lons)",
                max_lon="array_max(lons)",
                min_lat="array_min(lats)",
                max_lat="array_max(lats)",
            ),
        )
        .drop("ring", "lons", "lats")
    )


class PolygonIndex:
    """A spatial index of features with a ``polygons`` column, for point-in-polygon lookups.

    ``columns`` must uniquely identify a feature. They are added to the points that it contains, and
    where features overlap, the first in ``columns`` order is used. ``cell_degrees`` only affects speed;
    choose a power of two near the size of the smallest features.
    """

    def __init__(
        self, features: DataFrame, columns: Sequence[str], cell_degrees: float = 0.5
    ):
        self._side = double(cell_degrees)
        cell_edges = _index_edges_by_cell(
            _explode_edges(features.select(*columns, "polygons")), columns, self._side
        )
        index_entry = (
            f"struct(struct({join_column_names(columns)}) AS feature, edges, turns)"
        )
        self._cells = LookupTable(
            cell_edges.groupBy(*named(_cell=_cell_id_expr("x", "y"))).agg(
                *named(_pieces=f"sort_array(collect_list({index_entry}))")
            )
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Add the containing feature's columns to rows with ``lat`` and ``lon``; null if none."""
        crosses_edge = """(e.y1 > lat) != (e.y2 > lat)
            AND lon < e.x1 + (lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)"""
        east_parity = "aggregate(p.turns, false, (odd, turn) -> odd != (turn <= lat))"
        is_inside = (
            f"aggregate(p.edges, {east_parity}, (odd, e) -> odd != ({crosses_edge}))"
        )
        cell_id = _cell_id_expr(
            f"floor(lon / {self._side})", f"floor(lat / {self._side})"
        )
        return self._cells.join(
            points.select("*", *named(_cell=cell_id)), "_cell", "left"
        ).select(
            *points.columns,
            expr(f"inline(array(get(filter(_pieces, p -> {is_inside}), 0).feature))"),
        )


def _cell_id_expr(x: str, y: str) -> str:
    return f"{x} * {1 << 31}L + {y}"


def _explode_edges(features: DataFrame) -> DataFrame:
    edges = """zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)),
        (a, b) -> struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2))"""
    return (
        explode_rings(features)
        .where("size(ring) > 1")
        .select("*", *named(e=f"explode({edges})"))
        .drop("ring")
    )


def _index_edges_by_cell(
    edges: DataFrame, columns: Sequence[str], cell_size: str
) -> DataFrame:
    """Compute the nearby ``edges`` and eastern parity changes (``turns``) per feature and cell ``(x, y)``.

    Eastern edges form chains, and their count at a latitude changes parity only where a chain
    ends, which is at an eastern vertex of a nearby edge. An odd count along the cell's southern
    side is recorded as a parity change at minus infinity.
    """

    def is_east(lon: str) -> str:
        return f"{lon} > east_side"

    grid_rows = f"sequence(floor(least(e.y1, e.y2) / {cell_size}), floor(greatest(e.y1, e.y2) / {cell_size}))"
    is_near = (
        f"NOT {is_east('least(e.x1, e.x2)')} AND greatest(e.x1, e.x2) >= west_side"
    )
    crosses_south = (
        f"{is_east('least(e.x1, e.x2)')} AND (e.y1 > south_side) != (e.y2 > south_side)"
    )
    parity_flips = f"""concat(
        if(aggregate(strip, false, (odd, e) -> odd != ({crosses_south})), array(-{INFINITY}), array()),
        filter(near, e -> {is_east("e.x1")} AND e.y1 > south_side).y1,
        filter(near, e -> {is_east("e.x2")} AND e.y2 > south_side).y2)"""
    return (
        edges.select(*columns, "e", *named(y=f"explode({grid_rows})"))
        .repartition(get_compute_partitions(edges.sparkSession), *columns, "y")
        .groupBy(*columns, "y")
        .agg(
            *named(
                strip="collect_list(e)",
                first=f"floor((min(least(e.x1, e.x2)) - {_EDGE_TOLERANCE}) / {cell_size})",
                last=f"floor((max(greatest(e.x1, e.x2)) + {_EDGE_TOLERANCE}) / {cell_size})",
            )
        )
        .select("*", *named(x="explode(sequence(first, last))"))
        .select(
            "*",
            *named(
                west_side=f"x * {cell_size} - {_EDGE_TOLERANCE}",
                east_side=f"(x + 1) * {cell_size} + {_EDGE_TOLERANCE}",
                south_side=f"y * {cell_size}",
            ),
        )
        .select("*", *named(near=f"filter(strip, e -> {is_near})"))
        .select(
            *columns,
            "x",
            "y",
            named_without_pushdown(
                edges="filter(near, e -> e.y1 != e.y2)", turns=parity_flips
            ),
        )
        .where("size(edges) + size(turns) > 0")
    )
