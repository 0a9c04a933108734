"""Reverse geocoding: an exact nearest-neighbour join from points to a gazetteer.

The spatial index is an adaptive grid of square cells, small in cities and large at sea. Each cell
stores the few candidate places that can be nearest to some point in it. A lookup takes one
equi-join to find the point's cell and a scan of its candidates, regardless of place density. The
index depends only on the gazetteer, so the points are never shuffled as long as it can be broadcast.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import double, named_without_pushdown, named
from moodatlas.operators.joins import LookupTable, join_group_summary
from moodatlas.session import rows_per_task, get_shuffle_partitions
from moodatlas.sources.folders import read_or_build_table

# Cell sizes in degrees, per level. Powers of two keep a point's cell ID exact.
_SPLIT_FACTOR = 4
_CELL_SIZES = tuple(128 / _SPLIT_FACTOR**level for level in range(9))
_ROOT_CELLS = [(x, y) for x in range(-2, 2) for y in range(-1, 1)]
_CHILD_CELLS = [(x, y) for x in range(_SPLIT_FACTOR) for y in range(_SPLIT_FACTOR)]
# A cell's ID is (level * _CELLS_PER_AXIS + x) * _CELLS_PER_AXIS + y.
_CELLS_PER_AXIS = 1 << 20
_PLACES_PER_CELL = 16
# Cells this many cell widths from every place are not split, as that would prune few candidates.
_REMOTE_DISTANCE_CELLS = 8
# Squared degrees. Places this close to being nearest are kept, so rounding cannot lose a match.
_DISTANCE_TOLERANCE = 1e-9


class Gazetteer:
    """A spatial index of places for nearest-neighbour lookups.

    ``places`` needs a unique ``place_id``, ``lat`` and ``lon``; its other columns are added to the
    matched points. A positive ``tolerance`` gives a coarser index, whose matches may be that many
    degrees farther away than the nearest place. ``store`` is a cache directory specific to these
    places and this tolerance: the index is read from it if complete, and written to it otherwise.
    """

    def __init__(
        self, places: DataFrame, tolerance: float = 0.0, store: str | None = None
    ):
        self._places = LookupTable(
            places.withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
        )
        within_tolerance = [
            cell_size * math.sqrt(2) <= tolerance for cell_size in _CELL_SIZES
        ]
        self._sides = (
            _CELL_SIZES[: within_tolerance.index(True) + 1]
            if any(within_tolerance)
            else _CELL_SIZES
        )
        build_tiles = partial(
            _build_tiles, self._places, self._sides, centres_only=any(within_tolerance)
        )
        self._cells = LookupTable(
            read_or_build_table(places.sparkSession, store, build_tiles)
            if store
            else build_tiles()
        )
        self._numbers = (
            None
            if self._cells.is_small
            else LookupTable(self._cells.table.select("_cell"))
        )

    def match(self, points: DataFrame) -> DataFrame:
        """Add the nearest place's columns to rows with a valid ``lat`` and ``lon``.

        Also adds ``d2``, the squared Euclidean distance in degrees. There is no distance limit and no
        wrap-around at the antimeridian. Ties go to the lowest ``place_id``.
        """
        min_size = self._sides[-1]
        shifts = [round(math.log2(cell_size / min_size)) for cell_size in self._sides]
        enclosing_cells = ", ".join(
            f"({level * _CELLS_PER_AXIS}L + shiftright(_x, {bits})) * {_CELLS_PER_AXIS} + shiftright(_y, {bits})"
            for level, bits in enumerate(shifts)
        )
        # A point has one enclosing cell per level, and exactly one of them is in the index.
        probes = points.select(
            "*",
            *named(
                _x=f"floor(lon / {double(min_size)})",
                _y=f"floor(lat / {double(min_size)})",
            ),
        ).select("*", *named(_cell=f"explode(array({enclosing_cells}))"))
        if self._numbers is not None:
            probes = self._numbers.join(probes, "_cell", "left_semi")
        distances = "zip_with(_lats, _lons, (y, x) -> (lat - y) * (lat - y) + (lon - x) * (lon - x))"
        nearest = (
            self._cells.join(probes, "_cell")
            .select("*", *named(_d2=distances))
            .select(
                *points.columns,
                named_without_pushdown(
                    place_id="_ids[int(array_position(_d2, array_min(_d2))) - 1]",
                    d2="array_min(_d2)",
                ),
            )
        )
        return self._places.join(nearest, "place_id").drop("_lat", "_lon")


def _build_tiles(
    places: LookupTable, sides: tuple[float, ...], centres_only: bool
) -> DataFrame:
    """Split cells using shuffles until their candidates fit in a task, then subdivide each locally."""
    spark = places.table.sparkSession
    limit = rows_per_task(spark)
    locations = places.table.groupBy(*named(lat="_lat", lon="_lon")).agg(
        *named(id="min(place_id)")
    )
    candidates = locations.select(
        "*", *named(level="0"), _explode_cells(_ROOT_CELLS, "x", "y")
    )
    completed_levels = []
    needs_split = places.rows > limit
    while needs_split and len(completed_levels) < len(sides) - 1:
        pruned = checkpoint(_prune_candidates(candidates, sides[len(completed_levels)]))
        counts, metrics = checkpoint_with_metrics(
            pruned.groupBy("x", "y").count(), longest="max(count)"
        )
        with_counts = join_group_summary(pruned, counts, ["x", "y"], size="count")
        completed_levels.append(with_counts.where(f"count <= {limit}").drop("count"))
        needs_split = metrics["longest"] > limit
        candidates = _expand_child_cells(with_counts.where(f"count > {limit}"))

    def subdivide(cell: pa.Table) -> pa.Table:
        return _subdivide_cell(cell.sort_by("id"), sides, centres_only)

    return (
        reduce(DataFrame.unionByName, completed_levels, candidates)
        .repartition(
            get_shuffle_partitions(spark) if completed_levels else len(_ROOT_CELLS),
            "level",
            "x",
            "y",
        )
        .groupBy("level", "x", "y")
        .applyInArrow(
            subdivide,
            "_cell long, _ids array<long>, _lats array<double>, _lons array<double>",
        )
    )


def _explode_cells(cells: list[tuple[int, int]], x: str, y: str) -> Column:
    return expr(
        f"inline(array({', '.join(f'struct({i}L AS {x}, {j}L AS {y})' for i, j in cells)}))"
    )


def _expand_child_cells(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", _explode_cells(_CHILD_CELLS, "dx", "dy")).select(
        "lat",
        "lon",
        "id",
        *named(
            level="level + 1",
            x=f"x * {_SPLIT_FACTOR} + dx",
            y=f"y * {_SPLIT_FACTOR} + dy",
        ),
    )


def _prune_candidates(candidates: DataFrame, cell_size: float) -> DataFrame:
    """Drop candidates that are farther from every point of the cell than its most central place.

    The difference of two squared distances is linear, so it is enough to check the best corner.
    """
    size = double(cell_size)
    with_distances = candidates.select(
        "*",
        *named(
            d2=f"pow(lon - (x + 0.5D) * {size}, 2) + pow(lat - (y + 0.5D) * {size}, 2)"
        ),
    )
    nearest_to_centre = with_distances.groupBy("x", "y").agg(
        *named(n="count(*)", best="min(struct(d2, lat, lon))")
    )
    return (
        join_group_summary(with_distances, nearest_to_centre, ["x", "y"])
        .where(
            f"d2 - best.d2 <= {size} * (abs(lat - best.lat) + abs(lon - best.lon)) + {_DISTANCE_TOLERANCE}"
        )
        .select(*candidates.columns)
    )


def _subdivide_cell(
    cell: pa.Table, sides: tuple[float, ...], centres_only: bool
) -> pa.Table:
    """Subdivide one cell, pruning each level's candidates as in :func:`_prune_candidates`.

    ``candidates`` concatenates the candidate lists of all active cells; ``counts`` holds their lengths.
    """
    ids, lats, lons = (cell[name].to_numpy() for name in ("id", "lat", "lon"))
    x, y = cell["x"].to_numpy()[:1], cell["y"].to_numpy()[:1]
    candidates = np.arange(len(ids))
    counts = np.array([len(ids)])
    leaf_tables = []
    for level in range(cell["level"][0].as_py(), len(sides)):
        cell_size = sides[level]
        is_last = level == len(sides) - 1
        cell_idx = np.repeat(np.arange(len(x)), counts)
        lat, lon = lats[candidates], lons[candidates]
        d2 = (lon - ((x + 0.5) * cell_size)[cell_idx]) ** 2 + (
            lat - ((y + 0.5) * cell_size)[cell_idx]
        ) ** 2
        starts = np.cumsum(counts) - counts
        min_d2 = np.minimum.reduceat(d2, starts)
        min_indices = np.flatnonzero(d2 == min_d2[cell_idx])
        best = min_indices[np.searchsorted(min_indices, starts)][cell_idx]
        keep = (
            d2 - d2[best]
            <= cell_size * (np.abs(lat - lat[best]) + np.abs(lon - lon[best]))
            + _DISTANCE_TOLERANCE
        )
        if is_last and centres_only:
            keep = best == np.arange(len(best))
        candidates = candidates[keep]
        cell_idx = cell_idx[keep]
        counts = np.bincount(cell_idx)

        is_leaf = (
            (counts <= _PLACES_PER_CELL)
            | (min_d2 > (_REMOTE_DISTANCE_CELLS * cell_size) ** 2)
            | is_last
        )
        offsets = pa.array(
            np.concatenate([[0], np.cumsum(counts[is_leaf])]), pa.int32()
        )
        leaf_candidates = candidates[is_leaf[cell_idx]]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[leaf_candidates])
            for values in (ids, lats, lons)
        ]
        cell_ids = ((level * _CELLS_PER_AXIS + x) * _CELLS_PER_AXIS + y)[is_leaf]
        leaf_tables.append(
            pa.table(
                [cell_ids, *list_arrays], names=["_cell", "_ids", "_lats", "_lons"]
            )
        )
        if is_leaf.all():
            break
        x = np.concatenate([x[~is_leaf] * _SPLIT_FACTOR + dx for dx, _ in _CHILD_CELLS])
        y = np.concatenate([y[~is_leaf] * _SPLIT_FACTOR + dy for _, dy in _CHILD_CELLS])
        candidates = np.tile(candidates[~is_leaf[cell_idx]], len(_CHILD_CELLS))
        counts = np.tile(counts[~is_leaf], len(_CHILD_CELLS))
    return pa.concat_tables(leaf_tables).combine_chunks()
