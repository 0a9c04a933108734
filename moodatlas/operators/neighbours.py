"""Region adjacency and spatial autocorrelation (Moran, 1950; Anselin, 1995)."""

from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import double, named, quoted
from moodatlas.operators.outlines import explode_rings

# Values with a variance below this threshold are treated as constant.
_MIN_VARIANCE = 1e-18


def find_adjacent_pairs(features: DataFrame, key: str = "feature_id") -> DataFrame:
    """Return ``key`` and ``neighbour``, in both directions, for features whose ``polygons`` share a vertex.

    Uses an equi-join on the vertices, so the cost scales with the length of the borders.
    """
    vertices = checkpoint(
        explode_rings(features.select(quoted(key), "polygons"))
        .select(quoted(key), *named(vertex="explode(ring)"))
        .select(quoted(key), *named(_lon="vertex[0] + 0D", _lat="vertex[1] + 0D"))
        .distinct()
    )
    pairs = vertices.join(
        vertices.withColumnRenamed(key, "neighbour").hint("merge"), ["_lon", "_lat"]
    )
    return (
        pairs.where(f"{quoted(key)} != neighbour")
        .select(quoted(key), "neighbour")
        .distinct()
    )


def local_moran(
    regions: DataFrame, pairs: DataFrame, value: str, key: str = "feature_id"
) -> DataFrame:
    """Add each region's ``neighbours``, ``scored_neighbours``, ``neighbour_avg``, ``local_i`` and ``moran_i``.

    A neighbour is scored if its ``value`` is not null. The statistics use only regions with both a
    value and a scored neighbour; ``moran_i`` is the mean of their ``local_i``. Both are null with
    fewer than two such regions or without variation among them.
    """
    value_col = quoted(value)
    neighbour_stats = (
        pairs.join(
            regions.select(*named(neighbour=quoted(key), _value=value_col)),
            "neighbour",
            "left",
        )
        .groupBy(quoted(key))
        .agg(
            *named(
                neighbours="int(count(*))",
                scored_neighbours="int(count(_value))",
                neighbour_avg="avg(_value)",
            )
        )
    )
    eligible_value = f"if(neighbour_avg IS NULL, NULL, {value_col})"
    joined, metrics = checkpoint_with_metrics(
        regions.join(neighbour_stats, key, "left").fillna(
            0, ["neighbours", "scored_neighbours"]
        ),
        mean=f"avg({eligible_value})",
        variance=f"if(var_pop({eligible_value}) < {_MIN_VARIANCE}, NULL, var_pop({eligible_value}))",
        covariance=f"covar_pop({value_col}, neighbour_avg)",
    )
    mean = double(metrics["mean"])
    variance = double(metrics["variance"])
    return joined.select(
        "*",
        *named(
            local_i=f"({value_col} - {mean}) * (neighbour_avg - {mean}) / {variance}",
            moran_i=f"{double(metrics['covariance'])} / {variance}",
        ),
    )
