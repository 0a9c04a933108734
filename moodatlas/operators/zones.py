"""Sentiment hot and cold spot analysis, independent of administrative boundaries (Getis and Ord, 1992)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import double, named
from moodatlas.functions.tails import apply_as_udf, chi_squared_tail
from moodatlas.operators.components import connected_components
from moodatlas.operators.ordering import with_positions
from moodatlas.operators.surroundings import join_within_radius

# Scores with a standard deviation below this are treated as constant.
_MIN_STDDEV = 1e-9


def find_mood_zones(
    places: DataFrame,
    posts: DataFrame,
    radius_km: float = 25.0,
    min_posts: int = 30,
    fdr: float = 0.05,
) -> DataFrame:
    """Return ``n``, ``avg_sent``, ``z``, ``mood`` and ``zone_id`` per ``place_id``, from posts within ``radius_km``.

    ``z`` compares the local mean with that of an equally sized random sample of all posts; it requires at
    least ``min_posts`` posts in range, but not every post. ``mood`` is ``happier`` or ``unhappier`` where the
    difference is significant according to :func:`find_fdr_threshold`, otherwise null. Places with the same
    mood within ``radius_km`` of each other form one zone, identified by its lowest ``place_id``. Both
    DataFrames need ``lat`` and ``lon``, and ``posts`` also needs ``score``.
    """
    places = places.select("place_id", "lat", "lon")
    scored, global_stats = checkpoint_with_metrics(
        posts.select("lat", "lon", *named(total="score", n="1L")),
        n="count(*)",
        mean="avg(total)",
        sd="stddev_pop(total)",
    )
    local_stats = (
        join_within_radius(places, scored, radius_km, {"n": "sum", "total": "sum"})
        .groupBy("place_id")
        .agg(*named(n="sum(n)", avg_sent="sum(total) / sum(n)"))
    )
    n_posts, mean, sd = (double(global_stats[name]) for name in ("n", "mean", "sd"))
    z = f"""if(n >= {min_posts} AND n < {n_posts} AND {sd} >= {_MIN_STDDEV},
        (avg_sent - {mean}) / ({sd} * sqrt(({n_posts} - n) / (n * ({n_posts} - 1)))), NULL)"""
    z_scores = checkpoint(
        places.join(local_stats, "place_id", "left")
        .fillna(0, "n")
        .select("*", *named(z=z))
    )

    threshold = double(find_fdr_threshold(z_scores, "place_id", fdr))
    classified = z_scores.select(
        "*",
        *named(
            mood=f"if(abs(z) >= {threshold}, if(z > 0, 'happier', 'unhappier'), NULL)"
        ),
    )
    nodes = classified.where("mood IS NOT NULL").select(
        "lat", "lon", "mood", *named(node="place_id")
    )
    # Places in a matched cell are already connected, so one edge to the cell's lowest ID is enough.
    edges = join_within_radius(
        nodes,
        nodes.withColumnRenamed("node", "other"),
        radius_km,
        {"other": "min"},
        ["mood"],
    )
    return classified.join(
        connected_components(edges).toDF("place_id", "root"), "place_id", "left"
    ).select(
        "place_id",
        "n",
        "avg_sent",
        "z",
        "mood",
        *named(zone_id="if(mood IS NULL, NULL, coalesce(root, place_id))"),
    )


def find_fdr_threshold(z_scores: DataFrame, key: str, fdr: float) -> float | None:
    """Return the smallest absolute ``z`` significant under two-sided Benjamini-Hochberg (1995), or None."""
    ranked = with_positions(
        z_scores.where("z IS NOT NULL").select(key, "z"), place=["-abs(z)", key]
    )
    critical_p = col("place") * fdr / max(ranked.count(), 1)
    return (
        ranked.where(apply_as_udf(chi_squared_tail, "z * z", "1") <= critical_p)
        .selectExpr("min(abs(z))")
        .first()[0]
    )
