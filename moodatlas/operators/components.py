"""Connected components of an undirected graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import named
from moodatlas.operators.joins import join_salted


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is the smallest node in its component.

    ``raw_edges_df`` has the bigint columns ``node`` and ``other``. Edge direction, duplicates,
    self-loops and nulls are ignored. Each iteration attaches a node's neighbours to the smallest of
    them (hooking) and redirects every edge to its target's parent (pointer jumping), until every
    component is a star. No group is ever collected into one task: parents come from a partial
    aggregate, and the parent lookup joins are salted for high-degree nodes.
    """
    edges_df, num_changed = _stored(
        raw_edges_df.select("node", "other", lit(True).alias("moved"))
    )
    while num_changed:
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, other, other, NULL) AS (node, parent)"
        )
        parents_df = checkpoint(
            endpoints_df.groupBy("node").agg(
                *named(parent="min(parent)", copies="count(*)")
            )
        )
        with_parent_df = join_salted(edges_df, parents_df, "node").drop("copies")
        edges_df, num_changed = _stored(
            join_salted(
                with_parent_df, parents_df.toDF("other", "beyond", "copies"), "other"
            ).select(
                *named(
                    node="if(other = parent, node, parent)",
                    other="coalesce(beyond, other)",
                    moved="other != parent OR beyond IS NOT NULL",
                )
            )
        )
    return edges_df.select("node", *named(root="other"))


def _stored(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Orient edges to the smaller node, deduplicate and checkpoint; return them and the number changed."""
    deduplicated_df, metrics = checkpoint_with_metrics(
        edges_df.where("node != other")
        .select(
            *named(node="greatest(node, other)", other="least(node, other)"), "moved"
        )
        .groupBy("node", "other")
        .agg(*named(moved="bool_or(moved)")),
        moved="count_if(moved)",
    )
    return deduplicated_df.drop("moved"), metrics["moved"]
