"""Plot-ready tables for charts and maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from moodatlas.functions.projection import albers
from moodatlas.functions.sql import named
from moodatlas.operators.outlines import map_vertices, explode_rings
from moodatlas.operators.regions import build_bar_chart_table, build_choropleth_table
from moodatlas.plans.inputs import load_score_moments
from moodatlas.sources.boundaries import STATE_LEVEL, with_polygons
from moodatlas.sources.tables import load


def state_bar_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bar chart table of the happiest states, with bars positioned by ascending mean score."""
    return build_bar_chart_table(load_score_moments(spark, data_dir), "state", "mean")


def state_map_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected vertices of the state boundaries, each with its state's mean and colour class.

    Boundaries are left-joined to scores by name, so states without scores have a null mean and class.
    """
    choropleth = build_choropleth_table(
        load_score_moments(spark, data_dir).select(*named(region="state", value="mean"))
    )
    states = load(spark, data_dir, "boundaries").where(f"adm_level = {STATE_LEVEL}")
    return (
        explode_rings(map_vertices(with_polygons(states), albers))
        .join(choropleth, expr("upper(name_1) = region"), "left")
        .select("*", posexplode("ring"))
        .select(
            "feature_id",
            "polygon_no",
            "ring_no",
            *named(
                vertex_no="pos + 1",
                x="col[0]",
                y="col[1]",
                state="upper(name_1)",
                avg_sent="value",
            ),
            "map_class",
        )
    )
