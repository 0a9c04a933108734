"""Read state and county boundaries from GeoJSON in WGS84 degrees."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named_without_pushdown, named
from moodatlas.sources.tables import read_table

STATE_LEVEL = 1
COUNTY_LEVEL = 2

_FEATURE_LINE_SUFFIXES = (".geojsonl", ".jsonl", ".ndjson")
_FEATURE_LINE_SCHEMA = "id bigint, properties map<string, string>, geometry string"


def read_boundaries(spark: SparkSession, path: str | None) -> DataFrame:
    """Load boundary features with their ``polygons`` from Parquet or newline-delimited GeoJSON.

    Shapefiles can be converted to newline-delimited GeoJSON (``.geojsonl``, ``.jsonl`` or ``.ndjson``).
    Each feature needs the properties ``NAME_1`` and ``VARNAME_1``, plus ``NAME_2`` for a county.
    """
    if not path:
        raise ValueError("No boundary source was given; pass the path of the outlines.")
    if not str(path).rstrip("/").endswith(_FEATURE_LINE_SUFFIXES):
        return with_polygons(read_table(spark, path, "boundaries"))
    features = spark.read.json(path, _FEATURE_LINE_SCHEMA, mode="FAILFAST").select(
        "*", *named(named_by="transform_keys(properties, (key, value) -> upper(key))")
    )
    return with_polygons(
        features.select(
            *named(
                feature_id="coalesce(id, xxhash64(map_values(properties), geometry))",
                adm_level=f"if(named_by['NAME_2'] IS NULL, {STATE_LEVEL}, {COUNTY_LEVEL})",
                name_1="named_by['NAME_1']",
                name_2="named_by['NAME_2']",
                varname_1="named_by['VARNAME_1']",
                geojson="geometry",
            )
        )
    )


def with_polygons(features: DataFrame) -> DataFrame:
    """Replace ``geojson`` with ``polygons``, nested as polygon, ring, vertex, [lon, lat], preserving nulls."""
    polygon_type = "array<array<array<double>>>"
    polygons_expr = f"""CASE get_json_object(geojson, '$.type')
        WHEN 'Polygon' THEN array(from_json(geojson, 'coordinates {polygon_type}').coordinates)
        WHEN 'MultiPolygon' THEN from_json(geojson, 'coordinates array<{polygon_type}>').coordinates END"""
    return features.select("*", named_without_pushdown(polygons=polygons_expr)).drop(
        "geojson"
    )
