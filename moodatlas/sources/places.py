"""Read gazetteers of place names and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named
from moodatlas.sources.tables import read_table

_CSV_SCHEMA = (
    "lat double, lon double, name string, admin1 string, admin2 string, cc string"
)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Load places from Parquet, or from a ``.csv`` with the header ``lat,lon,name,admin1,admin2,cc``.

    CSV extracts carry no id, so one is derived from a place's fields.
    """
    if not path.rstrip("/").endswith(".csv"):
        return read_table(spark, path, "places")
    places = spark.read.csv(
        path, _CSV_SCHEMA, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return places.distinct().select(
        *named(
            place_id="xxhash64(to_json(struct(*)))",
            lat="lat",
            lon="lon",
            place_name="name",
        ),
        "admin1",
        "admin2",
        "cc",
    )
