"""The schemas of the standard tables, and reading them from a folder of ``NAME.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column types of the living-condition factors recorded for states and smaller areas.
FACTOR_TYPES = {
    "cost_of_life": "double",
    "crime_rate": "double",
    "unemployment": "double",
    "sun_pct": "int",
    "hours_of_sun": "int",
    "clear_days": "int",
}
FACTORS = tuple(FACTOR_TYPES)

_FACTOR_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FACTOR_TYPES.items())

SCHEMAS = {
    "post_lines": "line_id bigint, line string",
    "posts": (
        "post_id bigint, user_id bigint, created_at timestamp, received_at timestamp, lang string,"
        " text string, coordinates struct<type: string, coordinates: array<double>>"
    ),
    "score_lines": "line_id bigint, line string",
    "scores": "score_id bigint, state string, score double",
    "draws": "fit_id bigint, param string, chain int, iter bigint, value double",
    "area_factors": f"area_id bigint, code string, {_FACTOR_FIELDS}",
    "state_factors": f"code string, {_FACTOR_FIELDS}",
    "state_codes": "code string, state string",
    "places": (
        "place_id bigint, lat double, lon double, place_name string, admin1 string, admin2 string,"
        " cc string"
    ),
    "boundaries": (
        "feature_id bigint, adm_level int, name_1 string, name_2 string, varname_1 string,"
        " geojson string"
    ),
    "lexicon": "word string, polarity double, intensity double, is_modifier boolean",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the schema of ``table_name``, raising ``ValueError`` if a column is missing."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    require_columns(spark.read.parquet(path), df.columns, path)
    return df


def require_columns(df: DataFrame, required_cols: Iterable[str], path: str) -> None:
    """Raise if a required column is missing, since an explicit read schema would silently fill it with nulls."""
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in existing_cols
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}.")
