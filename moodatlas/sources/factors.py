"""Read living-condition factors from CSV files with non-standard headers and missing values."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from moodatlas.functions.sql import named, quoted
from moodatlas.sources.tables import FACTOR_TYPES

_KNOWN_TYPES = {"area_id": "bigint", "code": "string", **FACTOR_TYPES}
# Ordered from narrowest to widest: each type can hold the values of those before it.
_TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")
_CORRUPT_RECORD_COLUMN = "_malformed"
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def clean_name(header: str) -> str:
    """Normalise a column name: ``cost.of.life`` becomes ``cost_of_life``, ``sun%`` becomes ``sun_pct``."""
    return re.sub(r"[\W_]+", "_", header.replace("%", "_pct")).strip("_").lower()


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read factor files with normalised column names and inferred numeric types; empty fields are null.

    All files must have the same header. Types are inferred in one pass, and columns with non-numeric
    values remain strings. Files are splittable across tasks unless a quoted value spans multiple
    lines.
    """
    options = _CSV_OPTIONS
    schema, has_malformed_records = _infer_schema(spark, path, options)
    if (
        has_malformed_records
        and not spark.read.text(path)
        .where("""regexp_count(value, '"') % 2 = 1""")
        .isEmpty()
    ):
        options = {**_CSV_OPTIONS, "multiLine": "true"}
        schema, _ = _infer_schema(spark, path, options)
    return (
        spark.read.options(**options)
        .csv(path, schema)
        .toDF(*map(clean_name, schema.names))
    )


def _infer_schema(
    spark: SparkSession, path: str, options: dict[str, str]
) -> tuple[StructType, bool]:
    """Return the inferred schema and whether any record looks malformed (wrong field count or leftover quote)."""
    header_schema = spark.read.options(**options).csv(path).schema
    raw_df = spark.read.options(**options).csv(
        path, StructType([*header_schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    )
    quoted_cols = list(map(quoted, header_schema.names))
    type_indices, has_malformed_records = raw_df.agg(
        *named(
            widths=f"array({', '.join(f'max({_narrowest_type_expr(column)})' for column in quoted_cols)})",
            broken=f"""any({_CORRUPT_RECORD_COLUMN} IS NOT NULL OR contains(concat_ws('', {", ".join(quoted_cols)}), '"'))""",
        )
    ).first()
    fields = [
        StructField(name, _resolve_column_type(name, type_index))
        for name, type_index in zip(header_schema.names, type_indices)
    ]
    return StructType(fields), bool(has_malformed_records)


def _narrowest_type_expr(column: str) -> str:
    """Build a SQL expression for the ``_TYPE_WIDENING_ORDER`` index of the narrowest type that fits a value."""
    integer_expr = (
        f"if({column} RLIKE '^[+-]?[0-9]+$', try_cast({column} AS bigint), NULL)"
    )
    return f"""CASE WHEN {integer_expr} BETWEEN {-(2**31)} AND {2**31 - 1} THEN 0 WHEN {integer_expr} IS NOT NULL THEN 1
        WHEN try_cast({column} AS double) IS NOT NULL THEN 2 WHEN {column} IS NOT NULL THEN 3 END"""


def _resolve_column_type(header: str, type_index: int | None) -> DataType:
    """Return the declared type for a known column, or the inferred type otherwise.

    This keeps a code such as ``01`` a string and an all-null factor numeric. The exception is a declared
    ``int`` column inferred as ``bigint`` or ``double``, which is widened to avoid data loss.
    """
    declared_type = _KNOWN_TYPES.get(clean_name(header))
    inferred_type = _TYPE_WIDENING_ORDER[-1 if type_index is None else type_index]
    needs_widening = declared_type == "int" and inferred_type in ("bigint", "double")
    return DataType.fromDDL(
        inferred_type if declared_type is None or needs_widening else declared_type
    )
