"""Read and parse the JSON Lines post feed, and filter parsed posts."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.sql import named_without_pushdown, named
from moodatlas.session import ensure_parallelism
from moodatlas.sources.tables import read_table

# Reasons for rejecting a line, in validation order.
REJECTION_REASONS = ("blank", "malformed", "no_text", "no_location", "bad_location")
# Variants preserve each value's JSON type, which prevents coercion between 5 and "5".
POST_SCHEMA = "id variant, text variant, coordinates variant"

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_VALID_COORDINATES = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"


class FaultyFeedError(ValueError):
    """Raised in strict mode when the feed has ``n_faulty`` invalid lines; ``fault`` describes the first."""

    def __init__(self, n_faulty: int, line_id: int | None, line: str, fault: str):
        self.n_faulty = n_faulty
        self.line_id = line_id
        self.line = line
        self.fault = fault
        line_label = "a line" if line_id is None else f"line {line_id}"
        super().__init__(
            f"The feed has {n_faulty} faulty lines; {line_label} is {fault}: {line!r}"
        )


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``line`` per row from JSON Lines files, or from a ``.parquet`` table that also has ``line_id``."""
    is_parquet = str(path).rstrip("/").endswith(".parquet")
    return ensure_parallelism(
        read_table(spark, path, "post_lines")
        if is_parquet
        else spark.read.text(path).toDF("line")
    )


def decode_posts(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``status`` and, for ``ok`` rows, ``post_id, text, lat, lon``.

    Invalid lines never fail the job. Only top-level keys are matched, and coordinates use GeoJSON
    [lon, lat] order. For duplicate keys, the last value is used.
    """

    def cast_if_type(variant_expr: str, json_type: str, sql_type: str) -> str:
        return f"if(schema_of_variant({variant_expr}) = '{json_type}', try_cast({variant_expr} AS {sql_type}), NULL)"

    def cast_if_numeric(variant_expr: str) -> str:
        is_number = f"schema_of_variant({variant_expr}) NOT IN ('STRING', 'BOOLEAN')"
        return f"if({is_number}, try_cast({variant_expr} AS double), NULL)"

    coordinate_template = "try_variant_get(_post.coordinates, '$.coordinates[{}]')"
    status_expr = f"""CASE
        WHEN _post IS NULL THEN if(btrim(line, ' \\t') = '', 'blank', 'malformed')
        WHEN coalesce(text, '') = '' THEN 'no_text'
        WHEN _post.coordinates IS NULL OR is_variant_null(_post.coordinates) THEN 'no_location'
        WHEN {_VALID_COORDINATES} THEN 'ok'
        ELSE 'bad_location' END"""
    field_exprs = {
        "post_id": cast_if_type("_post.id", "BIGINT", "bigint"),
        "text": cast_if_type("_post.text", "STRING", "string"),
        "lat": cast_if_numeric("_lat"),
        "lon": cast_if_numeric("_lon"),
    }
    return (
        lines.select(
            "*",
            named_without_pushdown(
                _post=f"coalesce({_strict_json_expr(POST_SCHEMA)}, {_fallback_json_expr()})"
            ),
        )
        .select(
            "*",
            *named(
                _lon=coordinate_template.format(0), _lat=coordinate_template.format(1)
            ),
        )
        .select("*", named_without_pushdown(**field_exprs))
        .select("*", named_without_pushdown(status=status_expr))
        .select(
            *lines.columns,
            "status",
            *named(
                **{name: f"if(status = 'ok', {name}, NULL)" for name in field_exprs}
            ),
        )
    )


def parse_valid_posts(lines: DataFrame) -> DataFrame:
    """Parse lines and return the posts that have text and valid coordinates."""
    return decode_posts(lines).where("status = 'ok'").drop("line", "status")


def with_fault(parsed_posts: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the strict-mode error (blank, malformed or missing_key), or null.

    A key with a null value counts as present, and a post with empty text does not require coordinates.
    """
    keys_expr = "json_object_keys(line)"
    has_empty_text = "from_json(line, 'text string').text <=> ''"
    fault = f"""CASE WHEN status IN ('blank', 'malformed') THEN status
        WHEN status IN ('no_text', 'no_location') AND NOT (array_contains({keys_expr}, 'text')
            AND (array_contains({keys_expr}, 'coordinates') OR {has_empty_text})) THEN 'missing_key' END"""
    return parsed_posts.select("*", named_without_pushdown(fault=fault))


def split_valid_posts(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse once and return valid posts (see :func:`parse_valid_posts`) and raw rejected lines with their ``status``.

    If ``strict`` is set, raise :class:`FaultyFeedError` when any line has a ``fault``.
    """
    posts = decode_posts(lines)
    flagged_posts = (
        with_fault(posts) if strict else posts.select("*", *named(fault="string(NULL)"))
    )
    line_id_expr = "line_id" if "line_id" in lines.columns else "bigint(NULL)"
    checkpointed_posts, fault_metrics = checkpoint_with_metrics(
        flagged_posts.selectExpr(
            "* EXCEPT (line)", "if(status = 'ok', NULL, line) AS line"
        ),
        count="count(fault)",
        first=f"min(if(fault IS NULL, NULL, struct({line_id_expr}, left(line, 200), fault)))",
    )
    if fault_metrics["count"]:
        raise FaultyFeedError(fault_metrics["count"], *fault_metrics["first"])
    return (
        checkpointed_posts.where("status = 'ok'").drop("line", "status", "fault"),
        checkpointed_posts.where("status != 'ok'").select(*lines.columns, "status"),
    )


def filter_valid_coordinates(posts: DataFrame) -> DataFrame:
    """Keep parsed posts with valid coordinates, replacing ``coordinates`` with ``lat`` and ``lon``."""
    coordinate_cols = named(
        lat="get(coordinates.coordinates, 1)", lon="get(coordinates.coordinates, 0)"
    )
    return (
        posts.select("*", *coordinate_cols)
        .where(_VALID_COORDINATES)
        .drop("coordinates")
    )


def filter_nonempty_text(posts: DataFrame) -> DataFrame:
    """Drop parsed posts with null or empty text; whitespace-only text is kept."""
    return posts.where("text != ''")


def filter_geotagged(posts: DataFrame) -> DataFrame:
    """Keep parsed posts that have both valid coordinates and non-empty text."""
    return filter_valid_coordinates(filter_nonempty_text(posts))


def _strict_json_expr(schema: str) -> str:
    """Build a SQL expression that parses ``line`` with ``schema``, or is null unless it is exactly one JSON object.

    Spark's parser stops after the first value. To detect trailing content, a sentinel is appended
    and must be parsed as the second array element. The sentinel is the line's own MD5 hash, so the
    input cannot forge it.
    """
    parsed_expr = f"""from_json(
        concat('{{"items":[', line, ',{{"_marker":"', md5(line), '"}}]}}'),
        'items array<struct<{schema}, _marker string>>, broken string',
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'broken'))"""
    is_single_object = "json.broken IS NULL AND size(json.items) = 2 AND get(json.items, 1)._marker = md5(line)"
    return f"transform(array({parsed_expr}), json -> if({is_single_object}, get(json.items, 0), NULL))[0]"


def _fallback_json_expr() -> str:
    """Build a fallback SQL expression for the rare post with nested duplicate keys, which variants reject.

    Only scalar values are needed from a post, so each is parsed separately.
    """

    def extract_coordinates(sql_type: str) -> str:
        return f"from_json(line, 'coordinates struct<coordinates: {sql_type}>').coordinates.coordinates"

    first_pair_expr = rf"regexp_extract({extract_coordinates('string')}, r'^\[([^,\[{{\x22]+,[^,\[{{\x22]+)[,\]]')"
    lon_lat_expr = (
        f"if({extract_coordinates('array<string>')} IS NULL, '', {first_pair_expr})"
    )
    point_expr = f"""try_parse_json('{{"coordinates":[' || {lon_lat_expr} || ']}}')"""
    return f"""transform(array({_strict_json_expr("coordinates string")}), post -> if(post IS NULL, NULL, struct(
        from_json(line, 'id variant').id AS id, from_json(line, 'text variant').text AS text,
        if(post.coordinates IS NULL, NULL, {point_expr}) AS coordinates, post._marker AS _marker)))[0]"""
