"""Read and write the headerless ``state,score`` files passed from scoring to analysis.

There are two dialects. Unquoted lines are split at the last comma, so a state such as
``Washington, D.C.`` is parsed correctly. This module writes standard CSV, quoted where needed, with
a metadata file that identifies the dialect. :func:`read_scores` reads both.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import named_without_pushdown, named
from moodatlas.sources.folders import Folder, create_writer

_METADATA_FILE = "_scores.json"
_SCHEMA = "state string, score double"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def decode_scores(lines: DataFrame) -> DataFrame:
    """Parse each unquoted ``line``, adding ``status``, a trimmed uppercase ``state`` and a finite ``score``.

    The status is ``no_comma``, ``no_state``, ``no_score`` or ``ok``; unparseable values are null.
    """
    state_expr = "substring(line, 1, length(line) - length(_tail) - 1)"
    is_number = f"contains(line, ',') AND trim(_tail) RLIKE r'{_DECIMAL_NUMBER}'"
    status_expr = """CASE WHEN NOT contains(line, ',') THEN 'no_comma' WHEN state IS NULL THEN 'no_state'
        WHEN score IS NULL THEN 'no_score' ELSE 'ok' END"""
    return (
        lines.select("*", *named(_tail="substring_index(line, ',', -1)"))
        .select(
            "*",
            named_without_pushdown(
                _name=f"upper(trim({state_expr}))",
                _number=f"if({is_number}, double(_tail), NULL)",
            ),
        )
        .select("*", *named(state="nullif(_name, '')", score=finite_or_null("_number")))
        .select(*lines.columns, *named(status=status_expr), "state", "score")
    )


def rejected_scores(lines: DataFrame) -> DataFrame:
    """Return the unquoted lines that fail validation, unchanged, with their ``status``."""
    return decode_scores(lines).where("status != 'ok'").select(*lines.columns, "status")


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unquoted score files as one ``line`` per row."""
    return spark.read.text(path).toDF("line")


def decode_quoted_scores(lines: DataFrame) -> DataFrame:
    """Parse each standard CSV ``line`` into a trimmed uppercase ``state`` and finite ``score`` (null if invalid)."""
    return _normalise_scores(
        lines.select(inline(array(from_csv("line", _SCHEMA, _LOSSLESS_CSV_OPTIONS))))
    )


def read_scores(
    spark: SparkSession, path: str, quoted: bool | None = None
) -> DataFrame:
    """Read score files into a trimmed uppercase ``state`` and finite ``score`` (null if invalid).

    ``path`` is a directory, file or glob pattern. ``quoted`` selects the dialect; by default, files
    are treated as quoted if their directory contains a metadata file.
    """
    has_metadata = read_score_metadata(spark, path) is not None
    if not has_metadata and Folder(spark, path).holder().count("_temporary"):
        raise FileNotFoundError(
            f"{path} is only half written; run the job that writes it again."
        )
    if has_metadata if quoted is None else quoted:
        return _normalise_scores(read_score_csv(spark, path))
    return decode_scores(read_score_lines(spark, path)).select("state", "score")


def write_score_csv(
    scores: DataFrame, path: str, overwrite: bool = False, origin: str = ""
) -> None:
    """Write ``state`` and ``score`` as headerless CSV; non-finite scores are written as null.

    The metadata file is written last, so it also serves as a completion marker. It records ``origin``
    so callers can check the output's provenance.
    """
    observation = Observation()
    observed_scores = scores.select(
        "state", *named(score=finite_or_null("score"))
    ).observe(
        observation,
        *named(breaks=r"count_if(contains(state, '\n') OR contains(state, '\r'))"),
    )
    create_writer(observed_scores, path, overwrite).options(
        **_LOSSLESS_CSV_OPTIONS
    ).csv(path)
    metadata = {
        "format": "csv",
        "origin": origin,
        "line_breaks": observation.get["breaks"] > 0,
    }
    Folder(scores.sparkSession, path).write_note(_METADATA_FILE, metadata)


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back exactly what :func:`write_score_csv` wrote.

    Files are splittable across tasks unless the metadata indicates that a state contains a line break.
    """
    is_multiline = (read_score_metadata(spark, path) or {}).get("line_breaks", False)
    # Spark's default nullValue is the empty string, which would also read a quoted "" as null.
    return spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, multiLine=is_multiline, nullValue="\0"
    ).csv(path, _SCHEMA)


def read_score_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the metadata that :func:`write_score_csv` wrote for the files at ``path``, or None if missing."""
    return Folder(spark, path).holder().read_note(_METADATA_FILE)


def _normalise_scores(scores: DataFrame) -> DataFrame:
    return scores.select(
        *named(state="nullif(upper(trim(state)), '')", score=finite_or_null("score"))
    )
