"""Read sentiment lexicons."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named
from moodatlas.sources.tables import read_table

_SENSE_SCHEMA = "_form string, _pos string, _polarity double, _intensity double"
# Penn Treebank tag for adverbs, which are treated as modifiers.
_ADVERB_POS_TAG = "RB"


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Load a lexicon from Parquet, or from an ``.xml`` file with one ``<word>`` per word sense.

    A sense has the attributes ``form``, ``pos``, ``polarity`` and ``intensity``. Text is scored without
    POS tagging, so senses are averaged within each part of speech and then across parts of speech.
    """
    if not path.rstrip("/").endswith(".xml"):
        return read_table(spark, path, "lexicon")
    return (
        spark.read.xml(path, rowTag="word", schema=_SENSE_SCHEMA, mode="FAILFAST")
        .where("_form != ''")
        .groupBy(*named(word="lower(_form)"), "_pos")
        .agg(
            *named(
                polarity="avg(coalesce(_polarity, 0))",
                intensity="avg(coalesce(_intensity, 1))",
            )
        )
        .groupBy("word")
        .agg(
            *named(
                polarity="avg(polarity)",
                intensity="avg(intensity)",
                is_modifier=f"any(_pos <=> '{_ADVERB_POS_TAG}')",
            )
        )
    )
