"""Lexicon-based sentiment scores from -1 to 1, computed in the JVM on whole texts."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    struct,
)

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import array_literal, named_without_pushdown, named
from moodatlas.functions.text import (
    longest_of,
    normalise_sentiment_text,
    sentiment_tokens,
    words,
)
from moodatlas.operators.joins import LookupTable
from moodatlas.session import rows_per_task

# Negation words, and the multipliers for negation and exclamation marks.
NEGATIONS = ("no", "not", "never", "n't")
NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25

# Maximum size, in 64-bit words, of the Bloom filter applied to substrings before the lookup join.
_FILTER_WORDS = 1 << 17


class Lexicon:
    """A table of ``word, polarity, intensity, is_modifier``, prepared for scoring texts.

    A lexicon that fits in one task is inlined in the query plan, so scoring needs no shuffle. A larger
    one is joined to the texts' words and substrings. Neither strategy restricts the lexicon's entries.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        # Negations and the exclamation mark get null-polarity entries, unless the lexicon scores them.
        entries = (
            spark.tvf.explode(lit([*NEGATIONS, "!"]))
            .toDF("word")
            .unionByName(table, allowMissingColumns=True)
            .select(
                "word",
                struct(
                    "polarity",
                    *named(
                        intensity="if(is_modifier, intensity, NULL)",
                        exclaims="word = '!'",
                    ),
                    col("word").isin(*NEGATIONS).alias("negates"),
                ).alias("entry"),
                *named(
                    is_symbol=r"polarity IS NOT NULL AND word RLIKE r'\P{L}'",
                    hash="hash(word)",
                ),
            )
        )
        head = entries.limit(rows_per_task(spark) + 1).toArrow().to_pylist()
        if len(head) <= rows_per_task(spark):
            self._inline = _build_bucketed_maps(head)
            self._lookup = None
            symbols = [row["word"] for row in head if row["is_symbol"]]
            self._symbol = lit(longest_of(symbols) if symbols else None)
        else:
            self._inline = None
            self._lookup = LookupTable(
                entries.groupBy("word").agg(*named(entry="max(entry)"))
            )
            self._symbols = _SymbolTable(
                entries.where("is_symbol").select("word").distinct()
            )

    def score(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add the number of ``assessments`` and their mean ``score``, which is 0 if there are none.

        Each lexicon word is assessed at its polarity, except that a modifier directly before
        another lexicon word multiplies that word by its intensity instead. A negation directly
        before the word or its modifier inverts the intensity, and finally multiplies the
        assessment by -0.5. Before that, each ``!`` multiplies the latest assessment by 1.25,
        clamped to [-1, 1].
        """
        polarity = "_entries[i].polarity"
        modifier = "get(_entries, i - 1).intensity"
        is_negated = f"""(get(_entries, i - 1).negates
            OR {modifier} IS NOT NULL AND get(_entries, i - 2).negates)"""
        adjusted_polarity = f"""CASE WHEN {modifier} IS NULL THEN {polarity}
            WHEN {is_negated} THEN {polarity} / {modifier} ELSE {polarity} * {modifier} END"""
        # Keep the latest assessment pending in `open`, because exclamation marks may still follow it.
        score_expr = f"""aggregate(
            array_compact(transform(_entries, (entry, i) -> if(entry IS NULL, NULL, i))),
            struct(0 AS count, 0D AS closed, 0D AS open, 0D AS factor),
            (t, i) -> CASE
                WHEN {polarity} IS NOT NULL
                    AND (_entries[i].intensity IS NULL OR get(_entries, i + 1).polarity IS NULL)
                THEN struct(
                    t.count + 1 AS count, t.closed + t.open * t.factor AS closed,
                    {clamp(adjusted_polarity, -1, 1)} AS open, if({is_negated}, {NEGATION_FACTOR}D, 1) AS factor)
                WHEN _entries[i].exclaims
                THEN struct(
                    t.count AS count, t.closed AS closed,
                    {clamp(f"t.open * {EXCLAMATION_FACTOR}D", -1, 1)} AS open, t.factor AS factor)
                ELSE t END,
            t -> struct(t.count AS assessments,
                (t.closed + t.open * t.factor) / greatest(t.count, 1) AS score))"""
        if self._lookup is None:
            tagged = self._tag(df, sentiment_tokens(col(text), self._symbol))
        else:
            with_patterns = self._symbols.with_pattern(
                df, normalise_sentiment_text(col(text))
            )
            tagged = self._tag(
                with_patterns, sentiment_tokens(col(text), col("_symbol"))
            )
        return tagged.select(*df.columns, expr(f"inline(array({score_expr}))"))

    def plain_score(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``words``, ``known_words`` and ``plain_score``, the known words' mean polarity."""
        total = "aggregate(_known, 0D, (total, polarity) -> total + polarity)"
        return (
            self._tag(df, words(col(text)))
            .select("*", *named(_known="array_compact(_entries.polarity)"))
            .select(
                *df.columns,
                named_without_pushdown(
                    words="size(_entries)",
                    known_words="size(_known)",
                    plain_score=f"{total} / greatest(size(_known), 1)",
                ),
            )
        )

    def occurrences(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Return one row per occurrence of a lexicon word, with its ``word`` and ``polarity``."""
        return (
            self._tag(df, words(col(text)))
            .select(
                *df.columns,
                expr("inline(arrays_zip(_tokens, _entries)) AS (word, _entry)"),
            )
            .where("_entry.polarity IS NOT NULL")
            .select(*df.columns, "word", "_entry.polarity")
        )

    def _tag(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add the parallel arrays ``_tokens`` and ``_entries``; unknown words have null entries."""
        tokenised = df.withColumn("_tokens", tokens)
        if self._lookup is None:
            entries = "transform(_tokens, token -> _maps[hash(token) & (size(_maps) - 1)][token])"
            return tokenised.withColumn("_maps", self._inline).select(
                "*", *named(_entries=entries)
            )

        with_ids = checkpoint(
            tokenised.withColumn("_row", monotonically_increasing_id())
        )
        distinct_tokens = with_ids.select(
            "_row", *named(word="explode(array_distinct(_tokens))")
        )
        entry_maps = (
            self._lookup.join(distinct_tokens, "word")
            .groupBy("_row")
            .agg(*named(_map="map_from_entries(collect_list(struct(word, entry)))"))
        )
        return with_ids.join(entry_maps, "_row", "left").select(
            "*", *named(_entries="transform(_tokens, token -> _map[token])")
        )


class _SymbolTable:
    """A lookup of symbols (entries containing a non-letter) for lexicons too large for a single regex."""

    def __init__(self, symbols: DataFrame):
        self._lookup = LookupTable(symbols.select("word", *named(piece="binary(word)")))
        num_slots = min(1 << self._lookup.rows.bit_length(), _FILTER_WORDS)
        slot = f"shiftright(hash(piece), 6) & {num_slots - 1}"
        bit = "hash(piece) & 63"
        slots = self._lookup.table.groupBy(*named(slot=slot)).agg(
            *named(
                bits=f"bit_or(shiftleft(1L, {bit}))",
                lengths="collect_set(length(piece))",
            )
        )
        bits, lengths = [0] * num_slots, set()
        for row in slots.collect():
            bits[row.slot] = row.bits
            lengths.update(row.lengths)
        # Bytes, unlike characters, can be sliced without scanning the text from its start.
        self._candidates = f"""array_distinct(flatten(transform({array_literal(lengths, "int")}, n -> filter(
            transform(sequence(1, greatest(length(_bytes) - n + 1, 1)), i -> substring(_bytes, i, n)),
            piece -> bit_get({array_literal(bits, "bigint")}[{slot}], {bit}) = 1))))"""

    def with_pattern(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``_symbol``: a regex matching the symbols found in each row's text, longest first."""
        with_ids = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        substrings = with_ids.select(
            "_row", text.cast("binary").alias("_bytes")
        ).select("_row", *named(piece=f"explode({self._candidates})"))
        escaped = r"regexp_replace(word, r'\p{Punct}', r'\\$0')"
        longest_first = f"sort_array(collect_list(struct(length(piece), {escaped} AS pattern)), false)"
        patterns = (
            self._lookup.join(substrings, "piece")
            .groupBy("_row")
            .agg(*named(_symbol=f"array_join({longest_first}.pattern, '|')"))
        )
        return with_ids.join(patterns, "_row", "left")


def score_with(
    df: DataFrame, scorer: Callable[[Column], Column], text: str = "text"
) -> DataFrame:
    """Add a ``score`` using a custom scorer: any column function or UDF that maps text to a number."""
    return df.withColumn("score", scorer(col(text)).cast("double"))


def _build_bucketed_maps(entries: list[dict]) -> Column:
    """Hash-bucket the lexicon into an array of small maps, because Spark map lookups are linear scans."""
    buckets: list[dict] = [{} for _ in range(2 << len(entries).bit_length())]
    for row in sorted(entries, key=lambda row: row["entry"]["polarity"] is not None):
        buckets[row["hash"] % len(buckets)][row["word"]] = row["entry"]
    entry_schema = "struct<polarity: double, intensity: double, exclaims: boolean, negates: boolean>"
    return from_json(lit(json.dumps(buckets)), f"array<map<string, {entry_schema}>>")
