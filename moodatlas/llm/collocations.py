"""Mine collocations from streams of n-gram counts sorted in prefix and suffix order.

The layout follows Heafield et al., "Scalable modified Kneser-Ney language model estimation"
(2013). In prefix order, a phrase sorts directly before all phrases that start with it. When the streams
for each length advance in lockstep, the current shorter entries are therefore prefixes of the current
longer one, and an entry's extensions are all read before its stream advances. Suffix order does the same
for suffixes. No hash lookups are needed, and the streams are range-partitioned evenly regardless of
prefix boundaries, so even a word that starts a third of all phrases does not become a hot key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, spark_partition_id, struct

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import named, over
from moodatlas.llm.phrase_counts import count_phrases
from moodatlas.session import get_shuffle_partitions, run_concurrently

# The trailing space keeps "a" next to "a b" even if a word continues with a character that sorts before a space.
_PREFIX_ORDER = "if(n_words = 0, '', phrase || ' ')"
_SUFFIX_ORDER = (
    "if(n_words = 0, '', array_join(reverse(split(phrase, ' ')), ' ') || ' ')"
)
_ENTRY_COLUMNS = ["lang", "phrase", "n_words", "count"]
_MERGED_SCHEMA = "lang string, phrase string, n_words int, count bigint, parts array<bigint>, extension bigint"
# Maximum number of partial top-k lists that one task merges for a language.
_TOP_K_BUCKETS = 8


def mine_collocations(
    docs: DataFrame,
    *,
    longest: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    **options,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for each collocation in the full texts.

    Candidates are phrases of 2 to ``longest`` words with a count ``a`` of at least ``min_count``.
    Each split into a prefix and suffix, with counts ``l`` and ``r``, scores ``floor(1000000 a a / (l r))``
    in exact arithmetic. The lowest score is used, with ties going to the leftmost split. ``n`` is the
    language's total word count. A candidate is dropped if a longer one containing it accounts for at
    least ``absorbed_percent`` of its count.

    Tokenisation, nulls, duplicate rows, extra columns, empty input and ``options`` are handled as in
    :func:`~moodatlas.llm.phrase_counts.count_phrases`.
    """
    counts = checkpoint(count_phrases(docs, longest, min_count, **options))
    return score_phrases(with_part_counts(counts, longest), absorbed_percent)


def with_part_counts(counts: DataFrame, longest: int) -> DataFrame:
    """Return the multi-word phrases of the materialised ``counts`` with ``lefts``, ``rights`` and ``extension``.

    Element k of the two arrays is the count of the phrase's first or last k words, for k below ``n_words``.
    ``extension`` is the highest count of a phrase with one more word on either side, or 0. Every
    subphrase must be present in ``counts``, which holds if they were filtered by a minimum count.
    """
    passes = [
        partial(_merge_part_counts, counts, order, longest)
        for order in (_PREFIX_ORDER, _SUFFIX_ORDER)
    ]
    prefix_df, suffix_df = run_concurrently(counts.sparkSession, passes)
    return (
        prefix_df.withColumnRenamed("parts", "lefts")
        .unionByName(
            suffix_df.withColumnRenamed("parts", "rights"), allowMissingColumns=True
        )
        .groupBy(*_ENTRY_COLUMNS)
        .agg(
            *named(lefts="max(lefts)", rights="max(rights)", extension="max(extension)")
        )
    )


def score_phrases(phrases: DataFrame, absorbed_percent: int) -> DataFrame:
    """Filter and score the output of :func:`with_part_counts` as described in :func:`mine_collocations`."""

    def cast_to_decimal(expr: str) -> str:
        return f"CAST({expr} AS decimal(19, 0))"

    splits_expr = f"""transform(sequence(1, n_words - 1), k -> struct(
        ({cast_to_decimal("count")} * count * 1000000) div ({cast_to_decimal("lefts[k]")} * rights[n_words - k]) AS score,
        k, lefts[k] AS l, rights[n_words - k] AS r))"""
    return (
        phrases.where(
            f"extension = 0 OR {cast_to_decimal('extension')} * 100 < {cast_to_decimal('count')} * {absorbed_percent}"
        )
        .select(
            "lang",
            "phrase",
            *named(a="count", n="lefts[0]", cut=f"array_min({splits_expr})"),
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language with a 1-based ``rank``, by score, then count, then phrase bytes.

    The top k are computed per bucket and then merged, so that no task sorts an entire language.
    """
    n_buckets = get_shuffle_partitions(collocations.sparkSession)
    rank_expr = (
        f"bigint(row_number() {over(['lang', 'part'], 'score DESC, a DESC, phrase')})"
    )
    while True:
        bucketed_df = collocations.withColumn(
            "part", F.expr(f"pmod(xxhash64(phrase), {n_buckets})")
        )
        collocations = (
            bucketed_df.withColumn("rank", F.expr(rank_expr))
            .where(col("rank") <= top_k)
            .drop("part")
        )
        if n_buckets == 1:
            return collocations
        n_buckets = -(-n_buckets // _TOP_K_BUCKETS)


def _merge_part_counts(counts: DataFrame, order: str, longest: int) -> DataFrame:
    """Return the multi-word entries with their ``parts`` and ``extension`` for one sort order.

    Each range partition is seeded with the entries that were current at the end of the previous one.
    Only those boundary entries are collected to the driver: one per partition and phrase length.
    """
    keyed_df = counts.select(*_ENTRY_COLUMNS, *named(key=order))
    sorted_df = keyed_df.repartitionByRange("lang", "key").sortWithinPartitions(
        "lang", "key"
    )
    indexed_df = checkpoint(
        sorted_df.select(*_ENTRY_COLUMNS, *named(place="monotonically_increasing_id()"))
    )
    boundaries_df = (
        indexed_df.where(f"n_words < {longest}")
        .groupBy(spark_partition_id(), "n_words")
        .agg(max_by(struct(*indexed_df.columns), "place").alias("entry"))
        .select("entry.*")
    )
    broadcast_boundaries = counts.sparkSession.sparkContext.broadcast(
        boundaries_df.toArrow().sort_by("place")
    )

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = broadcast_boundaries.value
        for batch in batches:
            entries = entries[
                : np.searchsorted(entries["place"], batch["place"][0].as_py())
            ].cast(batch.schema)
            carryover = entries.take(
                np.unique(_stream_positions(entries, longest)[-1:])
            )
            entries = pa.concat_tables([carryover, pa.table(batch)]).combine_chunks()
            yield from _merge(entries, len(carryover), longest).to_batches()

    return indexed_df.mapInArrow(merge_batches, _MERGED_SCHEMA).where("n_words > 1")


def _stream_positions(entries: pa.Table, longest: int) -> np.ndarray:
    """For each entry, return the index of the most recent entry of each length below ``longest``."""
    matches_length = entries["n_words"].to_numpy()[:, None] == np.arange(longest)
    return np.maximum.accumulate(matches_length * np.arange(len(entries))[:, None])


def _merge(entries: pa.Table, n_carryover: int, longest: int) -> pa.Table:
    """Merge-join one batch of the streams. The first ``n_carryover`` entries only report extensions found in it."""
    lengths = entries["n_words"].to_numpy()
    counts = entries["count"].to_numpy()
    cursors = _stream_positions(entries, longest)
    is_carryover = np.arange(len(entries)) < n_carryover
    n_parts = np.where(is_carryover, 0, lengths)
    part_counts = counts[cursors[np.arange(longest) < n_parts[:, None]]]
    parts = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(n_parts)), part_counts, mask=pa.array(is_carryover)
    )
    extension = np.zeros(len(entries), np.int64)
    phrase_rows = np.flatnonzero(n_parts)
    np.maximum.at(
        extension, cursors[phrase_rows, lengths[phrase_rows] - 1], counts[phrase_rows]
    )
    return (
        entries.select(_ENTRY_COLUMNS)
        .append_column("parts", parts)
        .append_column("extension", [extension])
    )
