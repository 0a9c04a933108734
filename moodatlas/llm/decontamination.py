"""Detect and remove benchmark contamination in training texts.

All word windows of the normalised questions and answers are added to one Aho-Corasick automaton (Aho
and Corasick, 1975), which scans each text once regardless of the number of windows. Each word is encoded
as a two-character symbol, so the automaton is several times smaller and matches whole words only.
"""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import join_column_names, named, quoted
from moodatlas.llm.frames import pack_row
from moodatlas.llm.words import normalise_text, word_bounds, split_words
from moodatlas.operators.joins import LookupTable
from moodatlas.session import broadcast_by_value

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
# Long items are split into overlapping passages of this many windows, so that they can be sharded too.
_WINDOWS_PER_PASSAGE = 1000
# Number of distinct first characters in symbols; limited because the automaton searches transitions linearly.
_PREFIX_LENGTH = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    item: str = "item_id",
    text: str = "text",
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans``, describing each full text's overlap with the benchmark.

    A window is ``window`` consecutive words from one of an item's ``fields``, such as its question or
    answer. A shorter field forms one window, and a field that is null or has no words forms none. A word
    is a hit if it falls within any occurrence of a window. ``spans`` are the maximal runs of hits, from
    ``first_word`` to ``end_word`` and from code point ``start`` to ``end`` of the original text, ends
    exclusive. ``items`` are the distinct ids of the matched items, as sorted strings. Rows sharing an id
    form one item, and an item with a null id produces hits but is not listed.

    Null or empty text has no words. Each input row, including duplicates, produces one row. Empty input
    produces empty output, and an empty benchmark matches nothing. Existing columns with the four output
    names are replaced; all others pass through.

    The texts are not shuffled. The benchmark is measured and broadcast in shards of up to about
    ``automaton_bytes``. Each additional shard needs another scan, from which only the hits are kept.
    """
    if window < 1 or not fields:
        raise ValueError(
            "A window needs at least one word, and an item at least one field."
        )
    passages_df, metrics = checkpoint_with_metrics(
        _extract_passages(benchmark, item, fields, window),
        bytes="coalesce(sum(octet_length(passage) + coalesce(octet_length(item), 0)), 1)",
    )
    n_shards = math.ceil(metrics["bytes"] / automaton_bytes)

    def scan_shard(shard: int, prior_results: Column) -> Column:
        shard_data = (
            passages_df.where(f"pmod(xxhash64(item, passage), {n_shards}) = {shard}")
            .toArrow()
            .to_pydict()
        )
        broadcast_matcher = broadcast_by_value(
            docs.sparkSession,
            _WindowMatcher(zip(shard_data["item"], shard_data["passage"]), window),
        )

        @arrow_udf(from_arrow_type(_RESULT_TYPE))
        def scan(texts: pa.Array, results: pa.Array) -> pa.Array:
            rows = zip(texts, results.to_pylist())
            return pa.array(
                [
                    broadcast_matcher.value.scan(text.as_py() or b"", prior or [])
                    for text, prior in rows
                ],
                _RESULT_TYPE,
            )

        return scan.asNondeterministic()("text", prior_results).alias("found")

    packed_df = docs.select(
        pack_row(docs, *_RESULT_TYPE.names), *named(text=f"binary({quoted(text)})")
    )
    prior_results = lit(None).cast(from_arrow_type(pa.list_(_RESULT_TYPE)))
    if n_shards > 1:
        packed_df = packed_df.select(
            "*", *named(content="unhex(sha2(coalesce(text, X''), 256))")
        )
        hit_dfs = (
            packed_df.select("content", scan_shard(shard, prior_results)).where(
                "found.n_hit > 0"
            )
            for shard in range(1, n_shards)
        )
        distinct_hits_df = reduce(DataFrame.union, map(checkpoint, hit_dfs)).distinct()
        hits_lookup = LookupTable(
            distinct_hits_df.groupBy("content").agg(
                *named(earlier="collect_list(found)")
            )
        )
        packed_df, prior_results = hits_lookup.join(packed_df, "content", "left"), col(
            "earlier"
        )
    return packed_df.select("row", scan_shard(0, prior_results)).select(
        "row.*", "found.*"
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_share: float = 0.0,
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop documents with more than ``max_share`` of their words matched, and remove matched spans from the rest.

    By default, every contaminated document is dropped. Clean rows and all other columns are unchanged.
    ``options`` are passed to :func:`find_contamination`.
    """
    scanned_df = find_contamination(
        docs.select(pack_row(docs), *named(text=quoted(text))), benchmark, **options
    )
    clean_segments_expr = """zip_with(array_prepend(spans.`end`, 0L), array_append(spans.start, bigint(length(text))),
        (start, stop) -> substring(text, int(start) + 1, int(stop - start)))"""
    clean_text = expr(f"if(n_hit = 0, text, array_join({clean_segments_expr}, ''))")
    filtered_df = scanned_df.where(col("n_hit") <= max_share * col("n_words"))
    return filtered_df.select(
        col("row").withField(quoted(text), clean_text).alias("row")
    ).select("row.*")


def _extract_passages(
    benchmark: DataFrame, item: str, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct normalised passages of each ``item``. Only a whole field can be shorter than a window."""
    starts_expr = (
        f"sequence(1, greatest(1, size(words) - {window - 1}), {_WINDOWS_PER_PASSAGE})"
    )
    passage_expr = f"binary(array_join(slice(words, first, {_WINDOWS_PER_PASSAGE + window - 1}), ' '))"
    return (
        benchmark.select(
            *named(
                item=f"string({quoted(item)})",
                field=f"explode(array({join_column_names(fields)}))",
            )
        )
        .select("item", *named(words=split_words("field")))
        .where("size(words) > 0")
        .select("*", *named(first=f"explode({starts_expr})"))
        .select("item", *named(passage=passage_expr))
        .distinct()
    )


class _WindowMatcher:
    """Matcher for benchmark passages. They are serialised as text; each worker process builds the automaton once."""

    def __init__(self, passages: Iterable[tuple[str | None, bytes]], window: int):
        self.passages = list(passages)
        self.window = window

    @cached_property
    def _built(self) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
        """The word-to-symbol mapping and the automaton, which maps each window to its word count and item ids."""
        symbols, automaton = {}, ahocorasick.Automaton()
        for item, passage in self.passages:
            encoded_words = [
                symbols.setdefault(word, _symbol(len(symbols) + 1))
                for word in passage.split()
            ]
            for start in range(max(1, len(encoded_words) - self.window + 1)):
                key = "".join(encoded_words[start : start + self.window])
                if not automaton.exists(key):
                    automaton.add_word(key, (len(key) // 2, []))
                automaton.get(key)[1].append(item)
        automaton.make_automaton()
        return symbols, automaton

    def scan(self, text: bytes, prior_results: list[dict]) -> dict:
        """Scan one text and merge its matches with the ``prior_results`` from other benchmark shards."""
        symbols, automaton = self._built
        normalised = normalise_text(text)
        words = normalised.split()
        intervals = [
            (span["first_word"], span["end_word"])
            for result in prior_results
            for span in result["spans"]
        ]
        matched_items = {id(result): result["items"] for result in prior_results}
        encoded_text = "".join(map(symbols.get, words, repeat(_symbol(0))))
        for end_idx, (length, items) in automaton.iter(encoded_text) if symbols else ():
            intervals.append((end_idx // 2 + 1 - length, end_idx // 2 + 1))
            matched_items[id(items)] = items
        spans = []
        if intervals:
            word_starts, word_ends = word_bounds(normalised.decode(errors="replace"))
            spans = [
                (start, end, word_starts[start], word_ends[end - 1])
                for start, end in _merge_intervals(intervals)
            ]
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end, *_ in spans),
            "items": sorted(set().union(*matched_items.values()) - {None}),
            "spans": spans,
        }


def _symbol(word_id: int) -> str:
    """Encode a word id (0 if unknown) as two characters from disjoint ranges, so no match can start mid-symbol."""
    high, low = divmod(word_id, _PREFIX_LENGTH)
    return chr(1 + low) + chr(1 + _PREFIX_LENGTH + high)


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    """Sort the intervals and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
