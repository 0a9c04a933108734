"""Exact counts of all short phrases (word n-grams) in a corpus.

Nearly every phrase is rare, so map-side aggregation barely reduces the shuffle, and a row per
phrase would be several times the size of the phrase itself. Each task therefore packs its counts
into one compressed block per bucket. Bucketing on a hash of the whole phrase avoids skew: a very
frequent word or passage adds at most one entry to a bucket per text buffer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from moodatlas.functions.sql import named, quoted

UNKNOWN_LANGUAGE = "und"

_SPACE, _BREAK = b" ", b"\n"
# Characters that end a text segment: punctuation and line breaks.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, _SPACE + _BREAK * len(_SEGMENT_DELIMITERS)
).lower()
# The 64-bit golden ratio constant, a standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_BUCKETS_PER_TASK = 2
_MAX_TASKS_PER_PARTITION = 4
_BLOCK_SCHEMA = "bucket int, lang string, phrases binary, counts array<int>"


def count_phrases(
    docs: DataFrame,
    longest: int,
    min_count: int = 1,
    *,
    lang: str = "lang",
    text: str = "text",
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for phrases occurring at least ``min_count`` times.

    Texts are lowercased (ASCII only), split into segments at ``.,;:!?`` and line breaks, and tokenised
    on spaces and tabs. A phrase is up to ``longest`` consecutive words of a segment, joined by spaces.
    Overlapping occurrences are counted. The empty phrase holds the total word count of its language.

    A null language becomes ``und`` and a null text is treated as empty. Rows are not deduplicated, other
    columns are ignored, and an empty input returns no rows. Each task buffers ``pool_bytes`` of whole texts
    at a time. The input size is measured first, so that each bucket covers about the same amount of text.
    """
    if min(longest, min_count) < 1:
        raise ValueError("The longest phrase and the least count must be positive.")
    texts = docs.select(
        *named(
            lang=f"coalesce(string({quoted(lang)}), '{UNKNOWN_LANGUAGE}')",
            text=f"binary({quoted(text)})",
        )
    ).where("text IS NOT NULL")
    text_sizes = texts.select(*named(bytes="length(text)", part="spark_partition_id()"))
    total_bytes, num_partitions = text_sizes.selectExpr(
        "sum(bytes)", "max(part) + 1"
    ).first()
    num_buckets = math.ceil((total_bytes or 1) / pool_bytes)
    num_tasks = min(
        math.ceil(num_buckets / _MIN_BUCKETS_PER_TASK),
        _MAX_TASKS_PER_PARTITION * (num_partitions or 1),
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, buffer in _buffer_by_language(batches, pool_bytes):
            for phrases, hashes, counts in _count_ngrams(
                buffer.translate(_NORMALISATION_TABLE), longest
            ):
                yield _pack_buckets(
                    language, phrases, (hashes >> 32) % num_buckets, counts
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        return _sum_frequent_phrases(blocks, min_count)

    return (
        texts.mapInArrow(count_partition, _BLOCK_SCHEMA)
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(merge_counts, "lang string, phrase string, count bigint")
        .select(
            "lang",
            "phrase",
            *named(n_words="if(phrase = '', 0, size(split(phrase, ' ')))"),
            "count",
        )
    )


def _buffer_by_language(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield newline-joined texts per language, flushing whenever the buffered total reaches ``pool_bytes``."""
    buffers, buffered_bytes = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            buffers[language].append(text.as_py())
            buffered_bytes += len(buffers[language][-1]) + 1
            if buffered_bytes >= pool_bytes:
                yield from (
                    (language, _BREAK.join(texts))
                    for language, texts in buffers.items()
                )
                buffers, buffered_bytes = defaultdict(list), 0
    yield from ((language, _BREAK.join(texts)) for language, texts in buffers.items())


def _tokenise(normalised_text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of a normalised text and the segment id of each word."""
    codes = np.frombuffer(normalised_text, np.uint8)
    is_break = codes == ord(_BREAK)
    in_word = ~is_break & (codes != ord(_SPACE))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, codes[in_word]))],
    )
    return words.dictionary_encode(), np.flatnonzero(is_break).searchsorted(starts)


def _count_ngrams(
    normalised_text: bytes, longest: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams with their hashes and counts, for each n from 0 to ``longest``."""
    words, segment_ids = _tokenise(normalised_text)
    if not len(words):
        return
    yield pa.array([b""], pa.large_binary()), np.zeros(1, np.uint64), np.array(
        [len(words)]
    )
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy().astype(np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # phrases[phrase_ids[i]] starts at word starts[i]. Each iteration extends it by one word if its segment has more.
    phrases = vocabulary
    hashes = word_hashes
    starts = np.arange(len(words))
    phrase_ids = word_ids
    segment_ids = np.append(segment_ids, -1)
    for length in range(1, longest + 1):
        yield phrases, hashes, np.bincount(phrase_ids)
        can_extend = segment_ids[starts + length] == segment_ids[starts]
        if length == longest or not can_extend.any():
            return
        starts = starts[can_extend]
        pairs, phrase_ids = np.unique(
            phrase_ids[can_extend] * len(vocabulary) + word_ids[starts + length],
            return_inverse=True,
        )
        prefix_ids, last_word_ids = np.divmod(pairs, len(vocabulary))
        space = pa.scalar(_SPACE, pa.large_binary())
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), vocabulary.take(last_word_ids), space
        )
        hashes = hashes[prefix_ids] * _HASH_MULTIPLIER + word_hashes[last_word_ids]


def _pack_buckets(
    language: str, phrases: pa.Array, buckets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build one row of newline-delimited phrases per bucket. Shared prefixes stay adjacent to compress well."""
    order = np.sort(buckets << 32 | np.arange(len(buckets), dtype=np.uint64)).astype(
        np.uint32
    )
    sorted_buckets = buckets[order].astype(np.int32)
    offsets = np.flatnonzero(np.diff(sorted_buckets, prepend=-1, append=-1))
    lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets, phrases.take(order)),
        pa.scalar(_BREAK, pa.large_binary()),
    )
    return pa.record_batch(
        {
            "bucket": sorted_buckets[offsets[:-1]],
            "lang": pa.repeat(language, len(lines)),
            "phrases": list(
                map(zstandard.ZstdCompressor(level=1).compress, lines.to_pylist())
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts[order].astype(np.int32)),
        }
    )


def _sum_frequent_phrases(blocks: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's partial counts and keep the phrases whose total is at least ``min_count``."""
    results = []
    for language in blocks["lang"].unique():
        language_blocks = blocks.filter(pc.equal(blocks["lang"], language))
        lines = pa.array(
            map(
                zstandard.ZstdDecompressor().decompress,
                language_blocks["phrases"].to_pylist(),
            ),
            pa.binary(),
        )
        phrases = pc.split_pattern(lines, _BREAK).flatten().dictionary_encode()
        totals = np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(
            totals,
            phrases.indices.to_numpy(),
            pc.list_flatten(language_blocks["counts"]).to_numpy().astype(np.int64),
        )
        frequent_ids = np.flatnonzero(totals >= min_count)
        frequent_phrases = phrases.dictionary.take(frequent_ids).cast(
            pa.string(), safe=False
        )
        results.append(
            pa.table(
                {
                    "lang": pa.repeat(language, len(frequent_phrases)),
                    "phrase": frequent_phrases,
                    "count": totals[frequent_ids],
                }
            )
        )
    return pa.concat_tables(results)
