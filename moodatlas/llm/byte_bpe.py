"""Batched byte-level BPE encoding and decoding.

A standard encoder repeatedly searches each word for its best pair. Here each task collects the
distinct words in a few megabytes of text and applies the merges in one pass, in rank order, as in
training. An inverted index tracks the positions of each pair, so a merge only inspects the
neighbours of those positions. Token ids match ``tiktoken`` for the same ranks and pattern.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from moodatlas.functions.sql import named, quoted

# Pre-tokenisation pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Approximate number of bytes of text encoded per batch.
_BATCH_BYTES = 4 << 20
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Byte-string tokens in rank order. Adjacent tokens merge if their concatenation is also a token."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(tokens, pa.binary())
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "The tokens must be distinct and include all 256 single bytes."
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([*(pair for pair, _ in merges), np.iinfo(np.int64).max])
        self._merged = np.array([*(rank for _, rank in merges), _NO_MERGE], np.int32)
        self.byte_merges = self.merged(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Ranks must be consecutive from 0."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in lines
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"The ranks in {path} have gaps or repeats.")
        return cls([token for _, token in ranked_tokens], pattern)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair of ids, or ``_NO_MERGE``. Negative ids never merge."""
        pairs = left.astype(np.int64) << 32 | right
        positions = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[positions] == pairs, self._merged[positions], _NO_MERGE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, using one merge pass over the distinct words in the batch."""
        word_to_idx = defaultdict(count().__next__)
        split_texts = (self.pattern.findall(text.as_py() or "") for text in texts)
        documents = [
            np.fromiter(map(word_to_idx.__getitem__, words), np.int32, len(words))
            for words in split_texts
        ]
        words = pa.array(list(word_to_idx), pa.string()).cast(pa.binary())
        word_to_idx.clear()
        encoded_words = _TokenLinkedList(self, words).run()
        ids = [encoded_words.take(document).values.to_numpy() for document in documents]
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or contains a null. Raises on unknown ids."""
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        token_lists = pa.ListArray.from_arrays(
            offsets, self.tokens.take(ids.flatten()), mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Encode the ``text`` column and replace it with ``ids``, without special tokens or a shuffle.

    Null or empty text produces an empty list, and long texts and words are not truncated. Each input row,
    including duplicates, produces one row. An existing ``ids`` column is replaced; all others pass through.
    """
    return _convert_column(
        docs, text, "ids array<int>", lambda texts: [vocabulary.encode(texts)]
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, which is binary as a truncated sequence may be invalid UTF-8."""
    return _convert_column(
        encoded, ids, "decoded binary", lambda id_lists: [vocabulary.decode(id_lists)]
    )


def encode_for_training(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode the ``text`` column and replace it with ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds little-endian unsigned 32-bit integers, the format that data loaders memory-map.
    ``decoded`` holds those ids decoded in the same task, to verify that the round trip is lossless.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        packed_ids = pa.array(
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
        )
        return [
            ids.value_lengths().cast(pa.int64()),
            packed_ids,
            vocabulary.decode(ids),
        ]

    return _convert_column(
        docs,
        text,
        "n_tokens bigint, packed_ids binary, decoded binary",
        encode_and_decode,
    )


def _convert_column(
    df: DataFrame, column: str, output_ddl: str, convert: Callable[[pa.Array], list]
) -> DataFrame:
    """Replace ``column`` with the columns in ``output_ddl``, applying ``convert`` to size-bounded chunks."""
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(column, *added_schema.names).schema
    schema = StructType([*passthrough_schema, *added_schema])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.columns[-1]
            lengths = (
                pc.list_value_length(values)
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            end_offsets = np.cumsum(lengths.fill_null(0), dtype=np.int64)
            total_size = end_offsets.max(initial=0) + 1
            split_points = (
                np.flatnonzero(
                    np.diff(
                        end_offsets * (total_size // _BATCH_BYTES + 1) // total_size
                    )
                )
                + 1
            )
            for start, end in pairwise([0, *split_points, len(batch)]):
                *passthrough_columns, chunk = batch[start:end].columns
                yield pa.record_batch(
                    [*passthrough_columns, *convert(chunk)], names=schema.names
                )

    aliased_columns = named(
        **{
            f"_{i}": quoted(name)
            for i, name in enumerate([*passthrough_schema.names, column])
        }
    )
    return df.select(*aliased_columns).mapInArrow(convert_batches, schema)


class _TokenLinkedList:
    """A doubly linked list of the tokens in a batch of words, with a sentinel id of -1 around each word."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        # A word already in the vocabulary maps directly to its token, even if merges would not produce it.
        whole_word_ids = pc.index_in(words, vocabulary.tokens)
        words = pc.if_else(whole_word_ids.is_valid(), b"?", words)
        self.fences = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), b" "
        )[0].as_py()
        byte_values = np.frombuffer(b" " + joined_words + b" ", np.uint8)[
            : self.fences[-1] + 1
        ]
        self.ids = vocabulary.byte_ids[byte_values]
        self.ids[self.fences[:-1][whole_word_ids.is_valid().to_numpy(False)] + 1] = (
            whole_word_ids.drop_null()
        )
        self.ids[self.fences] = -1
        self.before = np.arange(-1, len(self.ids) - 1, dtype=np.int32)
        self.after = self.before + 2
        # Track the rank of the pair starting at each position, and the positions of each rank. Positions
        # go stale when a neighbour merges first, and are removed lazily when their rank is popped.
        self.ranks = np.full(len(self.ids), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        positions = np.flatnonzero((self.ids[:-1] >= 0) & (self.ids[1:] >= 0)).astype(
            np.int32
        )
        self._post(
            positions,
            vocabulary.byte_merges[byte_values[positions], byte_values[positions + 1]],
        )

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return each word's token ids."""
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            positions = np.concatenate(self.index.pop(rank))
            if len(positions := positions[self.ranks[positions] == rank]):
                self._merge(rank, np.sort(positions))
        is_token = self.ids >= 0
        return pa.ListArray.from_arrays(
            np.cumsum(is_token, dtype=np.int32)[self.fences], self.ids[is_token]
        )

    def _post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Add the pairs starting at ``positions`` to the inverted index."""
        self.ranks[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        bounds = (
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            if len(ranks)
            else []
        )
        for rank, (start, end) in zip(ranks[bounds[:-1]].tolist(), pairwise(bounds)):
            if rank in self.index:
                self.index[rank].append(positions[start:end])
            elif rank != _NO_MERGE:
                self.index[rank] = [positions[start:end]]
                heapq.heappush(self.waiting, rank)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at the sorted ``positions``, as if from left to right within each word."""
        word_idx = self.fences.searchsorted(positions)
        selected = (
            self._left_to_right(rank, positions, word_idx)
            if (word_idx[1:] == word_idx[:-1]).any()
            else positions
        )
        removed = self.after[selected]
        self.ids[selected], self.ids[removed], self.ranks[removed] = rank, -1, _NO_MERGE
        self.after[selected] = successors = self.after[removed]
        self.before[successors] = selected
        # When two merges are adjacent, the first is already among the positions whose rank is recomputed.
        remaining = positions[self.ids[positions] >= 0]
        predecessors = self.before[selected]
        affected = np.concatenate(
            [remaining, predecessors[self.ranks[predecessors] != rank]]
        )
        self._post(
            affected,
            self.vocabulary.merged(self.ids[affected], self.ids[self.after[affected]]),
        )

    def _left_to_right(
        self, rank: int, positions: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Return the positions that can safely merge in one step when some are in the same word."""
        # Where pairs overlap, as in "aaaa", merge every other one.
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        is_mergeable = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        positions = positions[is_mergeable]
        word_idx = word_idx[is_mergeable]
        # If a merge creates a lower-rank pair, defer the rest of the word until that pair has merged.
        non_last = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        starts = positions[non_last]
        new_ids = np.full(len(non_last), rank)
        follows_merge = self.after[self.after[positions[non_last - 1]]] == starts
        left = np.where(follows_merge, rank, self.ids[self.before[starts]])
        right = self.ids[self.after[self.after[starts]]]
        new_ranks = self.vocabulary.merged(
            np.array([left, new_ids]), np.array([new_ids, right])
        ).min(axis=0)
        if not len(defer_from := non_last[new_ranks < rank] + 1):
            return positions
        deferred_words = np.zeros(len(positions), word_idx.dtype)
        deferred_words[defer_from] = word_idx[defer_from]
        return positions[word_idx > np.maximum.accumulate(deferred_words)]
