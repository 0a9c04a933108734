"""Sampling, row filtering and struct column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.numeric import uniform
from moodatlas.functions.sql import named, quoted
from moodatlas.session import get_broadcast_threshold

# Keys per 64-bit Bloom filter word, and the size in bytes of each word as a row of a broadcast table.
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 32


class BloomFilter:
    """A Bloom filter over the keys of a materialized DataFrame, used to prefilter rows without a shuffle.

    The filter is sized by the key count and capped at the session's broadcast threshold. The false positive
    rate is about 1 in 200, and higher once the cap is reached, so possible matches need an exact check.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        max_words = get_broadcast_threshold(keys_df.sparkSession) // _BYTES_PER_WORD
        num_words = max(1, min(keys_df.count() // _KEYS_PER_WORD, max_words))
        self._word = named(_word=f"pmod(xxhash64({key}), {num_words})")
        bit_exprs = (
            f"int(shiftrightunsigned(xxhash64({key}), {shift}) % 64)"
            for shift in (40, 46, 52, 58)
        )
        self._mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_exprs)
        self._filter = checkpoint(
            keys_df.groupBy(*self._word).agg(*named(_bits=f"bit_or({self._mask})"))
        )

    def doubtful(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._where(df, "IS TRUE")

    def clear(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._where(df, "IS NOT TRUE")

    def _where(self, df: DataFrame, predicate: str) -> DataFrame:
        joined_df = df.select("*", *self._word).join(
            broadcast(self._filter), "_word", "left"
        )
        return joined_df.where(f"((({self._mask}) & ~_bits) = 0) {predicate}").select(
            *df.columns
        )


def bounded_sample(
    df: DataFrame, size: int, key: str, seed: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``size`` rows, selected and ordered by a hash of the ``key`` column.

    Rows are filtered within their partitions, so only the sample is shuffled. Pass ``row_count`` to skip the count.
    """
    row_count = df.count() if row_count is None else row_count
    uniform_expr = uniform(seed, quoted(key))
    return (
        df.where(f"{uniform_expr} * {row_count} < {2 * size}")
        .orderBy(expr(uniform_expr))
        .limit(size)
    )


def pack_row(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid collisions with temporary columns."""
    return struct(*map(quoted, df.drop(*excluded_cols).columns)).alias("row")


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given fields of ``struct_col`` as top-level columns."""
    packed_df = df.select(pack_row(df, *field_names), struct_col.alias("result"))
    return packed_df.select("row.*", *(f"result.{name}" for name in field_names))
