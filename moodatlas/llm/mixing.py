"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    regexp_count,
    try_element_at,
)

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.numeric import uniform
from moodatlas.functions.sql import array_literal, double, named, quoted
from moodatlas.llm.frames import pack_row
from moodatlas.operators.joins import join_group_summary
from moodatlas.operators.ordering import with_positions

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_PLAN_COLUMNS = ("source_size", "target", "rate", "copies")


def word_count(text: str) -> Column:
    """Count the words in the column ``text``, splitting on ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Look up source weights by name. Unlisted sources and the null source get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    weight = (
        coalesce(try_element_at(weight_map, "source"), lit(default))
        if weights
        else lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_positions(sources, place=["source IS NULL", "source"])
        return ranked_df.select(
            "*",
            *named(weight=f"{array_literal(weights)}[(place - 1) % {len(weights)}]"),
        )

    return assign_weights


def with_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` and ``rate`` to a DataFrame of sources with ``source_size`` and ``weight``.

    Allocates ``budget`` times the total size across the sources by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight until no target exceeds
    its cap. Budget that cannot be allocated is left unused. A source with no tokens has rate 0.
    """
    sources, metrics = checkpoint_with_metrics(
        sources,
        size="coalesce(sum(source_size), 0)",
        weight="sum(weight)",
        least="min(weight)",
    )
    if budget < 0 or max_repeats < 0 or (metrics["least"] or 0) < 0:
        raise ValueError(
            "The budget, the limit on repeats and the weights must not be negative."
        )
    cap_expr = f"{double(max_repeats)} * source_size"
    size_per_weight = 0.0
    prev_n_capped = 0
    capped_size = 0.0
    uncapped_weight = metrics["weight"]
    while uncapped_weight:
        size_per_weight = max(
            size_per_weight, (budget * metrics["size"] - capped_size) / uncapped_weight
        )
        is_capped = f"{double(size_per_weight)} * weight >= {cap_expr}"
        n_capped, capped_size, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(if({is_capped}, {cap_expr}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped:
            break
        prev_n_capped = n_capped
    targets = sources.select(
        "*", *named(target=f"least({double(size_per_weight)} * weight, {cap_expr})")
    )
    rate_expr = (
        f"least(coalesce(try_divide(target, source_size), 0D), {double(max_repeats)})"
    )
    return targets.select("*", *named(rate=rate_expr))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column,
    *,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` and its source's ``source_size``, ``target`` and ``rate``.

    ``size`` is a document's token count (null counts as 0). A document gets ``floor(rate)`` copies, plus one
    with probability equal to the rate's fractional part. The random draw is a hash of ``seed`` and ``key``, so
    reruns are deterministic and rows with equal or null keys share a draw. Null is treated as its own source.
    Duplicate rows are each counted, and empty input gives an empty plan. Existing columns with those four
    names are overwritten; all others are preserved.

    Only per-source sums are shuffled; the rates are joined back after a size check.
    """
    source_expr = f"string({quoted(source)})"
    keyed_df = docs.select(
        pack_row(docs, *_PLAN_COLUMNS),
        size.alias("size"),
        *named(
            source=source_expr,
            label=f"coalesce('=' || {source_expr}, '')",
            coin=uniform(seed, quoted(key)),
        ),
    )
    sources = keyed_df.groupBy("label", "source").agg(
        *named(n="count(*)", source_size="coalesce(sum(size), 0)")
    )
    rates = with_sampling_rates(weight_fn(sources), budget, max_repeats)
    return join_group_summary(
        keyed_df, rates.select("label", "n", "source_size", "target", "rate"), ["label"]
    ).select(
        "row.*",
        "source_size",
        "target",
        "rate",
        *named(copies="int(floor(rate)) + int(coin < rate % 1)"),
    )


def emit_copies(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of a :func:`plan_mix` result ``copies`` times."""
    return plan_df.select(
        pack_row(plan_df), explode(array_repeat(lit(0), col("copies")))
    ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size: Column,
    *,
    source: str = "source",
    key: str = "doc_id",
    **options,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, leaving row contents unchanged."""
    packed_df = docs.select(
        pack_row(docs),
        size.alias("size"),
        *named(source=quoted(source), doc_id=quoted(key)),
    )
    return emit_copies(plan_mix(packed_df, weight_fn, col("size"), **options)).select(
        "row.*"
    )
