"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

This follows Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). Words get positive scores and tags negative ones, based on their probability of
being inside the article, as learnt from labelled pages. A single pass then finds the best contiguous region.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from moodatlas.functions.sql import named, quoted
from moodatlas.llm.frames import bounded_sample
from moodatlas.llm.html_features import block_features
from moodatlas.llm.html_tokens import Page
from moodatlas.session import get_compute_partitions

# Penalty for a tag that is never content, relative to a word that always is; taken from the paper.
_TAG_COST = 3.25
# Scale factor for log odds. Without it, 1% uncertainty about a long footer outweighs a short article.
_SHARPNESS = 2
# Positive class weight: the cost of dropping an article block relative to keeping a non-article block.
_LOSS_COST = 3
_EPOCHS = 6
_BATCH = 128
_STEP = 0.3
_DECAY = 3e-3
_EXAMPLE = pa.schema(
    {"features": pa.list_(pa.int32()), "within": pa.bool_(), "own": pa.bool_()}
)


class Weights(NamedTuple):
    """Per-feature log odds that a block is in the article span (``within``) and, if so, is content (``own``)."""

    within: Mapping[int, float]
    own: Mapping[int, float]


def fit_weights(
    labelled_pages: DataFrame, max_pages: int = 5_000, seed: int = 0
) -> Weights:
    """Train on at most ``max_pages`` pages, each with its ``html`` and main ``text`` (one line per block).

    Rows with a null in either column are dropped, and other columns are ignored. Spark parses the pages and
    counts identical examples; two logistic regressions are fitted to those counts. With no pages, all weights are 0.
    """

    def to_example_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if examples := [
                example
                for page in batch.to_pylist()
                for example in _training_examples(**page)
            ]:
                yield pa.RecordBatch.from_pylist(examples, _EXAMPLE)

    examples = (
        bounded_sample(
            labelled_pages.select("html", "text").dropna(), max_pages, "html", seed
        )
        .repartition(get_compute_partitions(labelled_pages.sparkSession))
        .mapInArrow(to_example_batches, from_arrow_schema(_EXAMPLE))
        .groupBy("features", "within", "own")
        .count()
        .select("*", *named(turn=f"xxhash64(features, within, own, {seed})"))
        .toArrow()
        .sort_by("turn")
    )
    return Weights(
        _fit_logistic_regression(examples, "within"),
        _fit_logistic_regression(examples.drop_null(), "own"),
    )


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the top-scoring region of each full page, one line per block, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Boilerplate
    inside the region (adverts, forms, menus) is removed where the model detects it. Ties go to the
    first region. A page that is null, empty or has no words produces an empty string.

    Returns exactly one row per input row, including duplicates. An existing ``text`` column is
    replaced; all other columns pass through.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py() or "", weights) for page in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(quoted(html)))


def main_text(html: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = list(scored_tokens(html, weights))
    start, end = best_region(score for score, _ in tokens)
    return "\n".join(text for _, text in tokens[start:end] if text)


def scored_tokens(html: str, weights: Weights) -> Iterator[tuple[float, str]]:
    """Yield ``(score, text)`` pairs for each block's opening tags, words and closing tags."""
    page = Page(html)
    for block, features in zip(page.blocks, block_features(page)):
        p_within, p_content = (
            _sigmoid(_SHARPNESS * sum(map(coefs.get, features, repeat(0.0))))
            for coefs in weights
        )
        # Outside the article, the tag penalty also offsets the enclosed words, so length alone cannot select a region.
        tag_score = (
            -(1 - p_within) * (_TAG_COST * block.tags + p_content * block.words) / 2
        )
        yield from [
            (tag_score, ""),
            (
                p_within * p_content * block.words,
                block.text if p_content >= 0.5 else "",
            ),
            (tag_score, ""),
        ]


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return ``(start, end)`` of the first maximum-sum subarray, or an empty range if no sum is positive."""
    best_sum = 0.0
    region = (0, 0)
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, region = running_sum, (start, end)
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return region


def _training_examples(html: str, text: str) -> Iterator[dict]:
    """Yield each block's features and labels. The article spans from its first content block to its last.

    Outside that span ``own`` is null, as the labels cannot distinguish boilerplate from other prose,
    unless the page has no article at all.
    """
    page = Page(html)
    content_lines = {" ".join(line.split()) for line in text.split("\n")}
    content_indices = [
        i for i, block in enumerate(page.blocks) if block.text in content_lines
    ]
    for i, (block, features) in enumerate(zip(page.blocks, block_features(page))):
        in_article = (
            bool(content_indices) and content_indices[0] <= i <= content_indices[-1]
        )
        is_content = (
            block.text in content_lines if in_article or not content_indices else None
        )
        yield {"features": sorted(features), "within": in_article, "own": is_content}


def _fit_logistic_regression(examples: pa.Table, label: str) -> dict[str, float]:
    """Fit per-feature weights with mini-batch AdaGrad, weighting each example by its count."""
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().dictionary_encode()
    feature_indices = features.indices.to_numpy()
    offsets = feature_lists.offsets.to_numpy()
    labels = examples[label].to_numpy()
    sample_weights = examples["count"].to_numpy() * np.where(labels, _LOSS_COST, 1)
    weights = np.zeros(len(features.dictionary))
    squared_grad_sum = np.full(len(features.dictionary), 1e-2)
    for start in [*range(0, len(examples), _BATCH)] * _EPOCHS:
        batch_rows = slice(start, start + _BATCH)
        batch_offsets = offsets[start : start + _BATCH + 1]
        indices = feature_indices[batch_offsets[0] : batch_offsets[-1]]
        margins = np.add.reduceat(
            weights[indices], batch_offsets[:-1] - batch_offsets[0]
        )
        errors = (
            0.5 + 0.5 * np.tanh(margins / 2) - labels[batch_rows]
        ) * sample_weights[batch_rows]
        gradient = (
            np.bincount(
                indices, np.repeat(errors, np.diff(batch_offsets)), len(weights)
            )
            + _DECAY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _STEP * gradient / np.sqrt(squared_grad_sum)
    return dict(zip(features.dictionary.to_pylist(), weights.tolist()))


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-max(margin, -500)))
