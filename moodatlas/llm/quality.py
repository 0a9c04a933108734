"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
L1 regularisation zeroes the weights of rare n-grams, which keeps the model small and stops it from
overfitting to mislabelled documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.sql import named, quoted
from moodatlas.llm.frames import bounded_sample

_SPACE, _MARK, _DIGIT, _LOWER, _UPPER = range(5)
_BYTES = [bytes([code]) for code in range(256)]
# Character class lookup table for UTF-8 bytes. Non-ASCII bytes are treated as lowercase letters.
_BYTE_CLASSES = np.select(
    [
        [predicate(byte) for byte in _BYTES]
        for predicate in (bytes.isspace, bytes.isdigit, bytes.isupper, bytes.islower)
    ]
    + [np.arange(256) > 127],
    [_SPACE, _DIGIT, _UPPER, _LOWER, _LOWER],
    _MARK,
).astype(np.uint8)
# An odd multiplier near 2^64 divided by the golden ratio, and its powers, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_POWERS = np.cumprod(np.full(64, _HASH_MULTIPLIER))


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes a text's n-grams of up to ``order`` tokens into a sparse vector of ``2 ** bits`` buckets.

    Tokens are words and runs of punctuation. N-grams are built from the lowercased tokens and from their
    shapes: the first and last character class, and whether the token repeats the previous one. Shapes
    generalise to out-of-vocabulary words. Values are square roots of relative frequencies, which normalises
    for text length. Bucket 0 is the intercept feature: always 1, and the only feature of an empty text.
    """

    bits: int = 20
    order: int = 2

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted bucket indices and their feature values for a whole UTF-8 text."""
        hashes = []
        for tokens in _tokens_and_shapes(text):
            ngram_hashes = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.order):
                ngram_hashes = _mix_hash(ngram_hashes[:-1] + tokens[offset:])
                hashes.append(ngram_hashes)
        hashes = (np.concatenate(hashes) >> np.uint64(64 - self.bits)).astype(np.int32)
        buckets, counts = np.unique(np.maximum(hashes, 1), return_counts=True)
        return np.append(np.int32(0), buckets), np.append(
            1, np.sqrt(counts / counts.sum())
        ).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rate ``alpha / (beta + gradient norm)``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 5

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], num_features: int
    ) -> np.ndarray:
        """Train on ``(buckets, values, label)`` examples in order and return the dense weights."""
        z = np.zeros(num_features)
        grad_sq_sum = np.zeros(num_features)
        for buckets, values, label in examples * self.epochs:
            old_sq_sum = grad_sq_sum[buckets]
            weights = self._weights(z[buckets], old_sq_sum)
            gradient = (_sigmoid(weights @ values) - label) * values
            grad_sq_sum[buckets] = new_sq_sum = old_sq_sum + gradient**2
            z[buckets] += (
                gradient
                - weights * (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained sparse model: at most ``2 ** features.bits`` non-zero ``weights`` and their ``buckets``."""

    features: HashedNgrams
    buckets: np.ndarray
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability of label 1. It depends only on the full text, so identical texts get the same score.

        Null and empty texts are scored from the intercept alone.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            dense_weights = np.zeros(1 << self.features.bits)
            dense_weights[self.buckets] = self.weights
            vectors = (self.features.of(text.as_py() or b"") for text in texts)
            return pa.array(
                [
                    _sigmoid(dense_weights[buckets] @ values)
                    for buckets, values in vectors
                ],
                pa.float64(),
            )

        # Mark as nondeterministic so a filter on the score is not pushed below the repartition that parallelises it.
        return predict_quality.asNondeterministic()(col(quoted(text)).cast("binary"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 24_000,
    shard_examples: int = 2_000,
    features: HashedNgrams = HashedNgrams(),
    optimiser: Ftrl = Ftrl(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``label`` (0 to 1) from the texts of at most ``max_examples`` labelled documents.

    Only the sampled labels are broadcast. The examples are hash-partitioned into shards of about
    ``shard_examples``, each shard is trained in its own task, and the weights are averaged. The result
    does not depend on the order or partitioning of the inputs.

    Labels with a null key or value are ignored. Multiple labels for a key are averaged, and a key with
    multiple texts uses only the lexicographically greatest. With no examples, every score is 0.5.
    Other columns of either table are ignored.
    """
    mean_labels = (
        labels.select(*named(id=quoted(key), label=f"double({quoted(label)})"))
        .dropna()
        .groupBy("id")
        .agg(*named(label="avg(label)"))
    )
    sample, metrics = checkpoint_with_metrics(
        bounded_sample(mean_labels, max_examples, "id", seed), rows="count(*)"
    )
    num_shards = max(1, math.ceil(metrics["rows"] / shard_examples))

    @arrow_udf("buckets array<int>, values array<float>")
    def vectorise(texts: pa.Array) -> pa.Array:
        vector_type = pa.struct(
            {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array(
            [features.of(text.as_py() or b"") for text in texts], vector_type
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        rows = zip(
            *shard.sort_by("turn").select(["buckets", "values", "label"]).columns
        )
        examples = [
            (indices.values.to_numpy(), values.values.to_numpy(), y.as_py())
            for indices, values, y in rows
        ]
        weights = optimiser.fit(examples, 1 << features.bits)
        buckets = np.union1d(0, np.flatnonzero(weights))
        return pa.table({"bucket": buckets, "weight": weights[buckets]})

    weight_sums = (
        docs.select(*named(id=quoted(key), text=f"binary({quoted(text)})"))
        .join(broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(*named(text="max(text)"))
        .select(
            "label",
            vectorise("text").alias("vector"),
            *named(turn=f"xxhash64(id, {seed})"),
        )
        .select("label", "vector.*", "turn", *named(shard=f"pmod(turn, {num_shards})"))
        .repartition(4 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "bucket bigint, weight double")
        .groupBy("bucket")
        .agg(
            *named(
                weight="double(sum(CAST(weight AS decimal(27, 15))))", shards="count(*)"
            )
        )
        .toArrow()
    )
    # Every shard emits its intercept, so the maximum count is the number of trained shards.
    num_trained_shards = weight_sums["shards"].to_numpy().max(initial=1)
    return QualityModel(
        features,
        weight_sums["bucket"].to_numpy(),
        weight_sums["weight"].to_numpy() / num_trained_shards,
    )


def _tokens_and_shapes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the text and return each token's hash and integer shape code."""
    padded = b" " + text + b" "
    classes = _BYTE_CLASSES.take(np.frombuffer(padded, np.uint8))
    coarse_classes = np.minimum(classes, _DIGIT)
    boundaries = np.flatnonzero(
        np.concatenate([[True], coarse_classes[1:] != coarse_classes[:-1], [True]])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    offsets = np.arange(len(padded)) - np.repeat(starts, ends - starts)
    hashes = np.add.reduceat(
        np.frombuffer(padded.lower(), np.uint8) * _HASH_POWERS.take(offsets & 63),
        starts,
    )
    is_token = coarse_classes[starts] != _SPACE
    tokens = _mix_hash(hashes[is_token])
    shapes = (8 * classes[starts] + classes[ends - 1])[is_token].astype(np.uint64)
    shapes[1:][tokens[1:] == tokens[:-1]] += np.uint64(64)
    return tokens, shapes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
