"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Spark hashes the words and partitions the examples into shards of bounded size. Each shard runs FTRL-Proximal
(McMahan et al., KDD 2013), and the resulting weights are averaged. Scoring is a single sparse dot product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import empty_if_null
from patronage.scratch import materialize_as_parquet

TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]+"
DITTO = 1 << 40
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Each task holds one shard in memory, so longer texts need more shards.
EXAMPLES_PER_SHARD = 2048
WORDS_PER_SHARD = 1 << 22
# Small shards train for more epochs to reach roughly this many updates.
MIN_UPDATES = 6000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters, with per-feature learning rates `alpha / (beta + sqrt(sum(gradient**2)))`.

    The learning rate is high because feature values are small. `l1` exceeds the gradient that a single text can
    contribute to a rare n-gram, which prevents the model from memorising its training examples.
    """

    alpha: float = 15.0
    beta: float = 3.0
    l1: float = 0.25
    l2: float = 0.001

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, bool]], size: int
    ) -> np.ndarray:
        """Train online on (distinct feature indices, feature values, label) examples and return the weights."""
        adjusted_grad_sums = np.zeros(size)
        squared_grad_sums = np.zeros(size)
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(MIN_UPDATES / len(examples))):
            for example_index in rng.permutation(len(examples)):
                indices, values, label = examples[example_index]
                z = adjusted_grad_sums[indices]
                n = squared_grad_sums[indices]
                weights = self._weights(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                squared_grad_sums[indices] = n + gradient**2
                adjusted_grad_sums[indices] = (
                    z
                    + gradient
                    - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * weights
                )
        return self._weights(adjusted_grad_sums, squared_grad_sums)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, followed by the bias term."""

    weights: np.ndarray
    max_ngram: int

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null or empty text is scored using only the bias."""
        nonzero_indices = np.flatnonzero(self.weights)
        buckets = len(self.weights) - 1
        max_ngram = self.max_ngram
        nonzero_weights = self.weights[nonzero_indices]

        @F.arrow_udf("double")
        def quality_score(hashed_docs: pa.Array) -> pa.Array:
            weights = np.zeros(buckets + 1)
            weights[nonzero_indices] = nonzero_weights
            margins = [
                weights[indices] @ values
                for indices, values in _features(hashed_docs, buckets, max_ngram)
            ]
            return pa.array(_sigmoid(np.array(margins)), pa.float64())

        return quality_score(_word_hashes(text))


def train_quality_model(
    examples: DataFrame,
    buckets: int = 1 << 20,
    max_ngram: int = 2,
    optimiser: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model on `text` and a boolean `label`. The result is independent of input partitioning.

    Null text is treated as empty, rows with a null label are ignored, and examples are not deduplicated. With no
    training examples, every text scores 0.5.
    """
    rows = examples.select(
        F.xxhash64("text", "label").alias("order"),
        _word_hashes("text").alias("words"),
        "label",
    )
    rows = materialize_as_parquet(rows.filter(F.isnotnull("label")))
    num_examples, num_words = rows.agg(F.count("*"), F.sum(F.size("words"))).first()
    num_shards = math.ceil(
        max(num_examples / EXAMPLES_PER_SHARD, (num_words or 0) / WORDS_PER_SHARD, 1)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        vectors = _features(shard["words"].combine_chunks(), buckets, max_ngram)
        weights = optimiser.fit(
            [(*x, y) for x, y in zip(vectors, shard["label"].to_pylist())], buckets + 1
        )
        return pa.table(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = rows.withColumn("shard", F.pmod("order", F.lit(num_shards))).groupBy(
        "shard"
    )
    shard_weights = sharded.applyInArrow(fit_shard, "bucket long, weight double")
    # Sum as decimals so the result does not depend on the order in which shards arrive.
    mean_weight = (
        F.sum(F.col("weight").cast("decimal(24,12)")).cast("double") / num_shards
    )
    averaged = (
        shard_weights.groupBy("bucket").agg(mean_weight.alias("weight")).toArrow()
    )
    weights = np.zeros(buckets + 1)
    weights[averaged["bucket"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(weights, max_ngram)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row, including duplicates and null ids. Empty input returns no rows."""
    return docs.select("doc_id", model.score("text").alias("score"))


def _word_hashes(text: Column | str) -> Column:
    return F.transform(
        F.regexp_extract_all(empty_if_null(text), F.lit(TOKEN_PATTERN), 0),
        lambda word: F.hash(word),
    )


def _features(
    hashed_docs: pa.Array, buckets: int, max_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector per list of word hashes: sqrt of each bucket's relative n-gram frequency, and a bias of 1.

    The square roots have unit L2 norm regardless of text length. A word equal to the previous one is replaced by the
    `DITTO` sentinel, so consecutive repeats produce the same features for any word.
    """
    hashes = hashed_docs.values.to_numpy()
    offsets = hashed_docs.offsets.to_numpy()
    for start, end in pairwise(offsets):
        words = hashes[start:end].astype(np.uint64)
        words[1:][words[1:] == words[:-1]] = DITTO
        ngrams = [words * HASH_MULTIPLIER]
        for shift in range(1, max_ngram):
            ngrams.append((ngrams[-1][:-1] + words[shift:]) * HASH_MULTIPLIER)
        indices, counts = np.unique(
            ((np.concatenate(ngrams) >> 32) % buckets).astype(np.int32),
            return_counts=True,
        )
        yield np.append(indices, buckets), np.append(
            np.sqrt(counts / max(counts.sum(), 1)), 1.0
        )


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
