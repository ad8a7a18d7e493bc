"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (KDD 2013). Shards are trained in parallel, then each
coefficient is averaged across shards, weighted by its accumulated gradient norm in each shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from clickstrata.llm.arrays import offsets_to_group_ids, is_run_start, count_values
from clickstrata.llm.columns import fold
from clickstrata.llm.words import ISOLATE_PUNCTUATION, Hashed, hash_words, utf8_chunks
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import discard, materialize

_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps n-grams of up to `longest_ngram` words to `2 ** bits` buckets.

    Case is preserved, each run of ASCII punctuation is a separate token, and consecutive repeats
    of a word become a sentinel token. All three signal low-quality text regardless of vocabulary.
    """

    bits: int = 20
    longest_ngram: int = 2

    def extract(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and value of each non-zero feature, sorted by text index.

        Each value is the square root of the bucket's relative frequency in the text, so vectors
        have unit L2 norm.
        """
        words = hash_words(texts, ISOLATE_PUNCTUATION, lower=False)
        is_repeat = ~(
            is_run_start(words.hashes)
            | is_run_start(offsets_to_group_ids(words.bounds))
        )
        words = Hashed(
            np.where(is_repeat, _REPEATED_WORD_HASH, words.hashes), words.bounds
        )
        ngrams = [words, *(words.ngrams(n) for n in range(2, self.longest_ngram + 1))]
        keys, counts = count_values(
            np.concatenate([ngram.text_buckets(self.bits) for ngram in ngrams])
        )
        rows = keys >> self.bits
        values = np.sqrt(counts / np.bincount(rows, counts)[rows])
        return (
            rows,
            (keys - (rows << self.bits)).astype(np.int32),
            values.astype(np.float32),
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum(gradient ** 2)))`."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model with one weight per feature bucket, followed by the intercept."""

    features: NgramHasher
    weights: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Predict the probability of label 1. Null or blank text uses only the intercept."""
        hasher = self.features
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            margins = []
            for chunk in utf8_chunks(texts):
                rows, buckets, values = hasher.extract(chunk)
                margins.append(
                    np.bincount(rows, weights.value[buckets] * values, len(chunk))
                )
            return pa.array(_sigmoid(np.concatenate(margins) + weights.value[-1]))

        return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the labels held out, and score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_classifier(docs_df, read_table(spark, data_dir, "labels"))
    scored_df = docs_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.probability("text").alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_quality_classifier(docs_df: DataFrame, labels_df: DataFrame) -> Classifier:
    """Train on the `quality` label, holding out one of three folds for evaluation."""
    return train_classifier(docs_df, labels_df.filter(~_is_held_out()), "quality")


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    hasher: NgramHasher = NgramHasher(),
    params: FtrlParams = FtrlParams(),
    max_examples: int = 200_000,
    shard_examples: int = 2_000,
) -> Classifier:
    """Train a classifier to predict the 0/1 `label_col` from `text`, joining inputs on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash, which bounds the broadcast size.
    Null ids and labels are dropped, multiple labels per id are averaged, rows are deduplicated,
    and null text is treated as empty. With no training examples, every score is 0.5.
    """
    id_hash = xxhash64("doc_id")
    valid_df = labels_df.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    targets_df = valid_df.groupBy("doc_id").agg(avg("target").alias("target"))
    targets_df = materialize(targets_df.orderBy(id_hash, "doc_id").limit(max_examples))
    num_shards = max(1, math.ceil(targets_df.count() / shard_examples))
    train_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(targets_df), "doc_id")
        .distinct()
    )
    shard_weights_df = (
        train_df.withColumn("shard", pmod(id_hash, lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, hasher, params),
            "bucket long, weight double, evidence double",
        )
    )
    weighted_mean = F.sum(col("weight") * col("evidence")) / F.sum("evidence")
    averaged = (
        shard_weights_df.groupBy("bucket")
        .agg(weighted_mean.alias("weight"))
        .filter("weight != 0")
        .toArrow()
    )
    discard(targets_df)
    weights = np.zeros((1 << hasher.bits) + 1)
    weights[averaged["bucket"].to_numpy()] = averaged["weight"].to_numpy()
    return Classifier(hasher, weights)


def _is_held_out() -> Column:
    return fold(3).eqNullSafe(1)


def _sigmoid(margin):
    return 0.5 * (1 + np.tanh(margin / 2))


def _train_shard(shard: pa.Table, hasher: NgramHasher, params: FtrlParams) -> pa.Table:
    """Train FTRL on one shard. The result is independent of input row order."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    intercept_idx = np.int32(1 << hasher.bits)
    vectors = []
    for chunk in utf8_chunks(shard["text"]):
        rows, buckets, values = hasher.extract(chunk)
        split_points = np.searchsorted(rows, np.arange(1, len(chunk)))
        for indices, x in zip(
            np.split(buckets, split_points), np.split(values, split_points)
        ):
            vectors.append(
                (np.append(indices, intercept_idx), np.append(x, np.float32(1)))
            )

    def solve_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - params.l1, 0)
        return -thresholded / ((params.beta + sqrt_n) / params.alpha + params.l2)

    targets = shard["target"].to_numpy()
    z, sqrt_n = np.zeros((2, intercept_idx + 1))
    rng = np.random.default_rng(0)
    for _ in range(params.epochs):
        for example_idx in rng.permutation(len(targets)):
            indices, x = vectors[example_idx]
            old_z, old_sqrt_n = z[indices], sqrt_n[indices]
            weights = solve_weights(old_z, old_sqrt_n)
            gradient = (_sigmoid((weights * x).sum()) - targets[example_idx]) * x
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] = (
                old_z + gradient - (new_sqrt_n - old_sqrt_n) / params.alpha * weights
            )
    seen = np.flatnonzero(sqrt_n)
    return pa.table(
        {
            "bucket": seen,
            "weight": solve_weights(z[seen], sqrt_n[seen]),
            "evidence": sqrt_n[seen],
        }
    )
