"""Quality scores from a supervised subword-embedding classifier.

A text is the average of learned vectors of its words and of the character n-grams
inside them, looked up by hash; a softmax over that average gives the probability that
it is good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from haulwise.llm.shingles import TextHasher, byte_slices
from haulwise.llm.tables import broadcast_if_small

#: Labelled rows that the classifier learns from, at most.
SAMPLE = 4000
BUCKET_BITS, DIMENSIONS = 17, 8
ROUNDS, RATE = 5, 0.3
#: A text is kept when the probability that it is good is at least this.
KEEP_FROM = 0.3


class TextFeatures:
    """Buckets of the words and of the runs of three and four bytes of texts."""

    def __init__(self) -> None:
        self._hasher = TextHasher(fold_case=False)

    def of_slice(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (bucket of each feature, row bounds among them); features come in row order."""
        words, rows = self._hasher.words(data, offsets)
        at = np.arange(len(offsets))
        out = [((words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(rows, at))]
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        wide = np.where(blank, 32, data).astype(np.uint32)
        for size in (3, 4):
            n = max(0, len(data) - size + 1)
            key = np.full(n, size, dtype=np.uint32)
            inside = np.ones(n, dtype=bool)
            for k in range(size):
                key = key * np.uint32(0x01000193) + wide[k : k + n]
                if 0 < k < size - 1:
                    inside &= ~blank[k : k + n]
            for k in range(1, size):
                ends = offsets[1:-1] - k
                inside[ends[(ends >= 0) & (ends < n)]] = False
            found = np.flatnonzero(inside)
            key = (key[found] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            out.append((key.astype(np.int64), np.searchsorted(found, offsets)))
        return out


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = TextFeatures()
    for batch in batches:
        buckets, shares = [], []
        for data, offsets in byte_slices(batch["text"]):
            parts = features.of_slice(data, offsets)
            for r in range(len(offsets) - 1):
                keys = np.concatenate([ids[b[r] : b[r + 1]] for ids, b in parts])
                keys, counts = np.unique(keys, return_counts=True)
                buckets.append(keys.astype(np.int32).tobytes())
                shares.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.record_batch(
            [batch["good"], pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], names=["good", "buckets", "shares"]
        )


def fit_classifier(examples: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """Train by stochastic gradient descent on (label, buckets, share of each bucket).

    Because averaging and the output layer are linear, the trained model reduces to the
    log odds that each bucket adds and a constant, which is what is returned.
    """
    random = np.random.default_rng(11)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    for r in range(ROUNDS):
        rate = RATE * (1 - r / ROUNDS)
        for k in random.permutation(len(examples)):
            label, buckets, shares = examples[k]
            mean = shares @ vectors[buckets]
            odds = output @ mean + bias
            p = np.exp(odds - odds.max())
            error = p / p.sum()
            error[label] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= rate * 0.1 * error
            vectors[buckets] -= rate * np.minimum(1, shares * 50)[:, None] * back
    return (vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0])


def _fit_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [
        (g, np.frombuffer(b, np.int32), np.frombuffer(s, np.float32))
        for batch in batches
        for g, b, s in zip(*(batch[c].to_pylist() for c in ("good", "buckets", "shares")))
    ]
    examples.sort(key=lambda e: (e[0], len(e[1]), e[1].tobytes()))
    odds, bias = fit_classifier(examples)
    yield pa.record_batch([pa.array([odds.tobytes()], pa.binary()), pa.array([bias])], names=["odds", "bias"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier to at most ``SAMPLE`` labelled documents, chosen by a hash of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good,
    0 bad).  Rows without a label are left out; without any label the model gives every
    text the score 0.5.  One task trains, so only the finished model reaches the driver.
    """
    picked = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good")
        .limit(SAMPLE)
    )
    model = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(picked), "doc_id")
        .select("good", "text")
        .mapInArrow(_count_features, "good int, buckets binary, shares binary")
        .repartition(1)
        .mapInArrow(_fit_examples, "odds binary, bias double")
        .first()
    )
    return (np.frombuffer(model.odds, np.float32), model.bias) if model else fit_classifier([])


def _scorer(odds: np.ndarray, bias: float, text_column: str, score_column: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in batches:
            scores = []
            for data, offsets in byte_slices(batch[text_column]):
                total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for ids, bounds in features.of_slice(data, offsets):
                    sums = np.concatenate([[0.0], np.cumsum(odds[ids], dtype=np.float64)])
                    total += sums[bounds[1:]] - sums[bounds[:-1]]
                    count += np.diff(bounds)
                scores.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))
            found = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.record_batch([*batch.columns, found], names=[*batch.schema.names, score_column])

    return score


def score_quality(
    docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text", score_column: str = "score"
) -> DataFrame:
    """All rows and columns of ``docs`` with the probability that each whole text is good (0 to 1).

    A null or empty text scores as the model's constant alone.  Repeated rows repeat
    their score, an empty table gives an empty result, and a column that is called
    ``score_column`` already is replaced.
    """
    rows = docs.drop(score_column)
    schema = StructType([*rows.schema.fields, StructField(score_column, DoubleType())])
    return rows.mapInArrow(_scorer(*model, text_column, score_column), schema)
