"""Toxicity scores: FTRL-proximal logistic regression over hashed words, word pairs and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import utf8
from autoledger.llm.hashing import mix, seeds, word_hashes
from autoledger.llm.linear import ProximalWeights, dense, examples, labelled_features, scores

SIZE_LOG2 = 20
#: Labelled rows to learn from, about; drawn by a hash when there are more.
MOST_LABELLED = 15_000
PASSES = 3
BIAS = -1


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words, pairs of neighbours, and pairs with one word between them."""
    words, starts = word_hashes(texts, bare=True)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts))
    owners, found = [owner], [words]
    for gap, (left, right) in zip((1, 2), seeds(4, 53).reshape(2, 2)):
        within = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][within])
        found.append(mix(words[:-gap] * left + words[gap:] * right)[within])
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - SIZE_LOG2)).astype(np.int32)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels, lists = examples(batches)
    weights, bias = ProximalWeights(1 << SIZE_LOG2), 0.0
    for step in range(PASSES):
        for label, index in zip(labels, lists):
            now = weights.at(index)
            wrong = 1 / (1 + np.exp(-np.clip(bias + now.sum(), -30, 30))) - (label > 0)
            weights.learn(index, now, wrong)
            bias -= 0.02 / (1 + step) * wrong
    used, values = weights.used()
    yield pa.record_batch([pa.array(np.append(used, BIAS)), pa.array(np.append(values, bias))], names=["feature", "weight"])


def fit(labelled: DataFrame) -> list[tuple[int, float]]:
    """Learn from doc_id, text and label (1: toxic); rows without a label are left out.

    Returns the features with a weight, and the bias: at most 2**20 + 1 numbers, few in
    practice. No labelled rows give a bias of 0 alone.
    """
    rows = labelled_features(labelled, word_features, MOST_LABELLED)
    return [(r.feature, r.weight) for r in rows.coalesce(1).mapInArrow(_fit, "feature long, weight double").collect()] or [(BIAS, 0.0)]


def score(docs: DataFrame, model: list[tuple[int, float]]) -> DataFrame:
    """All columns of ``docs`` but ``score``, and score: the probability that ``text`` is toxic.

    Null counts as empty; an empty text gets the score of the bias.
    """
    bias = sum(w for i, w in model if i == BIAS)
    pairs = [(i, w) for i, w in model if i != BIAS]

    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = dense(pairs, 1 << SIZE_LOG2)
        for texts in batches:
            yield pa.array(1 / (1 + np.exp(-np.clip(bias + scores(texts, word_features, weights), -30, 30))))

    return docs.withColumn("score", F.arrow_udf(probabilities, "double")(utf8()))
