"""Quality grades: ordinal regression with shared hashed-text weights and ordered thresholds.

P(grade > k) = logistic(w.x - t_k) with t_0 < t_1 < ...; one weight per feature serves all
grades.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import utf8
from autoledger.llm.hashing import mix, text_bytes, word_hashes
from autoledger.llm.linear import ProximalWeights, dense, examples, labelled_features, scores

SIZE_LOG2 = 20
#: Rated rows to learn from, about; drawn by a hash when there are more.
MOST_RATED = 15_000
PASSES = 3


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words, runs of three bytes, and how often a word follows itself (by powers of two)."""
    words, starts = word_hashes(texts, bare=True)
    every = np.arange(len(texts), dtype=np.int32)
    owner = np.repeat(every, np.diff(starts))
    repeats = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=len(texts))
    level = np.log2(repeats + 1).astype(np.uint64) + np.uint64(1 << 40)
    data, bounds = text_bytes(texts)
    data = data.astype(np.uint32)
    runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - SIZE_LOG2)
    of_run = np.repeat(every, np.diff(bounds))
    within = of_run[2:] == of_run[:-2]
    hashed = np.concatenate((words, mix(level))) >> np.uint64(64 - SIZE_LOG2)
    return np.concatenate((owner, every, of_run[2:][within])), np.concatenate((hashed.astype(np.int32), runs[within].astype(np.int32)))


def _above(score: float, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each k, between certain and impossible."""
    inner = 1 / (1 + np.exp(-np.clip(score - thresholds, -30, 30)))
    return np.concatenate(([1.0], inner, [0.0]))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grades, lists = examples(batches)
    top = int(grades.max()) if len(grades) else 1
    weights, thresholds = ProximalWeights(1 << SIZE_LOG2), np.arange(top) - (top - 1) / 2
    for step in range(PASSES):
        for grade, index in zip(grades, lists):
            now = weights.at(index)
            above = _above(now.sum(), thresholds)
            upper, lower = above[grade], above[grade + 1]
            weights.learn(index, now, upper + lower - 1)
            chance, rate = max(upper - lower, 1e-6), 0.02 / (1 + step)
            if grade > 0:
                thresholds[grade - 1] -= rate * min(upper * (1 - upper) / chance, 1.0)
            if grade < top:
                thresholds[grade] += rate * min(lower * (1 - lower) / chance, 1.0)
            thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-9)
    used, values = weights.used()
    places = np.concatenate((used, -1 - np.arange(top)))
    yield pa.record_batch([pa.array(places), pa.array(np.concatenate((values, thresholds)))], names=["feature", "weight"])


def fit(rated: DataFrame) -> list[tuple[int, float]]:
    """Learn from doc_id, text and label, the grade from 0 up; rows without a grade are left out.

    Returns weights by feature, and threshold k as feature -1-k.
    """
    rows = labelled_features(rated, text_features, MOST_RATED)
    return [(r.feature, r.weight) for r in rows.coalesce(1).mapInArrow(_fit, "feature long, weight double").collect()] or [(-1, 0.0)]


def grade(docs: DataFrame, model: list[tuple[int, float]], least: int) -> DataFrame:
    """All columns of ``docs``, and expected_grade and tail_probability, P(grade >= ``least``).

    Null counts as empty; an empty text is graded by the thresholds alone.
    """
    thresholds = np.array([w for i, w in sorted(model, reverse=True) if i < 0])
    pairs = [(i, w) for i, w in model if i >= 0]

    def linear(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = dense(pairs, 1 << SIZE_LOG2)
        for texts in batches:
            yield pa.array(scores(texts, text_features, weights))

    above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("_score"))) for t in thresholds]
    tail = F.lit(1.0) if least <= 0 else above[least - 1] if least <= len(above) else F.lit(0.0)
    scored = docs.withColumn("_score", F.arrow_udf(linear, "double")(utf8()))
    return scored.withColumns({"expected_grade": sum(above[1:], above[0]), "tail_probability": tail}).drop("_score")
