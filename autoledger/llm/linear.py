"""Sparse linear models over hashed text features: weights learned online, and scores of whole columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged, utf8
from autoledger.llm.hashing import slices

#: Bytes of text whose features are held at once.
RUN = 1 << 18

#: For a column of texts: the number of the text and the index of each feature, repeats included.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class ProximalWeights:
    """Follow-the-regularized-leader weights: a rate for each coordinate, and exact zeros through L1."""

    def __init__(self, size: int, rate: float = 1.0, l1: float = 10.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def at(self, index: np.ndarray) -> np.ndarray:
        sums = self.sums[index]
        shrunk = np.sign(sums) * self.l1 - sums
        return np.where(np.abs(sums) > self.l1, shrunk / ((1 + np.sqrt(self.squares[index])) / self.rate + self.l2), 0.0)

    def used(self) -> tuple[np.ndarray, np.ndarray]:
        """The features whose weight isn't zero, and their weights."""
        index = np.flatnonzero(np.abs(self.sums) > self.l1)
        return index, self.at(index)

    def learn(self, index: np.ndarray, weights: np.ndarray, gradient: float) -> None:
        """Take in one example whose score had this gradient; each feature counts once."""
        before = self.squares[index]
        after = before + gradient * gradient
        self.sums[index] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[index] = after


def labelled_features(labelled: DataFrame, features: Features, most: int) -> DataFrame:
    """Distinct features of about ``most`` labelled rows, drawn by a hash of doc_id.

    ``labelled``: doc_id, text, label. Returns place (a repeatable shuffled order), label and
    features.
    """
    rows = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("long"))
    total = max(1, rows.count())
    place = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000))
    drawn = rows.where(place < F.lit(int(1_000_000 * min(1.0, most / total)))).select(place.alias("place"), "label", utf8().alias("text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), RUN):
                owner, index = features(texts)
                keys = np.unique(owner.astype(np.int64) << 32 | index.astype(np.int64))
                offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((keys & 0xFFFFFFFF).astype(np.int32)))
                part = batch.slice(done, len(texts))
                yield pa.record_batch([part.column("place"), part.column("label"), lists], names=["place", "label", "features"])
                done += len(texts)

    return staged(drawn.mapInArrow(distinct, "place long, label long, features array<int>"), "labelled-features")


def examples(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and feature lists of all rows of one task, in the order of ``place``.

    The lists are views of the batches, so that features are held once.
    """
    places, labels, lists = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
    for batch in batches:
        features = batch.column("features")
        offsets, values = features.offsets.to_numpy(), features.values.to_numpy()
        places.append(batch.column("place").to_numpy())
        labels.append(batch.column("label").to_numpy())
        lists += [values[a:b] for a, b in zip(offsets, offsets[1:])]
    label = np.concatenate(labels)
    order = np.lexsort((label, np.concatenate(places)))
    return label[order], [lists[n] for n in order]


def scores(texts: pa.Array, features: Features, weights: np.ndarray) -> np.ndarray:
    """The summed weight of each text's distinct features."""
    parts = [np.zeros(0)]
    for run in slices(texts, RUN):
        owner, index = features(run)
        hit = np.flatnonzero(weights[index])
        keys = np.unique(owner[hit].astype(np.int64) << 32 | index[hit].astype(np.int64))
        parts.append(np.bincount(keys >> 32, weights[keys & 0xFFFFFFFF], minlength=len(run)))
    return np.concatenate(parts)


def dense(pairs: list[tuple[int, float]], size: int) -> np.ndarray:
    weights = np.zeros(size, np.float32)
    for index, value in pairs:
        weights[index] = value
    return weights
