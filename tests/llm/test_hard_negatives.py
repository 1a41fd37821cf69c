"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from autoledger.llm import hard_negatives

VECTORS = "vec_id long, embedding array<double>, label int, cell string, score int"


def negatives(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], VECTORS)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, **options)
    return sorted(map(tuple, found.collect()))


def all_pairs(rows, count=5, low=80, high=100):
    width = max(len(vector) for _, vector, _ in rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([list(r[1]) + [0.0] * (width - len(r[1])) for r in rows])
    found = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = (vectors * vectors[anchor]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        for positive in [n for n in order if n != anchor and labels[n] == labels[anchor]][:count]:
            fits = [n for n in order if labels[n] != labels[anchor] and low * scores[positive] <= 100 * scores[n] <= high * scores[positive]]
            found += [(ids[anchor], ids[positive], rank, ids[n], scores[positive], scores[n]) for rank, n in enumerate(fits[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, leaf", [(8_192, 256), (40, 8)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    draw = np.random.default_rng(3)
    centres = draw.integers(-40, 40, (6, 5))
    # Vectors of different lengths around a few centres; a third of all are the same.
    rows = [(n, (centres[n % 6] + draw.integers(-9, 9, 5))[: draw.integers(3, 6)].astype(float).tolist(), n % 3) for n in range(400)]
    rows += [(n, [30.0, 1.0, -7.0, 4.0, 9.0], n % 3) for n in range(400, 600)] + [(600, [0.0] * 5, 1), (601, [], 0)]
    assert negatives(spark, rows) == all_pairs(rows)


def test_equal_vectors_of_fractions_rank_by_id(spark):
    draw = np.random.default_rng(4)
    shared = [draw.normal(size=33).tolist() for _ in range(3)]
    rows = [(n, shared[n % 3], n % 2) for n in range(61)]
    assert negatives(spark, rows, negatives=7, positives=7, low=10) == all_pairs(rows, count=7, low=10)


def test_odd_rows_take_no_part(spark):
    rows = [(0, [3.0, 4.0], 1), (1, [3.0, 4.0], 1), (2, [3.0, 3.9], 0)]
    odd = [(3, None, 0), (4, [3.0, None], 0), (5, [float("nan"), 4.0], 0), (6, [float("inf"), 4.0], 0), (7, [3.0, 4.0], None), (None, [3.0, 4.0], 0)]
    repeated = [rows[0], rows[2], (2, [9.0, 9.0], 5)]
    assert negatives(spark, rows + odd + repeated) == all_pairs(rows) != []


def test_empty_tables_and_lone_labels_have_no_negatives(spark):
    assert negatives(spark, []) == []
    assert negatives(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == []
    assert negatives(spark, [(0, [1.0], 1), (1, [-1.0], 1), (2, [-0.9], 2)]) == []
