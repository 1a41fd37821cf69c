"""Nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a 64-bit code. The code is cut into eight bytes and
each byte has an index of its own. Two codes within a Hamming radius r differ by at most r/8
bits in one byte at least, so looking up every byte value that near to the query's finds all
codes within the radius. Those are ranked again by the inner product of the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autoledger.llm.common import staged

#: Vectors that the rotation is learned from, about.
MOST_LEARNED = 20_000
CODE_BITS = 64
#: Vectors and queries that are searched together in one task.
VECTORS, QUERIES = 16_384, 1_024
#: Codes that are ranked again for each neighbour asked for, at least.
RANKED = 50


class Codes:
    """Binary codes: centred vectors, rotated so that their signs say most about them."""

    def __init__(self, sample: np.ndarray, turns: int = 30):
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        axes = np.linalg.svd(centred.T @ centred)[0][:, :CODE_BITS]
        missing = CODE_BITS - axes.shape[1]
        if missing:
            # Short vectors: more directions than dimensions.
            axes = np.hstack([axes, np.random.default_rng(1).normal(size=(len(axes), missing))])
        projected = centred @ axes
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(CODE_BITS, CODE_BITS)))[0]
        for _ in range(turns):
            left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        self.axes = axes @ rotation

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """One row of eight bytes for each vector."""
        return np.packbits((vectors - self.centre) @ self.axes > 0, axis=1)


class MultiIndex:
    """Codes by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.words = np.ascontiguousarray(codes).view(np.uint64)[:, 0]
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders)]
        values = np.arange(256, dtype=np.uint8)
        self.flips = [values[np.bitwise_count(values) <= bits] for bits in range(9)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        seen = np.zeros(len(self.codes), bool)
        for byte, order, starts in zip(code, self.orders, self.starts):
            for value in (byte ^ self.flips[min(8, radius // len(code))]).tolist():
                seen[order[starts[value] : starts[value + 1]]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.words[rows] ^ code.view(np.uint64)[0]) <= radius]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared.

    Vectors that are null, zero or hold a null or non-finite component are left out.
    """
    values = F.col("embedding").cast("array<double>")
    plain = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), values.alias("vector")).where(F.coalesce(plain, F.lit(False)) & F.col("vec_id").isNotNull())


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def nearest(vectors: DataFrame, is_query: F.Column, count: int = 20, radius: int = 28) -> DataFrame:
    """The ``count`` nearest found for each query: query_id, rank, vec_id, score.

    ``is_query`` picks the queries among the rows; a query is no neighbour of itself. Nearness
    is the inner product; ties go to the smaller vec_id. Where fewer than 50 codes for each
    neighbour lie within ``radius`` of a query in a block of vectors, the radius grows until
    there are as many or all are in. All vectors must have the same length.
    """
    rows = staged(usable(vectors), "vectors")
    total = rows.count()
    place = F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1_000_000))
    sample = rows.where(place < int(1_000_000 * min(1.0, MOST_LEARNED / max(1, total)))).select("vector").toArrow()
    result = "query_id long, vec_id long, score double"
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    codes = Codes(_rows(sample["vector"]) if sample.num_rows else _rows(rows.select("vector").limit(1000).toArrow()["vector"]))
    queries = rows.where(is_query)
    blocks, groups = -(-total // VECTORS), -(-queries.count() // QUERIES)

    def search(base: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if base.num_rows and asked.num_rows:
            ids, known, wanted = base["vec_id"].to_numpy(), _rows(base["vector"]), _rows(asked["vector"])
            index = MultiIndex(codes.of(known))
            longest = np.linalg.norm(known, axis=1).max()
            for query, vector, code in zip(asked["vec_id"].to_numpy(), wanted, codes.of(wanted)):
                reach = radius
                near = index.within(code, reach)
                while len(near) < RANKED * count and reach < CODE_BITS:
                    reach = min(CODE_BITS, reach + len(code))
                    near = index.within(code, reach)
                near = near[ids[near] != query]
                scores = known[near] @ vector
                if len(near) > count:
                    near = near[scores >= np.partition(scores, -count)[-count] - 1e-12 * longest * np.linalg.norm(vector)]
                # The product above rounds equal vectors differently; summed up row by row, they tie.
                scores = (known[near] * vector).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:count]
                found.append((np.full(len(best), query), ids[near][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return frame.withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(max(1, other_count) - 1))),
        })

    held = dealt(rows, "block", blocks, "part", groups).groupBy("block", "part")
    asked = dealt(queries, "part", max(1, groups), "block", blocks).groupBy("block", "part")
    ranked = held.cogroup(asked).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
