"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are inner products. One more component brings all vectors to the same length, so that
a range of scores is a range of distances from the anchor: an annulus. The vectors are kept in
a multiway hyperplane tree. Each node has a few split points, every vector belongs to the
nearest of them, and each split point knows the smallest and largest distance to the vectors of
every sibling. A subtree whose range misses the annulus is left out; the leaves that remain are
compared exactly. The root's subtrees are cut into blocks that each hold a tree of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autoledger.llm.common import staged

#: Vectors in a block, about, and in a leaf, at most (unless they are all the same).
BLOCK, LEAF = 8_192, 256
#: Split points of the root, at most, and of each node below.
ROOT_WAYS, WAYS = 64, 8
#: Vectors that the root's split points and first bounds are taken from, about.
MOST_SAMPLED = 10_000
#: Anchors that are compared at once.
ANCHORS = 256

ANCHOR = "vec_id long, label long, vector array<double>, windows array<struct<id:long,low:double,high:double>>"
PACKED = "cell int, part int, ids array<long>, labels array<long>, kind string, packed binary, lows array<double>, highs array<double>"
FOUND = "anchor_id long, window_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector (doubles) of the rows that can be compared, one for each vec_id.

    Rows without an id, label or vector, or with a null or non-finite component, are left out.
    Of rows with the same id, the one with the smallest label, then vector, stays.
    """
    values = F.col("embedding").cast("array<double>")
    plain = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("vector")).where(plain).dropna()
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    result = np.zeros((len(column), width))
    result[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return result


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def spread(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` points, each far from those before."""
    chosen = [0]
    nearest = distances(points, points[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 1e-6 * np.abs(points).max():
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def reached(lows: np.ndarray, highs: np.ndarray, away: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Which subtrees can hold points between ``inner`` and ``outer`` of each anchor.

    ``lows`` and ``highs`` hold the distances of each split point (row) to each subtree (column),
    ``away`` those of each anchor to each split point.
    """
    possible = np.ones((len(away), lows.shape[1]), bool)
    for low, high, distance in zip(lows, highs, away.T):
        nearest, farthest = np.maximum(distance - outer, inner - distance), distance + outer
        possible &= (low <= farthest[:, None]) & (high >= nearest[:, None])
    return possible


class Space:
    """Vectors as points of equal length, and ranges of scores as ranges of distances."""

    def __init__(self, width: int, square: float):
        self.width, self.square = width, square

    def points(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack((vectors, np.sqrt(np.maximum(0, self.square - (vectors * vectors).sum(axis=1)))))

    def anchors(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack((vectors, np.zeros(len(vectors))))

    def annuli(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances at which scores between ``low`` and ``high`` hundredths lie, a little widened."""
        total = (vectors * vectors).sum(axis=1) + self.square
        slack = 1e-6 * np.sqrt(total) + 1e-300
        return np.sqrt(np.maximum(0, total - high / 50)) - slack, np.sqrt(np.maximum(0, total - low / 50)) + slack


class Tree:
    """A node with its split points and subtrees, or a leaf."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows, self.children = rows, []
        if len(rows) <= LEAF:
            return
        self.splits = spread(points[rows[:: -(-len(rows) // LEAF)]], WAYS)
        away = distances(points[rows], self.splits)
        nearest = away.argmin(axis=1)
        parts = [nearest == way for way in range(len(self.splits))]
        if sum(part.any() for part in parts) > 1:
            parts = [part for part in parts if part.any()]
            self.lows, self.highs = (np.array([edge(away[part], axis=0) for part in parts]).T for edge in (np.min, np.max))
            self.children = [Tree(points, rows[part]) for part in parts]

    def leaves(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves that the annuli of ``asked`` anchors reach: those anchors, and the leaf's rows."""
        if not self.children:
            yield asked, self.rows
            return
        possible = reached(self.lows, self.highs, distances(anchors[asked], self.splits), inner[asked], outer[asked])
        for child, reaches in zip(self.children, possible.T):
            if reaches.any():
                yield from child.leaves(anchors, inner, outer, asked[reaches])


class Block:
    """The vectors of one block and their tree."""

    def __init__(self, row: dict, space: Space):
        self.ids, self.labels = np.array(row["ids"]), np.array(row["labels"])
        self.vectors = np.frombuffer(row["packed"], row["kind"]).reshape(-1, space.width).astype(float)
        self.tree, self.space = Tree(space.points(self.vectors), np.arange(len(self.ids))), space

    def search(self, asked: pa.RecordBatch, same_label: bool, count: int) -> pa.RecordBatch:
        """The ``count`` best rows of this block in each window of each anchor."""
        ids, labels, vectors = asked.column("vec_id").to_numpy(), asked.column("label").to_numpy(), matrix(asked.column("vector"), self.space.width)
        windows = asked.column("windows")
        owner = np.repeat(np.arange(len(ids)), windows.value_lengths().to_numpy())
        window_ids, lows, highs = (windows.flatten().field(n).to_numpy(zero_copy_only=False) for n in range(3))
        low, high = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
        np.minimum.at(low, owner, lows)
        np.maximum.at(high, owner, highs)
        inner, outer = self.space.annuli(vectors, low, high)
        slack = 1e-9 * (self.space.square + (vectors * vectors).sum(axis=1))
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for anchors, rows in self.tree.leaves(self.space.anchors(vectors), inner, outer, np.arange(len(ids))):
            scores = vectors[anchors] @ self.vectors[rows].T
            fits = (labels[anchors][:, None] == self.labels[rows]) == same_label
            fits &= (scores >= (low / 100 - slack)[anchors][:, None]) & (scores <= (high / 100 + slack)[anchors][:, None])
            anchor, row = np.nonzero(fits & (ids[anchors][:, None] != self.ids[rows]))
            pairs.append((anchors[anchor], rows[row]))
        anchor, row = (np.concatenate(column) for column in zip(*pairs))
        # Summed up row by row, so that equal vectors have equal scores.
        score = np.concatenate([np.zeros(0)] + [(vectors[a] * self.vectors[r]).sum(axis=1) for a, r in _pieces(anchor, row)])
        best = []
        order = np.lexsort((self.ids[row], -score, anchor))
        anchor, row, score = anchor[order], row[order], score[order]
        starts = np.searchsorted(anchor, np.arange(len(ids) + 1))
        for window, (at, bottom, top) in enumerate(zip(owner, lows, highs)):
            span = slice(starts[at], starts[at + 1])
            inside = np.flatnonzero((100 * score[span] >= bottom) & (100 * score[span] <= top))[:count] + starts[at]
            best.append((np.full(len(inside), window), inside))
        window, pick = (np.concatenate(column) for column in zip(*best)) if best else (np.zeros(0, int), np.zeros(0, int))
        columns = [ids[owner[window]], window_ids[window], self.ids[row[pick]], score[pick]]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                               names=["anchor_id", "window_id", "vec_id", "score"])


def _pieces(*columns: np.ndarray, size: int = 100_000) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(columns[0]), size):
        yield tuple(column[start : start + size] for column in columns)


class Index:
    """Blocks of vectors below the split points of the root."""

    def __init__(self, rows: DataFrame):
        total, square, width = rows.agg(
            F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)), F.max(F.size("vector"))
        ).first()
        self.space = space = Space(max(1, width or 0), square or 0.0)
        place = F.pmod(F.xxhash64(F.lit(5), "vec_id"), F.lit(1_000_000))
        share = min(1.0, MOST_SAMPLED / max(1, total))
        sample = rows.where(place < int(1_000_000 * share)).select("vec_id", "label", "vector").toArrow()
        self.sample = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"], space.width)
        points = space.points(self.sample[2]) if sample.num_rows else np.zeros((1, space.width + 1))
        self.splits = splits = spread(points, min(ROOT_WAYS, max(2, total // BLOCK)))

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = distances(space.points(matrix(batch.column("vector"), space.width)), splits).argmin(axis=1)
                yield batch.append_column("cell", pa.array(nearest, pa.int32()))

        dealt = staged(rows.mapInArrow(cells, "vec_id long, label long, vector array<double>, cell int"), "vector-cells")
        counts = {r["cell"]: r["count"] for r in dealt.groupBy("cell").count().collect()}
        self.parts = F.array(*(F.lit(-(-counts.get(cell, 1) // BLOCK)) for cell in range(len(splits))))

        def pack(block: pa.Table) -> pa.Table:
            vectors = matrix(block["vector"], space.width)
            away = distances(space.points(vectors), splits)
            # The narrowest type that holds all components exactly.
            kind = next(k for k in ("i1", "i2", "i4", "f4", "f8") if k == "f8" or (np.abs(vectors).max(initial=0) < 2**31 and (vectors.astype(k) == vectors).all()))
            row = [block["cell"][0].as_py(), block["part"][0].as_py(), block["vec_id"].to_pylist(), block["label"].to_pylist(), kind,
                   vectors.astype(kind).tobytes(), away.min(axis=0), away.max(axis=0)]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(), pa.binary(), *[pa.list_(pa.float64())] * 2]
            return pa.table([pa.array([v], t) for v, t in zip(row, types)], names=["cell", "part", "ids", "labels", "kind", "packed", "lows", "highs"])

        part = F.pmod(F.xxhash64("vec_id"), F.element_at(self.parts, F.col("cell") + 1)).cast("int")
        self.blocks = staged(dealt.withColumn("part", part).groupBy("cell", "part").applyInArrow(pack, PACKED), "vector-blocks")
        pairs = self.blocks.select("cell", F.posexplode(F.arrays_zip("lows", "highs")).alias("split", "range"))
        self.lows, self.highs = np.full((len(splits),) * 2, np.inf), np.full((len(splits),) * 2, -np.inf)
        for cell, split, low, high in pairs.groupBy("cell", "split").agg(F.min("range.lows"), F.max("range.highs")).collect():
            self.lows[split, cell], self.highs[split, cell] = low, high

    def lower_bound(self, anchors: DataFrame, count: int) -> DataFrame:
        """Give each anchor a window from the score of its ``count``-th best sampled row of the same label."""
        ids, labels, vectors = self.sample
        width = self.space.width

        def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(n, ANCHORS) for whole in batches for n in range(0, whole.num_rows, ANCHORS)):
                own = (batch.column(name).to_numpy()[:, None] for name in ("vec_id", "label"))
                asked = matrix(batch.column("vector"), width)
                scores = np.where((next(own) != ids) & (next(own) == labels), asked @ vectors.T, -np.inf)
                least = np.sort(scores, axis=1)[:, -count] if len(ids) >= count else np.full(len(asked), -np.inf)
                # Rounding may have raised the bound.
                least = 100 * (least - 1e-9 * (self_square + (asked * asked).sum(axis=1)))
                windows = [[{"id": 0, "low": low, "high": np.inf}] for low in least.tolist()]
                kind = pa.list_(pa.struct([("id", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))
                yield batch.append_column("windows", pa.array(windows, kind))

        self_square = self.space.square
        return anchors.select("vec_id", "label", "vector").mapInArrow(bound, ANCHOR)

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The ``count`` best rows in each window of each anchor, in order: anchor_id, window_id, rank, vec_id, score.

        Windows are ranges of scores in hundredths, ends included. Ties go to the smaller vec_id.
        """
        space, splits, lows, highs = self.space, self.splits, self.lows, self.highs

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(n, ANCHORS) for whole in batches for n in range(0, whole.num_rows, ANCHORS)):
                vectors, windows = matrix(batch.column("vector"), space.width), batch.column("windows").to_pylist()
                low, high = (np.array([edge(w[name] for w in held) for held in windows]) for edge, name in ((min, "low"), (max, "high")))
                inner, outer = space.annuli(vectors, low, high)
                anchor, cell = np.nonzero(reached(lows, highs, distances(space.anchors(vectors), splits), inner, outer))
                yield batch.take(pa.array(anchor)).append_column("cell", pa.array(cell, pa.int32()))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row, block = None, None
            for batch in batches:
                starts = np.flatnonzero(batch.column("packed").is_valid().to_numpy(zero_copy_only=False))
                for start, end in zip([-1, *starts], [*starts, batch.num_rows]):
                    if start >= 0:
                        row, block = batch.slice(start, 1).select(["ids", "labels", "kind", "packed"]).to_pylist()[0], None
                    for first in range(start + 1, end, ANCHORS):
                        block = block or Block(row, space)
                        yield block.search(batch.slice(first, min(ANCHORS, end - first)), same_label, count)

        asked = anchors.where(F.size("windows") > 0).mapInArrow(route, f"{ANCHOR}, cell int")
        last = F.element_at(self.parts, F.col("cell") + 1) - 1
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), last.cast("int"))))
        # Each block comes before the anchors that ask for it, which pass by without being collected.
        together = self.blocks.drop("lows", "highs").unionByName(asked, allowMissingColumns=True)
        together = together.repartition("cell", "part").sortWithinPartitions("cell", "part", F.col("packed").isNull())
        order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
        ranked = together.mapInArrow(compare, FOUND).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= count).select("anchor_id", "window_id", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``vectors`` has vec_id, label (whole numbers) and embedding; ``is_anchor`` picks the anchors
    by vec_id. Positives are the other rows of an anchor's label with the highest inner
    products. Negatives are rows of other labels that score from ``low`` to ``high`` per cent of a
    positive, the highest first; ties go to the smaller vec_id. A positive without any gives
    no row. Vectors may differ in length: missing components count as 0. ``usable`` says
    which rows take part.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = staged(usable(vectors), "labelled-vectors")
    index = Index(rows)
    anchors = rows.where(is_anchor)
    found = staged(index.search(index.lower_bound(anchors, positives), same_label=True, count=positives), "positives")
    positive = found.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    window = F.struct(F.col("positive_id").alias("id"), (F.col("positive_score") * low).alias("low"), (F.col("positive_score") * high).alias("high"))
    # The range of a negative score is empty.
    windows = positive.where(F.col("positive_score") * low <= F.col("positive_score") * high).groupBy("vec_id").agg(F.collect_list(window).alias("windows"))
    found = index.search(anchors.join(windows, "vec_id").select("vec_id", "label", "vector", "windows"), same_label=False, count=negatives)
    scores = positive.withColumnsRenamed({"vec_id": "anchor_id"})
    negative = found.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negative.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
