"""The trie of conversation beginnings: how many conversations share their first turns.

Conversations are sorted by their turns and cut into shards. Each node of the trie whose
conversations all lie in one shard is finished there. All others are beginnings of the first
conversation of some shard: these splitters form a small skeleton of the trie, which every
shard knows. Shards return partial sums for its nodes, and these are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged

#: Turns in a shard, about.
SHARD_TURNS = 500_000
#: Bytes of the skeleton, at most: a trie with very long conversations gets fewer shards.
SKELETON_BYTES = 64 << 20
#: Bytes that stand for a turn in sorted paths.
TURN = 16
#: Ids of conversations with the same turns that are passed on in one text.
IDS_AT_ONCE = 50_000

NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A finished node, the partial sums of a skeleton node, or ids that end in one (``ids``). ``owner``
#: is the splitter that names a skeleton node; a finished node below the skeleton names its parent.
RESULT = f"kind string, owner int, ids string, {NODE}"
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns that two paths begin with in common."""
    most = min(len(a), len(b)) // TURN
    return bisect_left(range(1, most + 1), True, key=lambda n: a[: n * TURN] != b[: n * TURN])


class Skeleton:
    """The trie of the splitters, in ascending order. A node is named by its first splitter and its depth."""

    def __init__(self, splitters: list[dict]):
        self.shards = [row["shard"] for row in splitters]
        self.paths = [bytes(row["path"]) for row in splitters]
        self.words = [row["words"] for row in splitters]
        self.owners: list[np.ndarray] = []
        for number, path in enumerate(self.paths):
            owner = np.full(len(path) // TURN + 1, number, np.int32)
            if number:
                known = shared_turns(path, self.paths[number - 1]) + 1
                owner[:known] = self.owners[-1][:known]
            self.owners.append(owner)

    def deepest(self, path: bytes, shard: int) -> tuple[int, int]:
        """The last node on a path of this shard that belongs to the skeleton: owner and depth."""
        # No other splitter has more turns in common with it than those on both sides.
        near = range(shard, min(shard + 2, len(self.paths)))
        depth, splitter = max((shared_turns(path, self.paths[n]), -n) for n in near)
        return int(self.owners[-splitter][depth]), depth


class Nodes:
    """Nodes in an order in which parents come first, and what is summed up over their subtrees."""

    def __init__(self, parent: list[int], depth: list[int], words: list[int]):
        self.parent, self.depth, self.words = (np.array(values, np.int64) for values in (parent, depth, words))
        self.first = np.full(len(parent), np.iinfo(np.int64).max)
        self.convs, self.children, self.leaves, self.saved = (np.zeros(len(parent), np.int64) for _ in range(4))

    def roll_up(self, partial: np.ndarray) -> None:
        """Add each node to its parent, from the deepest up. Nodes in ``partial`` don't count themselves."""
        below = np.flatnonzero(self.parent >= 0)
        below = below[np.argsort(-self.depth[below], kind="stable")]
        levels = np.split(below, np.flatnonzero(np.diff(self.depth[below])) + 1)
        for level in levels:
            np.add.at(self.convs, self.parent[level], self.convs[level])
            np.minimum.at(self.first, self.parent[level], self.first[level])
            np.add.at(self.children, self.parent[level], 1)
        self.leaves += (self.children == 0) & ~partial
        self.saved += np.where(partial, 0, (self.convs - 1) * self.words)
        for level in levels:
            np.add.at(self.leaves, self.parent[level], self.leaves[level])
            np.add.at(self.saved, self.parent[level], self.saved[level])

    def columns(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "conv_id": self.first[rows], "depth": self.depth[rows].astype(np.int32), "n_convs": self.convs[rows],
            "n_children": self.children[rows], "n_leaves": self.leaves[rows], "saved_tokens": self.saved[rows],
        }


def _result(columns: dict, kind: str, count: int) -> pa.Table:
    kinds = {
        "kind": pa.string(), "owner": pa.int32(), "ids": pa.string(), "conv_id": pa.int64(), "depth": pa.int32(), "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
    }
    columns = columns | {"kind": [kind] * count}
    return pa.table([pa.array(columns[name], type_) if name in columns else pa.nulls(count, type_) for name, type_ in kinds.items()], names=list(kinds))


def finish_shard(skeleton: Skeleton, rows: pa.Table) -> pa.Table:
    """Finished nodes of one shard, and its part in the skeleton's nodes."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    shard = skeleton.shards.index(rows["shard"][0].as_py())
    parent, depth, words, owner = [], [], [], []
    anchors: dict[tuple[int, int], int] = {}
    ends: list[tuple[int, list[int]]] = []
    last, on_path = None, []

    def add(*values: int) -> int:
        for column, value in zip((parent, depth, words, owner), values):
            column.append(value)
        return len(parent) - 1

    for conv_id, path, counts in zip(rows["conv_id"].to_pylist(), rows["path"], rows["words"]):
        path = path.as_py()
        if path != last:
            anchor = skeleton.deepest(path, shard)
            kept = shared_turns(path, last) if last else 0
            if kept <= anchor[1]:
                if anchor not in anchors:
                    anchors[anchor] = add(-1, anchor[1], 0, anchor[0])
                kept, on_path = anchor[1], [-1] * anchor[1] + [anchors[anchor]]
            del on_path[kept + 1 :]
            counts = counts.as_py()
            for level in range(kept + 1, len(counts) + 1):
                on_path.append(add(on_path[-1], level, counts[level - 1], -1))
            ends.append((on_path[-1], []))
            last = path
        ends[-1][1].append(conv_id)

    nodes, owner = Nodes(parent, depth, words), np.array(owner)
    digests, passed_on = [NOTHING_ENDS] * len(parent), []
    for node, ids in ends:
        nodes.convs[node], nodes.first[node] = len(ids), ids[0]
        if owner[node] < 0:
            digests[node] = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        else:
            blocks = (ids[start : start + IDS_AT_ONCE] for start in range(0, len(ids), IDS_AT_ONCE))
            passed_on += [(owner[node], depth[node], block[0], ",".join(map(str, block))) for block in blocks]
    nodes.roll_up(partial=owner >= 0)
    inner, partial = np.flatnonzero(owner < 0), np.flatnonzero(owner >= 0)
    above = nodes.parent[inner]
    in_skeleton = owner[above] >= 0
    finished = nodes.columns(inner) | {
        "owner": pa.array(owner[above], pa.int32(), mask=~in_skeleton),
        "parent_conv_id": pa.array(nodes.first[above], pa.int64(), mask=in_skeleton),
        "ends_sha256": [digests[node] for node in inner],
    }
    own = dict(zip(("owner", "depth", "conv_id", "ids"), zip(*passed_on))) if passed_on else {}
    return pa.concat_tables([
        _result(finished, "node", len(inner)),
        _result(nodes.columns(partial) | {"owner": owner[partial]}, "part", len(partial)),
        _result(own, "end", len(passed_on)),
    ])


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order; only the running digest is held."""
    node, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([value], kind) for value, kind in zip((*node, digest.hexdigest()), (pa.int32(), pa.int32(), pa.string()))],
                               names=["owner", "depth", "ends_sha256"])

    for batch in batches:
        for owner, depth, ids in zip(batch.column("owner").to_pylist(), batch.column("depth").to_pylist(), batch.column("ids")):
            if (owner, depth) != node:
                if node:
                    yield done()
                node, digest = (owner, depth), hashlib.sha256(ids.as_py().encode())
            else:
                digest.update(b"," + ids.as_py().encode())
    if node:
        yield done()


def _finish_skeleton(skeleton: Skeleton, parts: list[dict]) -> list[tuple]:
    """Nodes of the skeleton from the sums of their shards: owner, then the columns of a node but its ends."""
    names = [(int(owner), level) for number, owners in enumerate(skeleton.owners) for level, owner in enumerate(owners) if owner == number]
    place = {name: number for number, name in enumerate(names)}
    nodes = Nodes(
        [place[int(skeleton.owners[owner][level - 1]), level - 1] if level else -1 for owner, level in names],
        [level for _, level in names],
        [skeleton.words[owner][level - 1] if level else 0 for owner, level in names],
    )
    for part in parts:
        node = place[part["owner"], part["depth"]]
        nodes.first[node], nodes.convs[node], nodes.children[node] = part["conv_id"], part["n_convs"], part["n_children"]
        nodes.leaves[node], nodes.saved[node] = part["n_leaves"], part["saved_tokens"]
    nodes.roll_up(partial=np.zeros(len(names), bool))
    above = [int(nodes.first[p]) if p >= 0 else None for p in nodes.parent]
    values = nodes.columns(np.arange(len(names)))
    order = ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return [(owner, parent, *row) for (owner, _), parent, *row in zip(names, above, *(values[name].tolist() for name in order))]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (16 bytes of a digest for each turn) and the number of words of each turn."""
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")}
    digest = F.substring(F.sha2(F.concat(F.length(text["role"]), F.lit(" "), text["role"], text["text"]), 256), 1, 2 * TURN)
    words = F.regexp_count(text["text"], F.lit(r"[^\x20\x09-\x0D]+"))
    entry = F.struct(F.col("turn").alias("turn"), digest.alias("digest"), words.alias("words"))
    coded = turns.select(F.col("conv_id").cast("long"), entry.alias("entry"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    entries = F.sort_array(F.collect_list("entry"))
    return coded.where("conv_id is not null").groupBy("conv_id").agg(entries.alias("entries")).select(
        "conv_id", F.unhex(F.array_join("entries.digest", "")).alias("path"), F.col("entries.words").alias("words")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further conv_ids, so
    that conversations without turns count too. Turns are put in the order of ``turn`` (null
    first, turns with the same number by a digest). Null roles and texts count as empty;
    turns without a conv_id are left out. Without conversations there are no nodes.

    Columns: ``conv_id``, the smallest that begins so; ``depth``, the number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs`` that begin so;
    ``n_children``, the ways in which they go on; ``n_leaves``, nodes of the subtree without
    children; ``saved_tokens``, words that need not be processed again if each shared turn of the
    subtree is processed once; and ``ends_sha256``, the SHA-256 of the ids that end here,
    ascending and joined by commas.
    """
    paths = staged(conversation_paths(turns, conversations), "conversation-paths")
    size, longest = paths.agg(F.sum(F.size("words") + 1), F.max(F.size("words") + 1)).first()
    shards = max(1, min(-(-(size or 0) // SHARD_TURNS), SKELETON_BYTES // (TURN * (longest or 1))))
    # Equal conversations are told apart by their ids, so that many copies spread over shards.
    sorted_paths = staged(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "sorted-conversations")
    first = F.min(F.struct("path", "conv_id", "words")).alias("first")
    splitters = sorted_paths.groupBy("shard").agg(first).select("shard", "first.path", "first.words").orderBy("shard").toArrow()
    skeleton = Skeleton(splitters.to_pylist())
    found = staged(sorted_paths.groupBy("shard").applyInArrow(lambda rows: finish_shard(skeleton, rows), RESULT), "trie-parts")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = found.where("kind = 'part'").groupBy("owner", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    columns = "owner int, parent_conv_id long, conv_id long, depth int, n_convs long, n_children long, n_leaves long, saved_tokens long"
    upper = turns.sparkSession.createDataFrame(_finish_skeleton(skeleton, parts.toArrow().to_pylist()), columns)
    ends = found.where("kind = 'end'").select("owner", "depth", "conv_id", "ids")
    ends = ends.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv_id")
    ends = ends.mapInArrow(_joined_digests, "owner int, depth int, ends_sha256 string")
    names = [field.split()[0] for field in NODE.split(", ")]
    upper_nodes = upper.join(ends, ["owner", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING_ENDS)))
    above = F.broadcast(upper.select("owner", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    lower_nodes = found.where("kind = 'node'").join(above, ["owner", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return upper_nodes.select(*names).unionByName(lower_nodes.select(*names))
