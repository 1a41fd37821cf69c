"""Near duplicates by MinHash bands, odd sketches and a check on full shingle sets.

1. Every text gives its set of distinct five-word shingles and band keys of six MinHash
   values each. Texts with the same set are one class from here on.
2. Classes that share a band key are candidates. Of these, an odd sketch is made: the
   smallest shingle of each of 4,096 ranges flips one bit of a bitmap, so that the number of
   differing bits of two sketches tells how many of these samples differ.
3. In each bucket, the sketches tell which classes may be linked. Such pairs are checked on
   their full sets, except where confirmed links join the two already. What leaves a bucket is
   a spanning forest of its confirmed links, so a group of n copies gives n - 1 rows.
4. The first bands find most groups. Buckets of the other bands only matter where their classes
   aren't all in one group by then, so that few sets are sent to more than one bucket.

The lower the similarity asked for, the more bands there are, so that two texts just at it
share no band with a probability of at most 1 in 80,000.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged, utf8
from autoledger.llm.graph import components
from autoledger.llm.hashing import mix, seeds, shingles, slices, word_hashes

#: MinHash values of a band.
ROWS = 6
#: The most likely that two texts just similar enough share no band.
MISSED = 1 / 80_000
RANGES_LOG2 = 12
SKETCH_BITS = 4096
#: Classes and shingles of a bucket that are compared in one piece, about; of larger buckets,
#: each two pieces meet once.
PIECE, PIECE_SHINGLES = 1024, 2_000_000
#: Bands of the first round; each of the others has its turn once the first groups are known.
FIRST_BANDS = 6
#: Bits that mark the candidates among all documents: a table of up to a million rows, whatever the input.
MARKS_LOG2 = 26
#: Standard errors by which an estimate may fall short and the link still be checked.
TOLERANCE = 4.0

SIGNATURE = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
MEMBER = "node long, n_shingles long, samples long, sketch binary, shingles binary"


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """For runs of rows: their ids and their sorted shingle sets."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            words, starts = word_hashes(texts)
            yield batch.column("doc_id").slice(done, len(texts)), [shingles(words[a:b]) for a, b in zip(starts, starts[1:])]
            done += len(texts)


def bands_for(percent: int) -> int:
    """How many bands find texts with this many per cent of common shingles."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** ROWS))


def _band_keys(shingle_set: np.ndarray, count: int) -> np.ndarray:
    factors, shifts = (seeds(count * ROWS, salt).astype(np.uint32)[:, None] | np.uint32(1) for salt in (31, 37))
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(count * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(lowest, (short[start : start + 1024] * factors + shifts).min(axis=1), out=lowest)
    rows = lowest.astype(np.uint64).reshape(count, ROWS) * seeds(ROWS, 41)
    return mix(rows.sum(axis=1) + seeds(count, 43)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _text_sets(batches):
        prints = [hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets]
        bands = [_band_keys(x, count) if len(x) else None for x in sets]
        yield pa.record_batch(
            [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "fingerprint", "bands"],
        )


def _sketch(shingle_set: np.ndarray) -> tuple[int, bytes]:
    """How many ranges hold a shingle, and the parities of the bits that their smallest ones pick."""
    ranges = shingle_set >> np.uint64(64 - RANGES_LOG2)
    samples = shingle_set[np.concatenate(([True], ranges[1:] != ranges[:-1]))]
    bits = np.bincount((mix(samples) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return len(samples), np.packbits((bits & 1).astype(np.uint8)).tobytes()


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _text_sets(batches):
        sketches = [_sketch(x) if len(x) else (0, b"") for x in sets]
        yield pa.record_batch(
            [
                ids, pa.array([len(x) for x in sets], pa.int64()), pa.array([n for n, _ in sketches], pa.int64()),
                pa.array([s for _, s in sketches], pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary()),
            ],
            names=["node", "n_shingles", "samples", "sketch", "shingles"],
        )


class Bucket:
    """The classes of one bucket: ids, set sizes, sample counts, sketches and full sets."""

    def __init__(self, rows: pa.Table, percent: int):
        rows = rows.combine_chunks()
        self.percent = percent
        self.nodes = rows["node"].to_numpy()
        self.sizes, self.samples = (rows[name].to_numpy().astype(float) for name in ("n_shingles", "samples"))
        self.sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(self.nodes), -1)
        self.sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in rows["shingles"]]

    def likely(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that may be linked to ``one`` by their sketches."""
        wanted, ranges = self.percent / 100, 1 << RANGES_LOG2
        sizes = self.sizes[others]
        others = others[np.minimum(sizes, self.sizes[one]) * 100 >= self.percent * np.maximum(sizes, self.sizes[one])]
        differing = np.bitwise_count(self.sketches[others] ^ self.sketches[one]).sum(axis=1, dtype=np.int64)
        apart = -SKETCH_BITS / 2 * np.log1p(-2 * np.minimum(differing / SKETCH_BITS, 0.499))
        common = (self.samples[others] + self.samples[one] - apart) / 2
        # What a pair at the threshold has in common, and how far estimates of it scatter.
        union = (self.sizes[others] + self.sizes[one]) / (1 + wanted)
        filled = ranges * -np.expm1(-union / ranges)
        of_samples = filled * wanted * (1 - wanted) * (1 - filled / union)
        flips = 2 * (1 - wanted) * filled
        even = np.exp(-4 * flips / SKETCH_BITS)
        of_bits = (SKETCH_BITS / 4 * (1 - even) - flips * even) / even / 4
        return others[common >= wanted * filled - TOLERANCE * np.sqrt(of_samples + of_bits) - 1]

    def confirmed(self, one: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` whose full set has enough in common with that of ``one``."""
        own = self.sets[one]
        values = np.concatenate([self.sets[other] for other in others])
        shared = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        sizes = self.sizes[others].astype(np.int64)
        common = np.add.reduceat(shared.astype(np.int64), np.cumsum(sizes) - sizes)
        return others[100 * common >= self.percent * (len(own) + sizes - common)]

    def forest(self) -> Iterator[tuple[int, int]]:
        """Confirmed links that join all classes which any confirmed links join."""
        group = np.arange(len(self.nodes))
        for one in range(len(group) - 1):
            others = np.arange(one + 1, len(group))
            others = self.likely(one, others[group[others] != group[one]])
            # Pieces, as the first links of a large group spare the check of its other members.
            while len(others):
                for other in self.confirmed(one, others[:64]):
                    if group[other] != group[one]:
                        yield self.nodes[one], self.nodes[other]
                        group[group == group[other]] = group[one]
                others = others[64:]
                others = others[group[others] != group[one]]


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Confirmed links of each bucket; a bucket's rows follow one another."""

    def linked(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["bucket"].to_numpy()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        pairs = [pair for a, b in zip(bounds, bounds[1:]) if b > a + 1 for pair in Bucket(rows.slice(a, b - a), percent).forest()]
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        keys = rows["bucket"].to_numpy()
        # The last bucket may go on in the next batch.
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield linked(rows.slice(0, last))
        held = rows.slice(last)
    if held:
        yield linked(held)


def _buckets(classes: DataFrame) -> DataFrame:
    """Classes of more than one component that share a band key: bucket, node. Buckets with the same nodes are one."""
    keys = classes.select("node", "n_shingles", "component", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"), F.min("component").alias("first"), F.max("component").alias("last")
    ).where("first <> last")
    pieces = F.ceil(F.greatest(F.col("size") / PIECE, F.least(F.col("shingles") / PIECE_SHINGLES, "size"))).cast("int")
    dealt = keys.join(crowded, "key").select("key", "node", pieces.alias("pieces"), F.pmod(F.xxhash64("node"), pieces).cast("int").alias("piece"))
    # Each two pieces of a large bucket meet once.
    other = F.when(F.col("pieces") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("pieces") - 1), F.col("piece"))
    )
    met = dealt.select("key", "node", "piece", F.explode(other).alias("other"))
    lists = met.groupBy("key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high")).agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    named = lists.where(F.size("nodes") > 1).select(F.xxhash64("nodes").alias("bucket"), F.explode("nodes").alias("node"))
    return named.distinct()


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` doc_ids, and by chance a few others, without a shuffle of texts."""
    place = f"shiftrightunsigned(xxhash64(doc_id), {64 - MARKS_LOG2})"
    row, bit = F.expr(f"shiftright({place}, 6)").alias("row"), F.expr(f"int({place} & 63)").alias("bit")
    marks = wanted.select(row, bit).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    return texts.select("*", row, bit).join(F.broadcast(marks), "row").where("getbit(marks, bit) = 1").select(*texts.columns)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near copies of each document: doc_id, n_shingles, component_id, kept.

    Texts are linked from ``percent`` per cent of common shingles.
    ``component_id`` is the smallest doc_id that confirmed links reach; that document is kept.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows that repeat
    a doc_id count as one document; a row without a doc_id is kept, with no component. Other
    columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    count = bands_for(percent)
    signatures = staged(texts.mapInArrow(partial(_signatures, count=count), SIGNATURE), "near-signatures")
    with_words = signatures.where("doc_id is not null and fingerprint is not null")
    same = with_words.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    classes = with_words.join(same.select("node").distinct(), F.col("doc_id") == F.col("node"), "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", "bands")

    def linked(grouped: DataFrame, first: int, last: int) -> DataFrame:
        """Confirmed links between classes of different components by the bands from ``first`` to before ``last``."""
        bands = F.slice("bands", first + 1, last - first).alias("bands")
        buckets = staged(_buckets(grouped.select("node", "n_shingles", "component", bands)), "near-buckets")
        wanted = buckets.select(F.col("node").alias("doc_id")).distinct()
        members = staged(_marked(texts, wanted).mapInArrow(_members, MEMBER), "near-members")
        rows = buckets.join(members, "node").repartition("bucket").sortWithinPartitions("bucket")
        return rows.mapInArrow(partial(_links, percent=percent), "a long, b long")

    groups = staged(components(linked(classes.withColumn("component", F.col("node")), 0, FIRST_BANDS)), "near-groups")
    grouped = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = components(groups.toDF("a", "b").unionByName(linked(grouped, FIRST_BANDS, count)))
    by_set = same.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return signatures.join(by_set, "fingerprint", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
