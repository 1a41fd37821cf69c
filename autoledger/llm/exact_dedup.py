"""Exact duplicates: new documents are looked up among the digests of all earlier ones.

The earlier documents' distinct digests are dealt to shards. Each shard builds a minimal
perfect hash whose slots hold the full digest and the document that won it, so that a
lookup reads one slot and compares its bytes. New texts that no slot holds form groups of
their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged
from autoledger.llm.perfect_hash import PerfectHash

#: Distinct earlier digests of a shard, and distinct new ones, at most about; a shard is built and searched in one task.
DIGESTS_PER_SHARD = 500_000

LOOKUP = "digest binary, earlier_id long, earlier_rows long"


def normalized(text: F.Column) -> F.Column:
    """The text with each run of white space as one blank; null as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(text.rlike(r"[\x09-\x0D]|\x20\x20"), F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")).otherwise(text)


def digest() -> F.Column:
    """SHA-256 of the normalised text, 32 bytes."""
    return F.unhex(F.sha2(normalized(F.col("text")), 256))


def digested(docs: DataFrame) -> DataFrame:
    """doc_id and digest of every row."""
    return docs.select(F.col("doc_id").cast("long"), digest().alias("digest"))


def groups(digests: DataFrame) -> DataFrame:
    """Rows and smallest doc_id of each digest; combined in each task before the shuffle."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))


def _matrix(column: pa.Array) -> np.ndarray:
    body = np.frombuffer(column.buffers()[2], np.uint8)
    return body[column.offset * 32 : (column.offset + len(column)) * 32].view(np.uint64).reshape(-1, 4)


def _lookup(earlier: pa.Table, new: pa.Table) -> pa.Table:
    """The rows of ``new`` that some slot of ``earlier`` holds, with its winner and its rows."""
    if earlier.num_rows and new.num_rows:
        known, asked = (_matrix(t["digest"].combine_chunks()) for t in (earlier, new))
        index = PerfectHash(known)
        slot_of_row = np.empty(len(known), np.int64)
        slot_of_row[index.slots(known)] = np.arange(len(known))
        slots = index.slots(asked)
        rows = slot_of_row[slots]
        hit = (slots >= 0) & (known[rows] == asked).all(axis=1)
        found = earlier.take(pa.array(rows[hit]))
        return pa.table([new["digest"].filter(pa.array(hit)), found["first_id"], found["rows"]], names=["digest", "earlier_id", "earlier_rows"])
    return pa.table([pa.array([], pa.binary()), pa.array([], pa.int64()), pa.array([], pa.int64())], names=["digest", "earlier_id", "earlier_rows"])


def known_digests(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Which digest groups of ``new`` are among those of ``earlier``: digest, earlier_id, earlier_rows."""
    # The larger side sets the number, as either may hold nearly all texts.
    shards = max(1, -(-max(earlier.count(), new.count()) // DIGESTS_PER_SHARD))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    return (
        earlier.select("*", shard).groupBy("shard")
        .cogroup(new.select("*", shard).groupBy("shard"))
        .applyInArrow(_lookup, LOOKUP)
    )


def deduplicate(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Decide for every row of both tables which document of its text stays.

    Returns doc_id, digest, keep_id, group_size and kept for each row. The document with the
    smallest doc_id of equal texts stays, whichever table it is in. Null texts count as
    empty. Rows that repeat the doc_id which stays are all kept; a text whose rows have no
    doc_id at all has a null keep_id and is kept. Other columns are not read.
    """
    before, after = staged(digested(earlier), "digests"), staged(digested(new), "digests")
    old, fresh = staged(groups(before), "digest-groups"), staged(groups(after), "digest-groups")
    known = staged(known_digests(old, fresh), "known-digests")
    members = fresh.join(known, "digest", "left")
    both = members.select(
        "digest",
        F.least("first_id", "earlier_id").alias("keep_id"),
        (F.col("rows") + F.coalesce("earlier_rows", F.lit(0))).alias("group_size"),
    )
    untouched = old.join(known, "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"), F.col("rows").alias("group_size"))
    return (
        before.unionAll(after).join(both.unionAll(untouched), "digest")
        .select("doc_id", "digest", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"))
    )


def distinct_texts(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of both tables whose text stays; rows that repeat a doc_id and text become one.

    Rows without a doc_id are compared with one another only.
    """
    decided = staged(deduplicate(earlier, new), "exact-duplicates")
    dropped = decided.where("not kept").select("doc_id", F.col("digest").alias("_digest")).distinct()
    kept = earlier.unionByName(new).withColumn("_digest", digest()).join(dropped, ["doc_id", "_digest"], "left_anti").drop("_digest")
    left = decided.where("kept or doc_id is null").groupBy(F.col("doc_id").alias("again"))
    repeated = staged(left.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("again"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("again"))
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def split_by_age(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut documents at about the middle doc_id into earlier and new ones; ids grow with time."""
    middle = docs.select(F.percentile_approx(F.col("doc_id").cast("long"), 0.5, 1000)).first()[0]
    is_earlier = F.coalesce(F.col("doc_id") < F.lit(middle).cast("long"), F.lit(False))
    return docs.where(is_earlier), docs.where(~is_earlier)
