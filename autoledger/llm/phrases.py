"""Phrases and words close together, found through a positional inverted index.

The index holds segments: the documents of about four million characters, with the positions of
every word that they use. A search sends its phrases to the segments. There each phrase starts
from the positions of its rarest word and keeps those at which its other words, rarest
first, have a position at the right distance. No text is read again and no posting is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import new_folder, staged, utf8

#: Bytes of text in a segment, about. A longer text has a segment of its own.
SEGMENT_BYTES = 4 << 20
#: Bytes of query text that are sent to the tasks at once; of more, each block has its own pass.
BLOCK_BYTES = 32 << 20
#: Candidate places that are compared at once.
CANDIDATES = 1 << 20

#: Words are runs of digits, the letters a-z and all characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isdigit() or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 0x20
    for byte in range(256)
)

SEGMENT = "doc_ids array<long>, sizes array<int>, terms array<binary>, counts array<int>, gaps binary"
MATCHES = "segment string, place int, doc_id long, n_words int, matches array<struct<item_id:long,start:int,end:int>>"


def words_of(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the number of words of each text."""
    held = np.frombuffer(b" ".join(texts).translate(WORD_BYTES) + b" ", np.uint8)
    inside = held != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(held[inside])])
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return words, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _segment(doc_ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
    words, sizes = words_of(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    counts = np.bincount(codes, minlength=len(coded.dictionary))
    # A position is left out behind each document, so that no phrase runs on into the next one.
    positions = np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)
    postings = positions[np.argsort(codes.astype(np.uint16) if len(counts) < 1 << 16 else codes, kind="stable")]
    # Gaps are small, so their upper bytes, put side by side, pack well.
    gaps = np.diff(postings, prepend=0).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    columns = [doc_ids, sizes.astype(np.int32), coded.dictionary, counts.astype(np.int32), gaps]
    kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary()]
    names = ["doc_ids", "sizes", "terms", "counts", "gaps"]
    return pa.record_batch([pa.array([column], kind) for column, kind in zip(columns, kinds)], names=names)


def index_words(docs: DataFrame) -> DataFrame:
    """Write the positional index of the ``text`` of all documents, and return it.

    Each row is a segment: its documents' ids and numbers of words, its words, how often each
    occurs, and all their positions. Null and empty texts have no words but stay in the index.
    Rows with the same doc_id, or a null one, stay apart.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SEGMENT_BYTES:
                    yield _segment(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield _segment(doc_ids, texts)

    spark = docs.sparkSession
    segments = docs.select(F.col("doc_id").cast("long"), utf8().alias("text")).mapInArrow(build, SEGMENT)
    path = new_folder(spark, "word-positions")
    # A reader holds a row group at a time. Parquet looks at the size only once in a hundred rows, so the rows are limited.
    segments.withColumn("segment", F.expr("uuid()")).write.option("parquet.block.row.count.limit", 1).parquet(path)
    return spark.read.schema(f"{SEGMENT}, segment string").parquet(path)


class Postings:
    """The positions of the words of one segment."""

    def __init__(self, row: dict):
        self.doc_ids, self.sizes = row["doc_ids"], np.array(row["sizes"], np.int64)
        self.terms, self.counts = pa.array(row["terms"], pa.binary()), np.array(row["counts"], np.int64)
        self.ends = np.cumsum(self.counts)
        gaps = np.frombuffer(row["gaps"], np.uint8).reshape(4, -1).T
        positions = np.cumsum(np.ascontiguousarray(gaps).view("<i4")[:, 0], dtype=np.int64)
        #: Word and position in one number, in ascending order.
        self.keys = (np.repeat(np.arange(len(self.counts)), self.counts) << 32) + positions
        self.doc_starts = np.cumsum(self.sizes + 1) - self.sizes - 1

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """The number of each term in this segment, or -1."""
        return pc.fill_null(pc.index_in(terms, value_set=self.terms), -1).to_numpy().astype(np.int64)

    def of(self, term: int) -> np.ndarray:
        return self.keys[self.ends[term] - self.counts[term] : self.ends[term]] & 0xFFFFFFFF

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of equal length occur: row of the phrase, position of its first word."""
        rows = np.flatnonzero((phrases >= 0).all(axis=1))
        frequency = self.counts[phrases[rows]]
        by_rarity = np.argsort(frequency, axis=1)
        # Blocks of phrases bound the number of candidates held at once.
        total = np.cumsum(frequency.min(axis=1, initial=1 << 40))
        found = []
        for block in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(total // CANDIDATES)) + 1):
            places, chosen = by_rarity[block], phrases[rows[block]]
            rarest = chosen[np.arange(len(block)), places[:, 0]]
            counts = self.counts[rarest]
            which = np.repeat(np.arange(len(block)), counts)
            posting = np.arange(len(which)) + np.repeat(self.ends[rarest] - np.cumsum(counts), counts)
            first = (self.keys[posting] & 0xFFFFFFFF) - places[which, 0]
            for place in places.T[1:]:
                at = place[which]
                wanted = (chosen[which, at] << 32) + first + at
                near = np.searchsorted(self.keys, wanted)
                kept = self.keys[np.minimum(near, len(self.keys) - 1)] == wanted
                which, first = which[kept], first[kept]
            found.append((rows[block][which], first))
        return tuple(np.concatenate(column) for column in zip(*found))

    def together(self, terms: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last positions of the shortest runs of ``within`` words or fewer that hold all terms."""
        lists = sorted((self.of(term) for term in np.unique(terms)), key=len)
        rare = lists[0]
        for number, other in enumerate(lists):
            before = np.searchsorted(rare, other - within, side="right")
            lists[number] = other[np.searchsorted(rare, other + within) > before]
        ends = np.unique(np.concatenate(lists))
        # Of each term, the last position that isn't behind the end of the run.
        latest = [np.concatenate(([-within - 1], known))[np.searchsorted(known, ends, side="right")] for known in lists]
        starts = np.min(latest, axis=0)
        kept = (ends - starts < within) & (self.document(starts) == self.document(ends))
        starts, first = np.unique(starts[kept], return_index=True)
        return starts, ends[kept][first]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


class Items:
    """The words of query items, as numbers."""

    def __init__(self, items: pa.Table):
        words, sizes = words_of(items["text"].to_pylist()) if items.num_rows else (pa.array([], pa.binary()), np.zeros(0, np.int64))
        coded = words.dictionary_encode()
        self.terms, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.ids, self.sizes, self.starts = items["item_id"].to_pylist(), sizes, np.cumsum(sizes) - sizes

    def windows(self, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, words and items of all windows of ``size`` words; an item of fewer is one window."""
        for length in np.unique(np.minimum(self.sizes, size)).tolist():
            if length:
                items = np.flatnonzero(self.sizes == length if length < size else self.sizes >= size)
                counts = self.sizes[items] - length + 1
                owner = np.repeat(items, counts)
                first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + self.starts[owner]
                yield length, self.codes[first[:, None] + np.arange(length)], owner


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def _search(index: DataFrame, items: DataFrame, find: Callable[[Postings, Items], list[Found]]) -> DataFrame:
    """One row for each document with what ``find`` returns: items, first and end positions."""

    def pass_over(block: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in range(batch.num_rows):
                    row = batch.slice(number, 1).to_pylist()[0]
                    held = Postings(row)
                    matches: list[list[dict]] = [[] for _ in held.doc_ids]
                    for found in find(held, block) if len(held.keys) else []:
                        places = held.document(found[1])
                        before = held.doc_starts[places]
                        for item, start, end, place in zip(*(c.tolist() for c in (found[0], found[1] - before, found[2] - before, places))):
                            matches[place].append({"item_id": block.ids[item], "start": start, "end": end})
                    count = len(matches)
                    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
                    yield pa.record_batch(
                        [pa.array([row["segment"]] * count, pa.string()), pa.array(range(count), pa.int32()), pa.array(held.doc_ids, pa.int64()),
                         pa.array(held.sizes, pa.int32()), pa.array(matches, kind)],
                        names=["segment", "place", "doc_id", "n_words", "matches"],
                    )

        return search

    asked = items.select(F.col("item_id").cast("long"), utf8().alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    results = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number) if blocks > 1 else asked
        found = index.mapInArrow(pass_over(Items(block.toArrow())), MATCHES)
        results.append(staged(found, "phrase-matches") if blocks > 1 else found)
    if blocks > 1:
        joined = reduce(DataFrame.unionAll, results).groupBy("segment", "place")
        results = [joined.agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))]
    return results[0].select("doc_id", "n_words", "matches")


def find_phrases(index: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Where documents repeat ``size`` words in a row of an item, or a shorter item whole.

    ``items`` has item_id and text. Returns doc_id, n_words and ``matches`` for every document
    of the index: item_id and the words that it shares, from ``start`` to before ``end``,
    counted from 0. Items without words match nothing; items with the same id or text are
    matched one by one.
    """

    def find(held: Postings, block: Items) -> list[Found]:
        numbers, found = held.numbers(block.terms), []
        for length, windows, owner in block.windows(size):
            which, first = held.phrases(numbers[windows])
            item = owner[which]
            order = np.lexsort((first, item))
            item, first = item[order], first[order]
            # Windows that overlap or touch make one match.
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (first[1:] > first[:-1] + length)
            last = np.roll(new, -1)
            found.append((item[new], first[new], first[last] + length))
        return found

    return _search(index, items, find)


def find_together(index: DataFrame, items: DataFrame, within: int = 20) -> DataFrame:
    """Where all words of an item occur, in any order, among ``within`` words in a row.

    Takes and returns the same columns as ``find_phrases``. Each match is a run that no shorter
    one with the same first word replaces. A word that an item repeats is asked for once.
    """

    def find(held: Postings, block: Items) -> list[Found]:
        numbers, found = held.numbers(block.terms), []
        for item, (start, count) in enumerate(zip(block.starts, block.sizes)):
            terms = numbers[block.codes[start : start + count]]
            if count and terms.min() >= 0:
                starts, ends = held.together(terms, within)
                found.append((np.full(len(starts), item), starts, ends + 1))
        return found

    return _search(index, items, find)


def covered(matches: str) -> F.Column:
    """The number of words that lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        spans,
        nothing,
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["start"]))).alias("words"),
        ),
        lambda done: done["words"],
    )
