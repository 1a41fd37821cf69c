"""Token ids in Arrow files of equal-length sequences, with random access to any document.

Each file holds a run of documents in the order of their ids. Its record batches have two
columns of fixed-size lists: ``ids``, and ``mask``, which is false behind the last document.
As all sequences are equally long and all batches but the last equally large, the place of a
token gives its batch and offset, and a mapped file is read without a copy. A Parquet index
tells where each document starts.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from autoledger.llm.chunks import WordTable

#: Words that a worker's table takes before it forgets old ones; each costs about 250 bytes, twice.
MOST_WORDS = 250_000
SEQUENCE = 1024
SEQUENCES_PER_BATCH = 256
BATCH = SEQUENCE * SEQUENCES_PER_BATCH
INDEX = "part int, file string, doc_id long, first long, n_tokens long"
#: Bytes of text that are cut into words together, and characters of a longer text that are cut at a time.
SLICE = 4 << 20
WINDOW = 1 << 20

#: Letters, and marks that never join letters and digits in front of them.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MARKS = ".,;:!?*#$%&|"
PLAIN = re.compile(f"[{LETTERS}]+|[0-9]+")
ENDS = frozenset(filter(PLAIN.fullmatch, map(chr, range(0x250))))
#: Stands for a cut; texts that hold it are encoded alone.
CUT = "\x1f"
SPACE = r"\x09-\x0D\x1C-\x20\x{85}\pZ"
#: White space that can't be cut at every blank and line break: three in a row, or two at the end.
WIDE = rf"[{SPACE}][{SPACE}](?:[{SPACE}]|\z)"
#: Beginnings that no line break can be put in front of.
INDENTED = rf"\A[{SPACE}](?:[{SPACE}]|\z)"
BOUNDARY = re.compile(r" (?=\S)|(?=\n\S)")


class Encoder:
    """Byte-level BPE ids of texts as the library gives them, from a table of distinct words.

    The library's split pattern starts a new word where white space begins, and at the last white
    space in front of other characters, so texts are cut at blanks and in front of line breaks.
    Texts that hold a token of the tokenizer's own, such as an end mark, are encoded whole. So are
    all texts of a tokenizer with another split or with a normalizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        split = self.tokenizer.pre_tokenizer
        self.apart = self.tokenizer.normalizer is None and split is not None and [
            word for word, _ in split.pre_tokenize_str("a b,  c\n d\ne ")
        ] == ["a", "Ġb", ",", "Ġ", "Ġc", "Ċ", "Ġd", "Ċ", "e", "Ġ"]
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.own = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.alone = "|".join([INDENTED, CUT, *map(re.escape, self.own)])
        self.table = WordTable(self._encode_words, MOST_WORDS)
        self.marks: dict[str, bytes] = {}
        self.line = self._encode(["\n"])[0]
        # How the library writes the bytes of letters in its tokens.
        self.written = {code: split.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x250)} if self.apart else {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words behind a blank, or behind the line break that they start with."""
        tokenize, code = self.tokenizer.model.tokenize, "H" if self.kind.itemsize == 2 else "I"
        found, others = {}, []
        for word in words:
            first = word.startswith("\n")
            if PLAIN.fullmatch(word, first):
                # These need no split pattern.
                written = word if word.isascii() else word.translate(self.written)
                ids = array(code, [token.id for token in tokenize(written[1:] if first else "Ġ" + written)]).tobytes()
                found[word] = self.line + ids if first else ids
            else:
                others.append(word)
        found.update(zip(others, self._encode([word if word.startswith("\n") else " " + word for word in others])))
        return [found[word] for word in words]

    def _found(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks between two cuts. A few marks at the end are looked up apart from the word."""
        stems, marks = [], []
        for chunk in chunks:
            stem = chunk.rstrip(MARKS)
            if len(chunk) - len(stem) > 3 or stem[-1:] not in ENDS:
                stem = chunk
            stems.append(stem)
            marks.append(chunk[len(stem) :])
        for mark in set(marks).difference(self.marks):
            self.marks[mark] = self._encode([mark])[0]
        return [ids + self.marks[mark] for ids, mark in zip(self.table.found(stems), marks)]

    def _encode_alone(self, text: str) -> bytes:
        """Ids of a long text, or one that can't be cut together with others."""
        if any(token in text for token in self.own):
            return self._encode([text])[0]
        found, start = [], 0
        while start < len(text):
            cut = BOUNDARY.search(text, start + WINDOW)
            end = cut.start() if cut else len(text)
            first, *rest = BOUNDARY.split(text[start:end])
            found += self._encode([first]) + self._found(rest)
            start = end
        return b"".join(found)

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text. Words that the texts share are looked up once."""
        if not self.apart:
            return self._encode(texts.to_pylist())
        texts = texts.cast(pa.string())
        alone = pc.or_(pc.match_substring_regex(texts, self.alone), pc.greater(pc.binary_length(texts), WINDOW))
        shared = pc.if_else(alone, "", texts)
        cut = pc.replace_substring(pc.replace_substring(shared, " ", CUT), "\n", f"{CUT}\n")
        wide = pc.match_substring_regex(shared, WIDE)
        if pc.any(wide).as_py():
            spaced = pc.if_else(wide, shared, "")
            for space, mark in ((" ", CUT), ("\n", f"{CUT}\n")):
                spaced = pc.replace_substring_regex(spaced, f"{space}([^{SPACE}])", rf"{mark}\1")
            cut = pc.if_else(wide, spaced, cut)
        # With a line break in front, the first word is one like those of other lines.
        chunks = pc.split_pattern(pc.binary_join_element_wise("\n", cut, ""), CUT)
        words = chunks.flatten().dictionary_encode()
        ids = pa.array(self._found(words.dictionary.to_numpy(False).tolist()), pa.large_binary()).take(words.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunks.offsets.to_numpy()].tolist()
        data = memoryview(data)
        found = [bytes(data[start + len(self.line) : end]) for start, end in zip(ends, ends[1:])]
        for at in np.flatnonzero(alone.to_numpy(False)).tolist():
            found[at] = self._encode_alone(texts[at].as_py())
        return found

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about SLICE bytes each."""
    runs = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]
    return (texts.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path)) if ":" in path else (fs.LocalFileSystem(), path)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """The encoder of this worker; its table serves all its tasks."""
    # One thread for each task: Spark runs as many tasks as there are cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


class SequenceFile:
    """Packs ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, kind: np.dtype):
        store, place = store_of(path)
        self.stream = store.open_output_stream(place)
        values = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("ids", pa.list_(values, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.kind, self.waiting, self.size = kind, [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BATCH:
            held = np.concatenate(self.waiting)
            whole = len(held) // BATCH * BATCH
            for start in range(0, whole, BATCH):
                self._write(held[start : start + BATCH], BATCH)
            self.waiting, self.size = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(values, SEQUENCE) for values in (pa.array(ids), mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            left = np.concatenate(self.waiting)
            self._write(np.concatenate((left, np.zeros(-len(left) % SEQUENCE, self.kind))), len(left))
        self.writer.close()
        self.stream.close()


class SequenceReader:
    """Ids of a file by their place; local files are mapped, not read."""

    def __init__(self, path: str):
        store, place = store_of(path)
        self.source = pa.memory_map(place) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(place)
        self.file = pa.ipc.open_file(self.source)

    def ids(self, first: int, count: int) -> np.ndarray:
        found = []
        while count:
            batch, at = divmod(first, BATCH)
            values = self.file.get_batch(batch).column("ids").flatten().to_numpy()[at : at + count]
            found.append(values)
            first, count = first + len(values), count - len(values)
        return found[0] if len(found) == 1 else np.concatenate(found or [np.zeros(0, np.uint16)])

    def close(self) -> None:
        self.source.close()


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``text``, add ``end_id`` to each document, and write the ids under ``folder``.

    Documents are written in ascending doc_id order (nulls first, repeated ids by text). Null
    texts count as empty: they have the end id alone. Each attempt of a task writes a file of
    its own, and the index names only those of finished tasks. Returns the index.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, target, first = encoder_of(definition), None, 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/sequences/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in batches:
            if target is None and batch.num_rows:
                target = SequenceFile(path, encoder.kind)
            counts = []
            for texts in slices(batch.column("text")):
                for coded in encoder.encode_all(texts):
                    ids = np.frombuffer(coded + end, encoder.kind)
                    target.add(ids)
                    counts.append(len(ids))
            ends = first + np.cumsum(counts, dtype=np.int64)
            yield pa.record_batch(
                [pa.array([part] * len(counts), pa.int32()), pa.array([path] * len(counts), pa.string()), batch.column("doc_id"),
                 pa.array(ends - np.array(counts, np.int64)), pa.array(counts, pa.int64())],
                names=["part", "file", "doc_id", "first", "n_tokens"],
            )
            first = int(ends[-1]) if counts else first
        if target:
            target.close()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    store, place = store_of(folder)
    store.create_dir(f"{place}/sequences")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(index: DataFrame) -> DataFrame:
    """Read each document's ids back from the files that ``index`` names.

    Returns doc_id, start (ids of all documents before it), n_tokens, and ids: unsigned 32-bit
    little-endian integers, the end id included.
    """
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    files = index.join(parts.select("part", before.alias("before")), "part")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for piece in (batch.slice(start, 1000) for start in range(0, batch.num_rows, 1000)):
                found = []
                for name, first, count in zip(*(piece.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                    if name != path:
                        if reader:
                            reader.close()
                        path, reader = name, SequenceReader(name)
                    found.append(reader.ids(first, count).astype("<u4").tobytes())
                yield pa.record_batch(
                    [piece.column("doc_id"), piece.column("start"), piece.column("n_tokens"), pa.array(found, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = files.select("file", "doc_id", (F.col("before") + F.col("first")).alias("start"), "first", "n_tokens")
    return placed.repartition("file").sortWithinPartitions("file", "first").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
