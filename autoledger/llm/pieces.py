"""SentencePiece ids and decoded texts from a table of distinct marked words.

The library writes each blank as a marker in front of the next word. Where no piece of the
vocabulary has a marker behind another character, no merge crosses into the next marked word,
so each distinct one is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.chunks import ChunkTable

MARKER = "▁"
#: Words that a worker's table takes before it forgets old ones; each costs about 300 bytes, twice.
MOST_WORDS = 120_000
CODED = "ids array<int>, decoded string"


def words_stay_apart(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a marker behind another character."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return not any(MARKER in piece.lstrip(MARKER) for piece in pieces) and processor.normalize("a  ﬁ ") == f"{MARKER}a{MARKER * 2}ﬁ{MARKER}"


class Coder:
    """Encodes and decodes texts as the library does; ``model`` is the bytes of a model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.apart = words_stay_apart(self.processor)
        self.lone = self.processor.piece_to_id(MARKER)
        self.table = ChunkTable(self._segment, r"(?<=[^ ]) ", r" (?![^ ])", MOST_WORDS)

    def _segment(self, words: list[str]) -> list[tuple[bytes, str]]:
        coded = self.processor.encode(words, num_threads=1)
        coded = [ids if word else [self.lone] for word, ids in zip(words, coded)]
        return list(zip((np.array(ids, np.int32).tobytes() for ids in coded), self.processor.decode(coded, num_threads=1)))

    def code(self, text: str) -> tuple[bytes, str]:
        """The ids as 32-bit integers, and the text that they decode to."""
        if not text:
            return b"", ""
        if not self.apart:
            ids = self.processor.encode(text)
            return np.array(ids, np.int32).tobytes(), self.processor.decode(ids)
        entries = list(chain.from_iterable(self.table.rows(text.replace(MARKER, " "))))
        return b"".join([ids for ids, _ in entries]), " ".join([word for _, word in entries])


@lru_cache(maxsize=1)
def coder(model: bytes) -> Coder:
    """The coder of this worker; its table serves all its tasks."""
    return Coder(model)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``docs``, with ids and decoded in place of columns of those names.

    ``ids`` are those that the library gives ``text`` without begin and end ids, ``decoded``
    the text that it makes of them. Null counts as empty: no ids and an empty text.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Few texts at a time, so that ids and texts are held once, in Arrow.
            yield pa.concat_arrays([part(texts.slice(start, 250)) for start in range(0, max(1, len(texts)), 250)])

    def part(texts: pa.Array) -> pa.Array:
        coded = [coder(model).code(text.as_py()) for text in texts]
        offsets = np.cumsum([0] + [len(ids) // 4 for ids, _ in coded])
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join([ids for ids, _ in coded]), np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array([text for _, text in coded], pa.string())], names=["ids", "decoded"])

    coded = F.arrow_udf(code, CODED)(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.withColumn("_coded", coded).withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
