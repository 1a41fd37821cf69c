import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from corpus import docs, odd_texts
from tokenizers import Tokenizer

from autoledger.llm import pieces, token_files
from autoledger.llm.common import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, BYTES = (os.path.join(FOLDER, name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json"))


def random_texts():
    draw = random.Random(4)
    parts = ["a", "word", " ", " ", "  ", "\n", "\t", "é", "17", "'s", ",", "***", "▁", "　", "\x1c", "the", "世", "<s>", "\x00"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(3000)]


def test_piece_ids_and_texts_are_the_library_s():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        coder = pieces.Coder(file.read())
    assert coder.apart
    for text in random_texts() + [t for t in odd_texts() if t]:
        ids, decoded = coder.code(text)
        assert np.frombuffer(ids, np.int32).tolist() == library.encode(text)
        assert decoded == library.decode(library.encode(text))


def test_byte_level_ids_are_the_library_s():
    library = Tokenizer.from_file(BYTES)
    with open(BYTES, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    assert encoder.apart
    encoder.table.most = 50  # forgets often
    for text in random_texts() + [t for t in odd_texts() if t]:
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_of_one_batch_get_the_library_s_ids():
    library = Tokenizer.from_file(BYTES)
    with open(BYTES, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    # Made up for this test: white space in runs, end marks inside a text, and texts beyond one window.
    draw = random.Random(7)
    parts = ["a", "Word", "12", ".", "...", "?!", "'s", "é", "世", " ", " ", "\n", "\n", "\t", "\r\n", "\u3000", "\x1c", "\x85"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 15))) for _ in range(5000)]
    texts += ["a  <|endoftext|>\n\n<|endoftext|> b", "end.  \n a word\nx " * 90_000, "x" * 5000 + "." * 5000]
    expected = [encoding.ids for encoding in library.encode_batch_fast(texts, add_special_tokens=False)]
    for kind in (pa.string(), pa.large_string()):
        found = [ids for part in token_files.slices(pa.array(texts, kind)) for ids in encoder.encode_all(part)]
        assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == expected


def test_each_word_is_encoded_once_whatever_stands_around_it():
    with open(BYTES, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    words = [f"{a}{b}on" for a in "bcdfg" for b in "aeiou"]
    for first in words:
        encoder.encode("\n".join(f"{first}.\n{second}, {first}; {second}!" for second in words))
    # Behind a blank and at the start of a line.
    assert len(encoder.table.entries) <= 2 * len(words)


def test_pieces_keep_rows_and_columns(spark):
    found = pieces.encode_and_decode(docs(spark, odd_texts(), ids="x", decoded=3, _entry=1), PIECES).collect()
    assert [r.decoded for r in sorted(found, key=lambda r: r.doc_id)] == [t or "" for t in odd_texts()]
    assert {r.source for r in found} == {"s0", "s1"}


@pytest.mark.parametrize("texts", [odd_texts(), []])
def test_token_files_give_back_all_documents(spark, texts):
    frame = docs(spark, texts or ["x"], start=1, first=2, file="f")
    frame = frame if texts else frame.limit(0)
    index = token_files.write_tokens(frame, BYTES, new_folder(spark, "tokens"))
    found = sorted(token_files.read_tokens(index).collect(), key=lambda r: r.doc_id)
    library, start = Tokenizer.from_file(BYTES), 0
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
