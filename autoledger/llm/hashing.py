"""Words and shingles of many texts as 64-bit hashes, computed on whole Arrow batches.

Words are runs of bytes other than blank and tab to carriage return, with A-Z in lower
case. A word's hash is a polynomial in its bytes, summed for all words of a block at once,
so that no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once. Each takes several 64-bit values meanwhile, and workers keep much of the
#: memory that large arrays once took.
BLOCK = 1 << 18
WORDS_PER_SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, salt: int) -> np.ndarray:
    """Repeatable odd 64-bit constants."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


@lru_cache(maxsize=2)
def _byte_values(bare: bool) -> np.ndarray:
    """One value for each byte: 0 between words, upper-case ASCII letters as lower-case ones."""
    values = seeds(256, 11)
    values[65:91] = values[97:123]
    between = [b for b in range(128) if not chr(b).isalnum()] if bare else [32, 9, 10, 11, 12, 13]
    values[between] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    with np.errstate(over="ignore"):
        return tuple(
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64)))) for b in (base, inverse)
        )


def slices(column: pa.Array, limit: int = 2 * BLOCK) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of rows of about ``limit`` bytes, one row at least."""
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts (one more than texts)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(column)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(column: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts (no nulls), and where each text's words start.

    ``bare`` words are runs of ASCII letters, digits and non-ASCII bytes, without punctuation.

    Texts longer than a block are hashed in pieces that end between words, so memory follows
    the number of words.
    """
    data, starts_at = text_bytes(column)
    found, counts_at = [], []
    position = 0
    table = _byte_values(bare)
    while position < len(data):
        end = min(position + BLOCK, len(data))
        while end < len(data) and table[data[end]]:
            step = data[end : end + 4096]
            gap = np.flatnonzero(table[step] == 0)
            end = end + int(gap[0]) if len(gap) else end + len(step)
        values = table[data[position:end]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        bounds = starts_at[(starts_at >= position) & (starts_at < end)] - position
        first[bounds] = inside[bounds]
        at = np.flatnonzero(first)
        if len(at):
            powers, inverses = _powers(1 << max(BLOCK.bit_length(), int(end - position - 1).bit_length()))
            found.append(mix(np.add.reduceat(values * powers[: len(values)], at) * inverses[at]))
            counts_at.append(at + position)
        position = end
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    places = np.concatenate(counts_at) if counts_at else np.zeros(0, np.int64)
    return hashes, np.searchsorted(places, starts_at)


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct shingles of one text: runs of five words, or all words of a shorter text."""
    if not len(words):
        return words
    size = min(len(words), WORDS_PER_SHINGLE)
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k, factor in enumerate(seeds(size, 23)):
        total += words[k : k + count] * factor
    return np.unique(mix(total))
