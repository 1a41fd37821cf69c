"""A table of distinct chunks of text, each encoded once and joined back by its position.

Texts are cut only where no token can cross, so a text's tokens are those of its chunks in a
row. A table lives as long as its Python worker; when it is full, it forgets the chunks that
were not met since it was last full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: Characters of a text that are cut at a time.
WINDOW = 1 << 20


class WordTable:
    """Entries of words, each encoded once; ``encode`` turns new words into entries."""

    def __init__(self, encode: Callable[[list[str]], list], most: int):
        self.encode, self.most = encode, most
        self.entries: dict[str, object] = {}
        self.former: dict[str, object] = {}

    def found(self, words: list[str]) -> list:
        """The entry of each word."""
        missing = set(words).difference(self.entries)
        if missing:
            known = {word: self.former[word] for word in missing if word in self.former}
            new = list(missing.difference(known))
            self.entries.update(known)
            self.entries.update(zip(new, self.encode(new)) if new else ())
        found = list(map(self.entries.__getitem__, words))
        if len(self.entries) > self.most:
            self.former, self.entries = self.entries, {}
        return found


class ChunkTable(WordTable):
    """A table that cuts texts itself; ``boundary`` matches a blank between two chunks.

    Most texts can be cut at every blank, which is faster. ``odd`` matches the blanks that give a
    text away that can't, where a blank stands in front of the whole text too.
    """

    def __init__(self, encode: Callable[[list[str]], list], boundary: str, odd: str, most: int):
        super().__init__(encode, most)
        self.boundary, self.odd = re.compile(boundary), re.compile(odd)

    def _windows(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > WINDOW:
            cut = self.boundary.search(text, start + WINDOW)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def rows(self, text: str) -> Iterator[list]:
        """The entries of a text's chunks in order, in lists of one window each."""
        for window in self._windows(text):
            yield self.found(self.boundary.split(window) if self.odd.search(" " + window) else window.split(" "))
