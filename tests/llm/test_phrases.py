"""Matches of the positional index against a search word by word. All texts are made up."""

import itertools
import random
import re

import pyarrow.dataset as ds
import pytest
from corpus import docs, odd_texts

from autoledger.llm import phrases


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def items(spark, texts):
    return spark.createDataFrame([(n or None, text, n) for n, text in enumerate(texts)], "item_id long, text string, matches int")


def runs(hit):
    """Runs of neighbouring numbers as (first, behind the last)."""
    edges = [n for n in sorted(hit) if n - 1 not in hit], [n + 1 for n in sorted(hit) if n + 1 not in hit]
    return list(zip(*edges))


def shared_runs(doc, item, size):
    doc, item = words(doc), words(item)
    length = min(size, len(item))
    windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if item else set()
    starts = [i for i in range(len(doc) - length + 1) if tuple(doc[i : i + length]) in windows]
    return runs({i + n for i in starts for n in range(length)})


def shortest_runs(doc, item, within):
    doc, wanted = words(doc), set(words(item))
    found = {}
    for start, end in itertools.product(range(len(doc)), range(len(doc) + 1)):
        if wanted and 0 < end - start <= within and wanted <= set(doc[start:end]) and doc[start] in wanted:
            found[start] = min(end, found.get(start, end))
    # Runs that hold a shorter one behind their first word go.
    return sorted((s, e) for s, e in found.items() if not any(s < other and found[other] <= e for other in found))


def matched(found):
    result = []
    for row in found.collect():
        spans = {}
        for match in row.matches:
            spans.setdefault(match.item_id, []).append((match.start, match.end))
        result.append((row.doc_id, row.n_words, {item: sorted(places) for item, places in spans.items()}))
    return sorted(result, key=str)


def expected(texts, asked, search):
    found = []
    for doc_id, text in enumerate(texts, 1):
        spans = {n or None: search(text, item) for n, item in enumerate(asked)}
        found.append((doc_id, len(words(text)), {item: places for item, places in spans.items() if places}))
    return sorted(found, key=str)


def random_texts(count, seed, most=30):
    draw = random.Random(seed)
    return ["".join(draw.choice(["a", "B", "b", "c7", "É", "é"]) + draw.choice([" ", ", ", "\n", "\x00"]) for _ in range(draw.randint(0, most))) for _ in range(count)]


@pytest.mark.parametrize("segment_bytes, block_bytes", [(1 << 20, 1 << 20), (60, 40)])
def test_shared_words_are_those_of_a_search_word_by_word(spark, monkeypatch, segment_bytes, block_bytes):
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "CANDIDATES", 8)
    texts, asked = [None, "", "...", *random_texts(40, 1)], [*random_texts(6, 2, 12), "a", "absent", "", None]
    frame = docs(spark, texts, matches=1, segment="x", terms=2)
    index = phrases.index_words(frame.coalesce(2))
    assert matched(phrases.find_phrases(index, items(spark, asked), 3)) == expected(texts, asked, lambda d, i: shared_runs(d, i, 3))


def test_runs_with_all_words_are_the_shortest(spark):
    texts, asked = random_texts(30, 3, 14), ["a b", "c7 é a", "b", "b b absent", None, "É"]
    index = phrases.index_words(docs(spark, texts))
    assert matched(phrases.find_together(index, items(spark, asked), 4)) == expected(texts, asked, lambda d, i: shortest_runs(d, i, 4))


def test_phrases_end_with_their_document_and_rows_stay_apart(spark):
    frame = spark.createDataFrame([(1, "one two"), (1, "three four"), (None, "two three"), (1, "one two")], "doc_id long, text string").coalesce(1)
    found = phrases.find_phrases(phrases.index_words(frame), items(spark, ["two three"]), 2)
    assert matched(found) == sorted([(1, 2, {}), (1, 2, {}), (1, 2, {}), (None, 2, {None: [(0, 2)]})], key=str)


def test_long_texts_empty_tables_and_words_covered(spark):
    long = odd_texts()[5]
    passage = " ".join(words(long)[40_000:40_012])
    index = phrases.index_words(docs(spark, odd_texts()))
    found = phrases.find_phrases(index, items(spark, [passage, passage.upper()])).select("doc_id", phrases.covered("matches").alias("n")).collect()
    assert {r.doc_id: r.n for r in found if r.n} == {6: 12, 7: 12}
    nothing = docs(spark, ["x"]).limit(0)
    assert phrases.find_phrases(phrases.index_words(nothing), items(spark, [passage])).count() == 0
    assert {len(r.matches) for r in phrases.find_phrases(index, items(spark, ["x"]).limit(0)).collect()} == {0}


def test_a_reader_of_the_index_holds_one_segment_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", 20)
    index = phrases.index_words(docs(spark, random_texts(40, 5)).coalesce(1))
    groups = [group for part in ds.dataset([file.removeprefix("file://") for file in index.inputFiles()]).get_fragments() for group in part.row_groups]
    assert len(groups) > 5 and {group.num_rows for group in groups} == {1}
