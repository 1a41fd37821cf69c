import hashlib
import re

import corpus_pipeline
import numpy as np
import pytest
from corpus import docs, odd_texts, words

from autoledger.llm import exact_dedup, graph, near_dedup
from autoledger.llm.perfect_hash import PerfectHash


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([n % 256, n // 256])).digest() for n in range(3000)), np.uint64).reshape(-1, 4)
    index = PerfectHash(digests[:2000])
    assert sorted(index.slots(digests[:2000])) == list(range(2000))
    assert index.slots(digests[2000:]).max() < 2000


@pytest.mark.parametrize("cut", [0, 4, 99])
def test_exact_duplicates_match_grouping_by_text(spark, cut):
    texts = odd_texts() + ["one", "a b", "new text", "new\ttext", "one\n"]
    frame = docs(spark, texts, digest="x", keep_id=1, rows=2)
    found = exact_dedup.deduplicate(frame.where(f"doc_id <= {cut}"), frame.where(f"doc_id > {cut}")).collect()
    same = {}
    for number, text in enumerate(texts, 1):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(number)
    expected = {n: (group[0], len(group), n == group[0]) for group in same.values() for n in group}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


@pytest.mark.parametrize("cut", [1, 199])
def test_lookup_is_dealt_by_the_larger_side(spark, monkeypatch, capsys, cut):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 20)
    frame = docs(spark, [f"text {n // 2}" if n < 4 else f"text {n}" for n in range(200)])
    earlier, new = frame.where(f"doc_id <= {cut}"), frame.where(f"doc_id > {cut}")
    groups = [exact_dedup.groups(exact_dedup.digested(side)) for side in (earlier, new)]
    exact_dedup.known_digests(*groups).explain("extended")
    shards = {int(n) for n in re.findall(r"pmod\(xxhash64\(digest#\d+, 42\), (?:cast\()?(\d+)", capsys.readouterr().out)}
    assert shards == {10}
    found = exact_dedup.deduplicate(earlier, new).collect()
    assert len(found) == 200 and sorted(r.doc_id for r in found if not r.kept) == [2, 4]


def test_repeated_rows_become_one_and_rows_without_id_stay(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "d"), (None, "b"), (3, "c")], "doc_id long, text string")
    kept = exact_dedup.distinct_texts(*exact_dedup.split_by_age(frame)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "b"), (1, "a"), (2, "d"), (3, "c")]


def shingle_set(text):
    found = (text or "").encode().lower().split()
    size = min(5, len(found))
    return {tuple(found[n : n + size]) for n in range(len(found) - size + 1)} if found else set()


def expected_groups(texts, percent=85):
    """Components by comparing every two texts."""
    sets, group = [shingle_set(t) for t in texts], list(range(1, len(texts) + 1))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_comparing_all_pairs(spark, monkeypatch):
    texts = odd_texts()
    for seed in range(12):
        base = words(150, seed + 10)
        for changes in range(8):
            copy = list(base)
            for place in range(changes):
                copy[(37 * place + 11 * changes) % 150] = "changed"
            texts.append(" ".join(copy))
    for piece in (1024, 3):
        # Small pieces force large buckets to be compared piece by piece.
        monkeypatch.setattr(near_dedup, "PIECE", piece)
        found = {r.doc_id: r for r in near_dedup.near_duplicates(docs(spark, texts, component_id=0, node=1, bands="b")).collect()}
        assert [found[n].component_id for n in range(1, len(texts) + 1)] == expected_groups(texts)
        assert [found[n].n_shingles for n in range(1, len(texts) + 1)] == [len(shingle_set(t)) for t in texts]
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_pairs_between_two_thresholds_are_linked_at_the_lower_one(spark):
    texts = []
    for seed in range(30):
        base = words(150, seed + 100)
        texts += [" ".join(base), " ".join("changed" if n in (20, 70, 120) else w for n, w in enumerate(base))]
    assert expected_groups(texts, 80) != expected_groups(texts, 85)
    for percent in (80, 85):
        found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs(spark, texts), percent).collect()}
        assert [found[n] for n in range(1, len(texts) + 1)] == expected_groups(texts, percent)
        assert (1 - (percent / 100) ** near_dedup.ROWS) ** near_dedup.bands_for(percent) <= 1 / 80_000
    assert corpus_pipeline.without_near_copies(spark, docs(spark, texts), "").count() == 30


def test_components_of_chains_stars_and_no_links(spark):
    chain = [(n, n + 1) for n in range(1, 40)]
    star = [(100, n) for n in range(101, 140)]
    links = spark.createDataFrame(chain + star + [(7, 7), (None, 3)], "x long, y long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert found == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 140)}
    assert graph.components(links.limit(0)).count() == 0


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    assert exact_dedup.distinct_texts(*exact_dedup.split_by_age(none)).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
