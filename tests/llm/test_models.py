import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from corpus import docs, odd_texts, words
from pyspark.sql import functions as F

from autoledger.llm import linear, neighbours, quality, secrets, toxicity


def rated(spark, marks, count=600):
    """Documents of made-up words; each grade has marks of its own between them."""
    draw, rows = random.Random(2), []
    for number in range(count):
        grade = number % len(marks)
        text = words(40, number)
        for _ in range(3):
            text.insert(draw.randrange(40), draw.choice(marks[grade]))
        rows.append((number, " ".join(text), grade))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_on_held_out_rows(spark):
    rows = rated(spark, [["kind", "calm"], ["vile", "foul"]])
    model = toxicity.fit(rows.where("doc_id % 5 <> 0").withColumn("score", F.lit("x")))
    found = toxicity.score(rows.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.95
    odd = toxicity.score(docs(spark, odd_texts(), score="x"), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)


def test_quality_grades_are_ordered(spark):
    rows = rated(spark, [["##!!", "|"], ["plain", "fair"], ["fine", "superb"]], 900)
    model = quality.fit(rows.where("doc_id % 5 <> 0"))
    found = quality.grade(rows.where("doc_id % 5 = 0"), model, least=2).toPandas()
    means = found.groupby("label").expected_grade.mean()
    assert means[0] < means[1] < means[2]
    assert ((found.tail_probability >= 0.5) == (found.label == 2)).mean() > 0.9
    assert quality.grade(docs(spark, odd_texts()), model, least=1).where("tail_probability between 0 and 1").count() == len(odd_texts())


def test_models_without_labels(spark):
    none = rated(spark, [["a"], ["b"]], 4).withColumn("label", F.lit(None).cast("int"))
    assert {r.score for r in toxicity.score(none, toxicity.fit(none)).collect()} == {0.5}
    assert quality.grade(none, quality.fit(none), least=1).count() == 4


def test_examples_are_ordered_views_of_their_batches():
    draw = np.random.default_rng(4)
    lists = [draw.integers(0, 99, size).tolist() for size in (3, 0, 5, 2, 4)]
    rows = pa.table({"place": [7, 2, 7, 1, 7], "label": [1, 0, 0, 1, 1], "features": pa.array(lists, pa.list_(pa.int32()))})
    batches = rows.to_batches(max_chunksize=2)
    labels, found = linear.examples(iter(batches))
    assert labels.tolist() == [1, 0, 0, 1, 1] and [x.tolist() for x in found] == [lists[n] for n in (3, 1, 2, 0, 4)]
    held = [batch.column("features").values.to_numpy() for batch in batches]
    assert all(any(np.shares_memory(x, values) for values in held) for x in found if len(x))
    assert linear.examples(iter([]))[1] == []


@pytest.mark.parametrize("features", [toxicity.word_features, quality.text_features])
def test_scoring_memory_does_not_follow_the_texts(features):
    texts = pa.array([" ".join(words(300, n % 50)).encode() for n in range(4_000)])
    weights = np.ones(1 << 20, np.float32)
    tracemalloc.start()
    try:
        found = linear.scores(texts, features, weights)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == len(texts) and texts.nbytes > 6e6 and most < 40e6


def test_neighbours_reach_recall_and_leave_out_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24))
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [0.0] * 24), (4040, [float("nan")] * 24), (4060, [None] * 24)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(rows.vec_id) & set(np.argsort(-scores)[:20]))
        assert rows["rank"].tolist() == list(range(1, 21)) and np.allclose(rows.score, scores[rows.vec_id])
    assert found.query_id.nunique() == 150 and hits / (150 * 20) >= 0.9
    few = neighbours.nearest(frame.where("vec_id < 3 or vec_id >= 4000"), F.col("vec_id") % 20 == 0)
    assert few.count() == 2 and neighbours.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_secrets_by_pattern_and_by_model(spark):
    draw = random.Random(9)
    key = lambda size: "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789") for _ in range(size))
    samples = [(key(24), True) for _ in range(300)] + [("".join(words(3, n)) + "handler", False) for n in range(300)]
    model = secrets.train(spark.createDataFrame(samples, "value string, random boolean"))
    # These credentials are made up for the test.
    hidden, name = key(28), "".join(words(4, 999)) + "handler"
    texts = [f"é Password: {'a1' * 8} and AKIA{'Q7' * 8}", "token=short secret", f"see {hidden} in {name}", "token=password:abcdefghijklmnop"]
    found = secrets.find_secrets(docs(spark, texts + odd_texts()[:5], base_spans=1, secret_spans=2), model).orderBy("doc_id")
    listed = [r[0] for r in found.select(secrets.listed(F.col("secret_spans"))).collect()]
    assert listed[0] == "assign:2:28,hex:12:28,access:33:53"
    assert listed[1] == "" and listed[2] == f"markov:4:{4 + len(hidden)}" and listed[3] == ""
    assert listed[4:] == [""] * 5


@pytest.mark.parametrize("size", [23, 103])
def test_equal_vectors_tie_and_rank_by_id(spark, size):
    draw = np.random.default_rng(size)
    shared = draw.normal(size=(3, 64)).tolist()
    frame = spark.createDataFrame([(n, shared[n % 3]) for n in range(size)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).toPandas().sort_values(["query_id", "rank"])
    for query, rows in found.groupby("query_id"):
        scores = [(-float((np.array(shared[n % 3]) * shared[query % 3]).sum()), n) for n in range(size) if n != query]
        assert rows.vec_id.tolist() == [n for _, n in sorted(scores)][:20]
