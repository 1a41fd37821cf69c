import pytest
from corpus import docs, odd_texts
from pyspark.sql import functions as F

from autoledger.llm import mixing, surrogates

KEY = b"a key for tests"


def drawn_shares(found, column, tokens="size"):
    """Each value's share of the tokens that are expected to be drawn."""
    drawn = (found[tokens] * found.probability).groupby(found[column]).sum()
    return (drawn / drawn.sum()).to_dict()


def test_raking_meets_all_targets(spark):
    cells = {("a", "x"): 100.0, ("a", "y"): 10.0, ("b", "x"): 30.0, ("b", "y"): 60.0}
    targets = {"one": {"a": 0.5, "b": 0.5}, "two": {"x": 0.3, "y": 0.7}}
    frame = spark.createDataFrame([(n, *cell, size) for n, (cell, size) in enumerate(cells.items())], "doc_id long, one string, two string, size double")
    found = mixing.mix(frame, ["one", "two"], F.col("size"), keep=0.2, targets=targets).toPandas()
    assert (found["size"] * found.probability).sum() == pytest.approx(40, rel=1e-4)
    for column, shares in targets.items():
        assert drawn_shares(found, column) == pytest.approx(shares, rel=1e-4)


def test_text_drawn_from_a_hot_source_meets_the_targets(spark):
    # Source 0 holds 40 per cent of the rows; legal texts are rare, most of all in it.
    source = F.when(F.col("id") % 5 < 2, 0).otherwise(1 + F.col("id") % 7)
    topic = F.when(F.col("id") % 23 == 0, "legal").when((F.col("id") % 11 == 0) & (source > 0), "legal").otherwise("prose")
    frame = spark.range(20_000).select(F.col("id").alias("doc_id"), source.alias("source"), topic.alias("topic"), F.lit(10).alias("size"))
    found = mixing.mix(frame, ["source", "topic"], F.col("size"), keep=0.5).toPandas()
    for column in ("source", "topic"):
        weights = found.groupby(column)["size"].sum() ** 0.7
        expected = (weights / weights.sum()).to_dict()
        assert drawn_shares(found, column) == pytest.approx(expected, rel=0.01)
        assert drawn_shares(found[found.selected].assign(probability=1), column) == pytest.approx(expected, rel=0.15)


def test_each_of_many_equal_sources_has_the_same_weight(spark):
    frame = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000).alias("source"), F.lit(10).alias("size"))
    found = mixing.mix(frame, ["source"], F.col("size"), keep=0.5).toPandas()
    assert found.probability.min() == pytest.approx(0.5) and found.probability.max() == pytest.approx(0.5)


def test_mix_keeps_the_share_asked_for(spark):
    frame = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"),
        F.when(F.col("id") % 7 > 0, "en").alias("lang"), F.lit(1).alias("selected"),
    )
    found = mixing.mix(frame, ["source", "lang"], F.length("text"), keep=0.4, targets={"source": {"big": 0.5, "small": 0.5}}).toPandas()
    drawn = found[found.selected]
    assert len(found) == 4000 and len(drawn) == pytest.approx(1600, rel=0.1)
    assert (drawn.source == "big").mean() == pytest.approx(0.5, abs=0.05)
    assert mixing.mix(frame.limit(0), ["source"], F.length("text"), keep=0.5).count() == 0
    assert mixing.mix(docs(spark, odd_texts()), ["source", "lang"], F.length("text"), keep=1.0).where("selected").count() == len(odd_texts())


# The people, addresses and numbers below are made up for the test.
PERSONAL = "Frau Anna Schmidt, anna.schmidt@mail.example.com, +1 (456) 555-2186, 10.20.30.40, 4111 1111 1111 1111"


def test_surrogates_keep_type_format_and_identity(spark):
    texts = [PERSONAL, "call (456) 555-2186 or ask Frau Schmidt", "Herr Ivan Petrow", "господин Иван Петров", *odd_texts()]
    found = [r.text for r in surrogates.replace_personal_data(docs(spark, texts, n_replaced="x"), KEY).orderBy("doc_id").collect()]
    for part in ("Anna", "Schmidt", "anna.schmidt", "555-2186", "10.20.30.40", "1111"):
        assert part not in found[0]
    kinds = lambda text: [m[2] for m in surrogates.mentions(text)]
    assert kinds(found[0]) == kinds(PERSONAL)
    # One phone number and one surname, written in two ways.
    assert found[0].split("+1 ")[1][:14] == found[1].split("call ")[1][:14]
    assert found[1].split()[-1] == found[0].split(",")[0].split()[-1]
    assert found[3].startswith("господин ") and all(c.isspace() or "а" <= c.lower() <= "я" for c in found[3])
    assert found[4:] == [t or "" for t in odd_texts()]


# Phone numbers made up for the test: each line holds one number in the formats of a country.
PHONES = [
    ["+1 (234) 555-0100", "(234) 555-0100", "234-555-0100", "+12345550100"],
    ["+44 7700 900123", "07700 900123", "+44 (0)7700 900123"],
    ["+33 1 42 68 53 00", "01 42 68 53 00", "01.42.68.53.00", "0142685300", "+33142685300", "0033 1 42 68 53 00"],
    ["+49 30 12345678", "030 12345678", "(030) 12345678", "030/12345678", "+49 (0)30 12345678", "030 12 34 56 78"],
    ["0151 23456789", "+4915123456789", "+49 151 23456789", "015123456789"],
    ["+34 612 34 56 78", "612 34 56 78", "612 345 678", "+34612345678"],
    ["+34 91 234 56 78", "91 234 56 78"],
]


@pytest.mark.parametrize("formats", PHONES)
def test_phone_numbers_of_each_country(formats):
    drawn = set()
    for written in formats:
        text, count = surrogates.replaced(f"Tel. {written}, 12 h", KEY, {})
        new = text.removeprefix("Tel. ").removesuffix(", 12 h")
        assert count == 1 and new != written
        assert [c for c in new if not c.isdigit()] == [c for c in written if not c.isdigit()]
        assert [m[2:] for m in surrogates.mentions(text)] == [("phone", surrogates.canonical("phone", new))]
        drawn.add(surrogates.canonical("phone", new))
        if written[0] == "+":
            assert new[:2] == written[:2] and (written[1] == "1" or new[:3] == written[:3])
    assert len(drawn) == 1


@pytest.mark.parametrize("text", ["01.02.2024 10:30", "01-02-2024 10:30:00", "2024-01-02", "01022024", "0.123456789", "00012345", "12 345 pages", "1 000 000"])
def test_dates_and_amounts_are_no_phone_numbers(text):
    assert surrogates.mentions(text) == []


def test_colliding_surrogates_are_drawn_again(spark):
    known = spark.createDataFrame([("given-f", w) for w in ("ann", "eva", "ida", "mia", "lea", "zoe", "amy", "joy", "may", "sue") for _ in range(1)] + [("ip", f"1.1.{a}.{b}") for a in range(60) for b in range(60)], "kind string, entity string")
    pool = spark.createDataFrame([("surname", f"n{a}") for a in range(9000)], "kind string, entity string").union(known)
    again = {(r.kind, r.entity): r.attempt for r in surrogates.redrawn(pool, KEY).collect()}
    drawn = [(r.kind, surrogates.surrogate(KEY, r.kind, r.entity, again.get((r.kind, r.entity), 0))) for r in pool.collect()]
    assert again and len(set(drawn)) == len(drawn) and not set(drawn) & {tuple(r) for r in pool.collect()}
