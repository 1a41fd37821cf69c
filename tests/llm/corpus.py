"""Small documents that the tests build; all texts are made up."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(count)]


def docs(spark, texts, **extra):
    """Documents numbered from 1, with extra columns that operators may use names of."""
    rows = [(n, text, "en" if n % 3 else None, f"s{n % 2}", None) for n, text in enumerate(texts, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.withColumns({name: F.lit(value) for name, value in extra.items()})


def odd_texts() -> list:
    long = " ".join(words(60_000, 1))
    return [None, "", " \n ", "one", "one", long, long + " end", "a  b", " a", "x" * 50_000, "é ü ñ 世界"]
