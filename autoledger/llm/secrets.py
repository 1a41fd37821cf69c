"""Secrets in texts: fixed patterns, and random strings told from identifiers by Markov models.

Two character models, one of random strings and one of ordinary identifiers, are counted from
labelled samples. A string is taken for a secret when its log-likelihood ratio per character
exceeds a threshold. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds of fixed patterns in the order in which they are listed, with the group that must
#: have the least length.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNED, 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Strings that the models judge: long runs of characters that keys are written in.
STRING = r"[A-Za-z0-9+/_=-]{16,}"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Codes of the characters that a model tells apart; others count as the first.
CHARACTERS = 128


def _bound(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: F.Column, combine: Callable[[F.Column, F.Column], F.Column]) -> F.Column:
    """Each entry of an array combined with all before it.

    Every pass reaches twice as far back as the one before, so that n entries take log(n) passes.
    ``combine`` gets null in place of entries before the first.
    """
    reaches = F.array(*(F.lit(1 << n) for n in range(30)))
    return _bound(values, lambda given: F.aggregate(
        F.filter(reaches, lambda reach: reach < F.size(given)), given,
        lambda so_far, reach: F.transform(so_far, lambda value, at: combine(value, F.get(so_far, at - reach)))))


def spans(text: F.Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> F.Column:
    """Leftmost matches that do not overlap, with places in code points, end exclusive.

    ``least``: the least length of ``group``; matches that miss it are dropped.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # Each match ends where the lengths of all gaps and matches so far end.
    lengths = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.length(gap) + F.length(hit))
    ends = _running(lengths, lambda length, before: length + F.coalesce(before, F.lit(0)))
    matches = F.filter(F.arrays_zip(hits.alias("hit"), values.alias("value"), ends.alias("end")),
                       lambda m: m["hit"].isNotNull() & (F.length(m["value"]) >= least))
    placed = F.transform(matches, lambda m: F.struct(
        F.lit(kind).alias("kind"), (m["end"] - F.length(m["hit"])).alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(SPAN))


def in_order(found: F.Column) -> F.Column:
    """Spans by start, then in the order of their kinds, those of the models last."""
    rank = lambda s: F.coalesce(*(F.when(s["kind"] == kind, n) for n, kind in enumerate(PATTERNS)), F.lit(len(PATTERNS)))
    placed = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span"))))
    return F.transform(placed, lambda p: p["span"])


def pattern_spans(text: F.Column) -> F.Column:
    """Spans of the fixed patterns by start, then in the order of their kinds."""
    return in_order(F.concat(*(spans(text, kind, *rule) for kind, rule in PATTERNS.items())))


def clear_of(found: F.Column, others: F.Column) -> F.Column:
    """Those of the spans ``found`` that overlap none of ``others``."""
    # A span is clear if all others that start before its end also end by its start. Sorted by
    # these places, an entry of ``found`` sees the furthest end of just those others.
    none = F.lit(None).cast(SPAN[len("array<"):-1])
    entry = lambda at, end, span: F.struct(at.alias("at"), end.alias("end"), span.alias("span"))
    places = F.array_sort(F.concat(
        F.transform(found, lambda s: entry(s["end"], F.lit(-1), s)), F.transform(others, lambda s: entry(s["start"], s["end"], none))))
    clear = _bound(places, lambda sorted_: F.zip_with(
        sorted_, _running(F.transform(sorted_, lambda p: p["end"]), F.greatest), lambda p, furthest: F.when(furthest <= p["span"]["start"], p["span"])))
    return F.when((F.size(found) == 0) | (F.size(others) == 0), found).otherwise(F.array_compact(clear))


def _codes(value: F.Column) -> F.Column:
    """The place of each pair of neighbouring characters in a model's table."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return _bound(codes, lambda code: F.transform(F.sequence(F.lit(0), F.length(value) - 2), lambda at: F.get(code, at) * CHARACTERS + F.get(code, at + 1)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled strings.

    ``samples``: value (ASCII, two characters at least are used) and random (true for secrets,
    false for identifiers). Returns a table of 128 x 128 numbers, positive where random strings
    are likelier to go on like this. A class without samples counts as uniform.
    """
    pairs = samples.where("length(value) > 1 and value rlike '^[\\\\x00-\\\\x7F]+$'").select("random", F.explode(_codes(F.col("value"))).alias("pair"))
    counted = pairs.groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
    counts = {r.pair: (r.random, r.ordinary) for r in counted.collect()}  # 128 x 128 rows at most
    table = [0.0] * CHARACTERS**2
    for first in range(CHARACTERS):
        row = [counts.get(first * CHARACTERS + second, (0, 0)) for second in range(CHARACTERS)]
        totals = [sum(side) + CHARACTERS * 0.1 for side in zip(*row)]
        for second, (random, ordinary) in enumerate(row):
            table[first * CHARACTERS + second] = math.log((random + 0.1) / totals[0]) - math.log((ordinary + 0.1) / totals[1])
    return table


def log_ratio(value: F.Column, model: list[float]) -> F.Column:
    """Mean log-likelihood ratio of a string's character pairs under the two models."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in model])), "array<double>")
    total = F.aggregate(_codes(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return total / (F.length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs``, with base_spans and secret_spans in place of columns of those names.

    ``base_spans`` has the matches of the fixed patterns, ``secret_spans`` also the strings whose
    log ratio exceeds ``threshold`` and that overlap none of them (kind markov). Null texts
    count as empty and have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumns({"base_spans": pattern_spans(text), "_strings": spans(text, "markov", STRING)})
    added = F.filter(clear_of(F.col("_strings"), F.col("base_spans")), lambda s: log_ratio(s["value"], model) > threshold)
    return found.withColumn("secret_spans", in_order(F.concat("base_spans", added))).drop("_strings")


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training samples from texts: what the fixed patterns find, and long words of letters alone."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    random = F.transform(pattern_spans(text), lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("random")))
    words = F.when(text.rlike(r"\b[A-Za-z_-]{12,}\b"), F.regexp_extract_all(text, F.lit(r"\b[A-Za-z_-]{12,}\b"), F.lit(0))).otherwise(F.array().cast("array<string>"))
    ordinary = F.transform(words, lambda w: F.struct(w.alias("value"), F.lit(False).alias("random")))
    return docs.select(F.explode(F.concat(random, ordinary)).alias("sample")).select("sample.*")


def listed(found: F.Column) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(column: str, kind: str) -> F.Column:
    """How many spans of one kind a column of spans has."""
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")
