"""Secret spans against plain Python. All credentials are made up for the tests."""

import random
import re

from corpus import docs, odd_texts
from pyspark.sql import functions as F

from autoledger.llm import secrets

PLAIN = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
PIECES = ["password: ", "API_KEY='", "token=", "AKIA", "A1B2C3D4E5F6G7", "0123456789abcdef", "deadbeef", "é", " ", "\n", "𝄞", "x-y_z", "Zq9Zq9Zq9Zq9Zq9Zq9", '"', "=", "handler"]


def plain_spans(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(PLAIN.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_spans_equal_those_of_plain_python(spark):
    draw = random.Random(4)
    texts = odd_texts() + ["".join(draw.choice(PIECES) for _ in range(draw.randrange(60))) for _ in range(400)]
    rows = docs(spark, texts)
    # Every long string counts as a secret, so that only the overlaps decide.
    found = secrets.find_secrets(rows, [1.0] * secrets.CHARACTERS**2).select("text", "base_spans", "secret_spans").collect()
    assert len(found) == len(texts)
    for row in found:
        base = plain_spans(row.text or "")
        assert [(s.kind, s.start, s.end) for s in row.base_spans] == base
        strings = [("markov", m.start(), m.end()) for m in re.finditer(secrets.STRING, row.text or "")]
        clear = [s for s in strings if all(b[2] <= s[1] or s[2] <= b[1] for b in base)]
        assert [(s.kind, s.start, s.end) for s in row.secret_spans] == sorted(base + clear, key=lambda s: s[1])
    assert secrets.find_secrets(rows.limit(0), [1.0] * secrets.CHARACTERS**2).count() == 0


def test_a_log_full_of_matches(spark):
    draw = random.Random(5)
    text = " ".join(f"{draw.getrandbits(64):016x}" for _ in range(50_000))
    found = secrets.find_secrets(docs(spark, [text, text]), [0.0] * secrets.CHARACTERS**2)
    ends = found.select(F.size("secret_spans"), F.element_at("secret_spans", -1)["end"]).collect()
    assert [tuple(row) for row in ends] == [(50_000, len(text))] * 2
