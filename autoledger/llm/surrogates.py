"""Personal data replaced by surrogates of the same type and format.

A keyed hash draws each surrogate, so that the same entity gets the same one in every document,
however it is written. Surrogates that two entities drew, or that are real entities of the
corpus, are drawn again until all are distinct.
"""

from __future__ import annotations

import hmac
import re
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import staged

MALE, FEMALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur"), ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme")
CYRILLIC_MALE, CYRILLIC_FEMALE = ("господин",), ("госпожа",)
TITLES = {t: "m" for t in MALE + CYRILLIC_MALE} | {t: "f" for t in FEMALE + CYRILLIC_FEMALE}
#: Consonants and vowels of the scripts that names are built in.
SCRIPTS = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдклмнпрст", "аеиоу")}
WORD = r"[A-ZÀ-ÞА-Я][a-zß-ÿа-я]+"
#: Country codes, as none begins with another one.
COUNTRY = r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
ABROAD = rf"{COUNTRY}[ .-]?(?:\(0\)[ .-]?)?"
PHONES = (
    # +1 (234) 555-0100, 020 7946 0958, 612 345 678
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}",
    # 01 42 68 53 00; one separator throughout, as dates with a time have several
    rf"(?:{ABROAD}|0)[1-9](?P<a>[ .-]?)\d\d(?:(?P=a)\d\d){{3}}",
    # 612 34 56 78, 91 234 56 78
    rf"(?:{ABROAD})?[6-9]\d\d(?P<b>[ .-])\d\d(?:(?P=b)\d\d){{2}}",
    rf"(?:{ABROAD})?[6-9]\d(?P<c>[ .-])\d{{3}}(?:(?P=c)\d\d){{2}}",
    # 0151 23456789, (030) 12345678, 089 12345-678, 030 / 12 34 56 78
    rf"(?:(?:{ABROAD}|0)[1-9]\d{{1,3}}|\(0[1-9]\d{{1,3}}\))(?:[ .-]?| ?/ ?)(?:\d{{4,8}}-\d{{1,4}}|\d{{6,9}}|\d\d(?: \d\d){{2,3}})",
)
PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "card": re.compile(r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\w-])"),
    "phone": re.compile(rf"(?=[+(\d])(?<![\w.])(?:{'|'.join(PHONES)})(?!\w)"),
    "name": re.compile(rf"\b(?:{'|'.join(sorted(TITLES, key=len, reverse=True))})\.? ({WORD}(?: {WORD})?)"),
}
ENTITY = "struct<kind:string,entity:string>"


def mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and entity of all personal data in a text; none overlap."""
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for match in pattern.finditer(text):
            if kind == "name":
                gender = TITLES[re.match(r"\w+", match[0])[0]]
                at = match.start(1)
                words = match[1].split(" ")
                for place, word in enumerate(words):
                    part = "surname" if place == len(words) - 1 else f"given-{gender}"
                    found.append((at, at + len(word), part, word.casefold()))
                    at += len(word) + 1
            else:
                found.append((match.start(), match.end(), kind, canonical(kind, match[0])))
    kept: list[tuple[int, int, str, str]] = []
    for mention in sorted(found, key=lambda m: (m[0], -m[1])):
        if not kept or mention[0] >= kept[-1][1]:
            kept.append(mention)
    return kept


def canonical(kind: str, written: str) -> str:
    """One form for all ways to write an entity; phone numbers without country code and leading 0."""
    if kind == "phone":
        return re.sub(rf"^(?:{COUNTRY})?0?", "", re.sub(r"[^\d+]", "", written))
    if kind == "card":
        return re.sub(r"\D", "", written)
    return written.lower()


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - place % 2), 10)) for place, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Draws:
    """Numbers drawn by a keyed hash of an entity."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.seed, self.count, self.left = key, "|".join(map(str, parts)), 0, 0

    def below(self, most: int) -> int:
        if self.left < 1 << 64:
            self.left = self.left << 256 | int.from_bytes(hmac.digest(self.key, f"{self.seed}|{self.count}".encode(), "sha256"))
            self.count += 1
        self.left, drawn = divmod(self.left, most)
        return drawn

    def like(self, text: str) -> str:
        """Letters for letters and digits for digits."""
        return "".join(
            chr(48 + self.below(10)) if c.isdigit() else chr(97 + self.below(26)) if c.isalpha() else c for c in text
        )


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The canonical form of the surrogate of an entity."""
    draws = Draws(key, kind, entity, attempt)
    if kind == "email":
        user, _, host = entity.partition("@")
        # Later attempts are longer, as short names soon run out.
        return f"{draws.like(user + 'x' * attempt)}@{Draws(key, 'host', host).like('x' * 8)}.example.{'com' if host.endswith('.com') else 'org'}"
    if kind == "ip":
        return ".".join(str(1 + draws.below(254)) for _ in range(4))
    if kind == "phone":
        # Numbers from 6 on stay such, as mobile ones are told by it; none begins with 0.
        return str(6 + draws.below(4) if entity[0] > "5" else 1 + draws.below(5)) + draws.like(entity[1:])
    if kind == "card":
        digits = entity[0] + draws.like(entity[1:-1])
        valid = _check_digit(entity[:-1]) == entity[-1]
        return digits + (_check_digit(digits) if valid else str((int(_check_digit(digits)) + 1 + draws.below(9)) % 10))
    consonants, vowels = SCRIPTS["cyrillic" if re.search("[а-я]", entity) else "latin"]
    size = min(5, 2 + len(entity) // 4) + attempt
    word = "".join(consonants[draws.below(len(consonants))] + vowels[draws.below(len(vowels))] for _ in range(size))
    # Women's given names end in a, men's in a consonant.
    return {"given-f": word[:-1] + vowels[0], "given-m": word + consonants[draws.below(len(consonants))]}.get(kind, word)


def written_like(kind: str, drawn: str, original: str) -> str:
    """The surrogate in the format of the mention: its separators, country code and capitals."""
    if kind in ("phone", "card"):
        digits = iter(drawn)
        skip = sum(c.isdigit() for c in original) - len(drawn)
        out = []
        for c in original:
            if c.isdigit() and skip > 0:
                skip -= 1
                out.append(c)
            else:
                out.append(next(digits) if c.isdigit() else c)
        return "".join(out)
    return drawn.upper() if original.isupper() else drawn.capitalize() if original[:1].isupper() else drawn


def replaced(text: str, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str, int]:
    """The text with surrogates, and how many."""
    parts, end = [], 0
    found = mentions(text)
    for start, stop, kind, entity in found:
        drawn = surrogate(key, kind, entity, attempts.get((kind, entity), 0))
        parts += [text[end:start], written_like(kind, drawn, text[start:stop])]
        end = stop
    return "".join([*parts, text[end:]]), len(found)


def entities(docs: DataFrame) -> DataFrame:
    """doc_id, kind and entity of each mention, once for each document."""

    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "entity": e} for k, e in {m[2:] for m in mentions(text.as_py())}] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("entity", pa.string())])))

    found = F.arrow_udf(find, f"array<{ENTITY}>")(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select("doc_id", F.explode(found).alias("e")).select("doc_id", "e.kind", "e.entity")


def redrawn(known: DataFrame, key: bytes) -> DataFrame:
    """The entities whose first surrogate was taken: kind, entity, attempt.

    ``known``: distinct kind and entity. Of entities that draw the same surrogate the first in
    order keeps it; none keeps a surrogate that is itself in ``known``.
    """

    def draw(kinds: pa.Array, names: pa.Array, attempts: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *row) for row in zip(kinds.to_pylist(), names.to_pylist(), attempts.to_pylist())], pa.string())

    drawn = known.withColumn("attempt", F.lit(0))
    while True:
        drawn = staged(drawn.withColumn("surrogate", F.arrow_udf(draw, "string")("kind", "entity", "attempt")), "surrogates")
        shared = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        doubles = drawn.join(shared, ["kind", "surrogate"]).where("entity <> owner").select("kind", "entity")
        real = drawn.join(known.select("kind", F.col("entity").alias("surrogate")), ["kind", "surrogate"], "left_semi").select("kind", "entity")
        again = staged(doubles.union(real).distinct().withColumn("again", F.lit(1)), "surrogates-again")
        if again.isEmpty():
            return drawn.where("attempt > 0").select("kind", "entity", "attempt")
        drawn = drawn.drop("surrogate").join(again, ["kind", "entity"], "left").select(
            "kind", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """All columns of ``docs``, with surrogates in ``text``, and n_replaced.

    E-mail and IP addresses, phone and card numbers, and names behind a title are replaced.
    Null texts count as empty.
    """
    found = staged(entities(docs), "entities")
    later = staged(redrawn(found.select("kind", "entity").distinct(), key), "redrawn")
    attempts = F.lit(None).cast("array<struct<kind:string,entity:string,attempt:int>>")
    if not later.isEmpty():
        own = found.join(later, ["kind", "entity"]).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("kind", "entity", "attempt")).alias("_later"))
        docs = docs.join(own, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
        attempts = F.col("_later")

    def replace(texts: pa.Array, later: pa.Array) -> pa.Array:
        rows = [
            replaced(text.as_py(), key, {(a["kind"], a["entity"]): a["attempt"] for a in own.as_py() or ()})
            for text, own in zip(texts, later)
        ]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int32())], names=["text", "n"])

    done = F.arrow_udf(replace, "text string, n int")(F.coalesce(F.col("text").cast("string"), F.lit("")), attempts)
    return docs.withColumn("_done", done).withColumns({"text": F.col("_done.text"), "n_replaced": F.col("_done.n")}).drop("_done", "_later")
