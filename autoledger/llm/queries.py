"""Each operator applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import exact_dedup, mixing, near_dedup, neighbours, phrases, pieces, quality, secrets, surrogates, toxicity
from autoledger.llm.common import documents, new_folder
from autoledger.llm.token_files import read_tokens, write_tokens
from autoledger.sources.tables import read_table


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the one of equal text that stays: new documents against earlier ones."""
    found = exact_dedup.deduplicate(*exact_dedup.split_by_age(documents(spark, base)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its group of near copies and whether it is the one that stays."""
    return near_dedup.near_duplicates(documents(spark, base), percent=85)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: F.Column) -> DataFrame:
    """doc_id, text and label of the documents that ``labels`` covers.

    A fifth of the ids, those with crc32(doc_id) divisible by 5, is never learned from.
    """
    marks = labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).select("doc_id", label.cast("int").alias("label"))
    return docs.select("doc_id", "text").join(marks, "doc_id")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is toxic, and whether its label was held out."""
    docs = documents(spark, base)
    model = toxicity.fit(labelled_texts(docs, read_table(spark, base, "labels"), F.col("toxic")))
    return toxicity.score(docs, model).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


#: Grades from the two reviews of a document: 0 is unreadable, 1 readable but offensive, 2 good.
REVIEW_GRADE_SQL = "case when quality = 0 then 0 when toxic = 1 then 1 when quality = 1 then 2 end"


def quality_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected review grade of each document, the chance of the top grade, and whether to select it."""
    docs = documents(spark, base)
    model = quality.fit(labelled_texts(docs, read_table(spark, base, "labels"), F.expr(REVIEW_GRADE_SQL)))
    return quality.grade(docs, model, least=2).select(
        "doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept")
    )


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE ids of all documents, written to sequence files and read back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_tokens(documents(spark, base), tokenizer, new_folder(spark, "token-files"))
    return read_tokens(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of all documents and the texts that they decode to, as digests."""
    coded = pieces.encode_and_decode(documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts and places of the fixed patterns, and all spans."""
    docs = documents(spark, base)
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))
    count = {f"n_{kind}": secrets.count_of("base_spans", kind) for kind in secrets.PATTERNS}
    return found.select(
        "doc_id",
        *(column.alias(name) for name, column in count.items()),
        F.sha2(secrets.listed(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.listed(F.col("secret_spans")).alias("spans"),
    )


#: The form of a text as its topic, since the documents name none.
TOPIC_SQL = r"""
    case when text rlike '(?i)licen[sc]e|all rights reserved' then 'legal'
         when text rlike ' \\| ' then 'tables'
         when text rlike '[0-9]' then 'records'
         else 'prose' end
"""
#: Stands for the secret that a production job reads from its own store.
SAMPLE_KEY = b"replace this key"


def mixed(docs: DataFrame, keep: float) -> DataFrame:
    """Documents with drawing probabilities raked to tempered source, language and topic totals."""
    return mixing.mix(docs.withColumn("topic", F.expr(TOPIC_SQL)), ["source", "lang", "topic"], F.length("text"), keep)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The probability with which each document is drawn for two fifths of all text, and whether it is."""
    return mixed(documents(spark, base), keep=0.4).select("doc_id", "source", "lang", "topic", F.length("text").alias("size"), "probability", "selected")


def personal_data_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    return surrogates.replace_personal_data(documents(spark, base), SAMPLE_KEY).select("doc_id", "text", "n_replaced")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in ten or more that it shares with a benchmark item."""
    found = phrases.find_phrases(phrases.index_words(documents(spark, base)), read_table(spark, base, "benchmark"), size=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        phrases.covered("matches").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
