"""The steps that turn raw documents into token ids for training, in their order.

Each stage takes (spark, docs, base) and returns a DataFrame; ``base`` is the folder of the
tables. The result of a stage is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import exact_dedup, near_dedup, pieces, queries, toxicity
from autoledger.llm.common import DOCUMENT_COLUMNS, documents, staged
from autoledger.sources.tables import read_table

#: Documents at least this likely to be toxic go.
MOST_TOXIC = 0.5
#: Documents with this many per cent of common shingles are near copies.
NEAR_COPY_PERCENT = 80
#: The share of all text that the mix keeps; of more, rare topics have too little for their weights.
KEPT_TEXT = 0.4


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't take for toxic."""
    labelled = queries.labelled_texts(docs, read_table(spark, base, "labels"), F.col("toxic"))
    return toxicity.score(docs, toxicity.fit(labelled)).where(F.col("score") < MOST_TOXIC).select(*DOCUMENT_COLUMNS)


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each text, the one with the smallest id."""
    return exact_dedup.distinct_texts(*exact_dedup.split_by_age(docs)).select(*DOCUMENT_COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    dropped = near_dedup.near_duplicates(docs, NEAR_COPY_PERCENT).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A draw of documents in which sources, languages and topics have even weights."""
    return queries.mixed(docs, KEPT_TEXT).where("selected").select(*DOCUMENT_COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    coded = pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
