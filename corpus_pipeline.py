"""From raw documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, sf_dir)``: the documents that the
stage before it kept, and the folder with the tables that it may need besides.
All stages but the last return documents with unchanged columns.

Null and empty texts pass every stage but the first, which judges them by its
model, and the second, which keeps one of them; the last one packs a null text as an empty one.  Wholly
repeated rows are near-duplicates of each other.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.llm import decontaminate, pseudonyms, quality, simhash
from trialstar.llm.queries import fold, pack_documents, pseudonym_key
from trialstar.llm.tables import stored
from trialstar.sources.warehouse import Warehouse


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what a model of the quality labels rejects; a fifth of the labels is never learned from."""
    labels = Warehouse(spark, sf_dir).table("labels").where(fold("doc_id", 5) != 0)
    return quality.without_low_quality(docs, quality.fit(docs, labels), least_score=0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontaminate.without_contaminated(docs, Warehouse(spark, sf_dir).table("benchmark"), window_words=10)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal numbers, dates and addresses."""
    return pseudonyms.pseudonymise(docs, pseudonym_key()).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the documents into token ids and give them their places in sequences of 4096 tokens."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; each stage's result is stored before the next."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
