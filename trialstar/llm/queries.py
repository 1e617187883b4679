"""The corpus operators applied to the tables of a folder; each takes ``(spark, root)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.llm import (
    alignment,
    decontaminate,
    language,
    nearest,
    packing,
    passages,
    pseudonyms,
    quality,
    quality_rules,
    simhash,
    url_filter,
)
from trialstar.sources.warehouse import Warehouse

#: What the crawl takes and leaves by site, whatever the vocabulary says.
SITE_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``: the CRC-32 of its id as text; 0 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose 3-word-shingle fingerprints differ in at most two bits."""
    return simhash.near_duplicates(Warehouse(spark, root).table("documents"),
                                   shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words or more that an earlier one holds."""
    docs = Warehouse(spark, root).table("documents").select("doc_id", "text")
    return passages.without_repeated_passages(docs, least_words=20)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners, by inner product of 1/64 steps, of every 20th embedding."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = Warehouse(spark, root).table("embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the documents."""
    docs = Warehouse(spark, root).table("documents")
    model = language.learn(docs.where(fold("doc_id", 3) != 1))
    return language.language_spans(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def pseudonym_key() -> bytes:
    """The secret in the variable PSEUDONYM_KEY, or a new one, whose pseudonyms hold for one run only."""
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal numbers, dates and addresses replaced, and where they were."""
    docs = Warehouse(spark, root).table("documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(), found_col="found")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a ten-word run shared with a benchmark item."""
    tables = Warehouse(spark, root)
    found = decontaminate.contamination(tables.table("documents"), tables.table("benchmark"), window_words=10)
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end_word"] - r["first_word"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, each with its place in sequences of 4096 tokens."""
    return pack_documents(Warehouse(spark, root).table("documents"))


def pack_documents(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """``docs`` packed for training; the vocabulary is found by the variable TOKENIZER_DIR.

    ``with_ids`` adds each piece's token ids.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, path, capacity=4096, end_id=1, with_ids=with_ids), capacity=4096)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the site rules, else by the URL vocabulary."""
    return url_filter.judge_urls(Warehouse(spark, root).table("pages"), SITE_RULES)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model that learns from four fifths of the labels."""
    tables = Warehouse(spark, root)
    docs = tables.table("documents")
    model = quality.fit(docs, tables.table("labels").where(fold("doc_id", 5) != 0))
    return quality.scores(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Keep or drop every document by the default thresholds, with the counts behind the verdict."""
    return quality_rules.judge(Warehouse(spark, root).table("documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document; both are found by the variable TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(Warehouse(spark, root).table("documents"),
                                     os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
