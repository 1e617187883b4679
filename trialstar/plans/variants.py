"""Sponsors, conditions and interventions whose names are spelled in several ways, merged.

Names are equal here when only letter case, white space or the way accents are
encoded tells them apart.  Only composing accents needs Python, and only names beyond
ASCII go there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialstar.functions import surrogate_key
from trialstar.operators.dedup import latest_wins
from trialstar.plans.marts import LINKS, Staging, Link

#: Per kind: the name column, and the columns that variants must share exactly.
NAMES = {"sponsor": ("sponsor_name", []), "condition": ("condition_name", []),
         "intervention": ("intervention_name", ["intervention_type"])}


def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def plain_name(name: Column) -> Column:
    """A composed name in lower case, trimmed, with single spaces; Unicode white space counts."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def with_plain_name(rows: DataFrame, name_col: str) -> DataFrame:
    """``rows`` with ``plain_name``, by which variants are equal."""
    compose: Callable = F.pandas_udf(_composed, "string")
    is_ascii = F.coalesce(F.col(name_col).rlike(r"^\p{ASCII}*\z"), F.lit(True))
    simple = rows.where(is_ascii).withColumn("plain_name", plain_name(F.col(name_col)))
    other = rows.where(~is_ascii).withColumn("plain_name", plain_name(compose(name_col)))
    return simple.unionByName(other)


def name_variants(dimension: DataFrame, fact: DataFrame, kind: str) -> DataFrame:
    """One row per dimension row with its canonical variant, the one that most studies are linked to.

    Ties go to the smallest key.  ``n_studies`` counts the studies linked to any variant.
    """
    name, same = NAMES[kind]
    key = LINKS[kind].entity_key
    links = fact.select("study_key", key).distinct()
    used = links.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    rows = with_plain_name(dimension.select(key, name, *same), name).join(used, key, "left")
    group = [F.coalesce(c, F.lit("")).alias(f"g{i}") for i, c in enumerate(["plain_name", *same])]
    # NULL is a value of its own beside the empty text.
    rows = rows.select(key, name, "n", *group, *[F.col(c).isNull().alias(f"{c}_null") for c in same])
    groups = [c for c in rows.columns if c not in (key, name, "n")]
    first = F.min(F.struct((-F.coalesce("n", F.lit(0))).alias("rank"), F.col(key).alias("key"), F.col(name).alias("name")))
    merged = rows.join(rows.groupBy(*groups).agg(first.alias("first")), groups).select(
        key, F.col("first.key").alias("canonical_key"), F.col("first.name").alias("canonical_name"))
    studies = links.join(merged, key).select("canonical_key", "study_key").distinct().groupBy("canonical_key").agg(
        F.count(F.lit(1)).alias("n_studies"))
    return merged.join(studies, "canonical_key", "left").select(
        F.lit(kind).alias("entity"), F.col(key).alias("entity_key"), "canonical_key", "canonical_name",
        F.coalesce("n_studies", F.lit(0)).cast("bigint").alias("n_studies"))


def canonical_fact(fact: DataFrame, variants: DataFrame, link: Link) -> DataFrame:
    """The link fact with canonical entity keys, each link once; links to entities without a row stay."""
    chosen = variants.select(F.col("entity_key").alias(link.entity_key), "canonical_key")
    role = [F.when(F.col("is_lead"), "lead").otherwise("collab")] if "is_lead" in fact.columns else []
    moved = fact.join(chosen, link.entity_key, "left").withColumn(
        link.entity_key, F.coalesce("canonical_key", link.entity_key)).withColumn(
        link.key, surrogate_key("study_key", link.entity_key, *role))
    return latest_wins(moved, [link.key], ["etl_created_at"], link.columns)


def merge_name_variants(staging: Staging, dimensions: dict[str, DataFrame], out: str) -> DataFrame:
    """The variants of all three kinds, after writing the link facts with canonical keys under ``out``."""
    found = []
    for kind in NAMES:
        link, fact = LINKS[kind], staging.fact(kind)
        variants_path = f"{out}/variants/{kind}"
        name_variants(dimensions[link.dimension], fact, kind).write.parquet(variants_path)
        found.append(fact.sparkSession.read.parquet(variants_path))
        canonical_fact(fact, found[-1], link).write.parquet(f"{out}/{link.fact}")
    return reduce(DataFrame.unionByName, found)
