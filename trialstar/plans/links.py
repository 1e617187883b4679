"""Links that studies no longer list, and studies that compete for the same patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialstar.functions import is_active
from trialstar.plans.marts import LINKS, Staging, latest_committed
from trialstar.sources.staging import committed

LOAD = ("etl_created_at", "batch_id")
COMPETITION_COLUMNS = ["overall_status", "sex", "minimum_age_years", "maximum_age_years"]


def study_loads(staging: Staging) -> DataFrame:
    """``(study_key, etl_created_at, batch_id, next_load)``: each study's own committed loads.

    A batch is a load of every study that it names anywhere, as a study or in a
    link.  ``next_load`` is when the study was loaded next, NULL after its last load.
    """
    tables = [staging.tables["studies"], *(staging.tables[link.staging] for link in LINKS.values())]
    loads = reduce(DataFrame.unionByName, (t.select("study_key", *LOAD) for t in tables))
    following = Window.partitionBy("study_key").orderBy(*LOAD)
    return committed(loads, staging.batches).distinct().withColumn(
        "next_load", F.lead("etl_created_at").over(following))


def vanished_links(staging: Staging) -> DataFrame:
    """Rows of the four link facts whose link is missing from the latest load of its study.

    A fact row carries the last load that held its link, so the link is gone exactly if
    its study was loaded after that.
    """
    facts = []
    for kind, link in LINKS.items():
        rows = latest_committed(staging.tables[link.staging], staging.batches, link.key,
                                [link.key, "study_key", link.entity_key, *LOAD])
        facts.append(rows.select(F.lit(kind).alias("link_type"), F.col(link.key).alias("link_key"), "study_key",
                                 F.col(link.entity_key).alias("entity_key"), *LOAD))
    held = reduce(DataFrame.unionByName, facts)
    ended = study_loads(staging).where("next_load is not null")
    return held.join(ended, ["study_key", *LOAD]).select(
        "link_type", "link_key", "study_key", "entity_key", F.col("etl_created_at").alias("last_seen"),
        F.col("next_load").alias("gone_since"))


def _compatible(a: str, b: str) -> Column:
    """Neither study's youngest patient is too old for the other, and not one takes men and the other women."""
    ages = [F.coalesce(F.col(f"{x}.minimum_age_years") <= F.col(f"{y}.maximum_age_years"), F.lit(True))
            for x, y in ((a, b), (b, a))]
    sexes = F.concat_ws("/", F.coalesce(f"{a}.sex", F.lit("")), F.coalesce(f"{b}.sex", F.lit("")))
    return ages[0] & ages[1] & ~sexes.isin("MALE/FEMALE", "FEMALE/MALE")


def competing_studies(studies: DataFrame, conditions: DataFrame, sites: DataFrame, site_links: DataFrame
                      ) -> DataFrame:
    """Pairs of active studies that share a condition and a country and admit the same patients.

    ``studies`` holds ``COMPETITION_COLUMNS``, ``conditions`` and ``site_links`` are link facts and
    ``sites`` is the site dimension.

    Studies meet on condition and country together, so a condition that very many
    study is spread over its countries.  A pair with several common countries meets in each
    of them, and only the first one counts it: no pair is emitted twice for a condition.
    """
    active = studies.where(is_active("overall_status")).drop("overall_status")
    countries = site_links.join(sites.where("country is not null").select("site_key", "country"), "site_key").groupBy(
        "study_key").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    named = active.join(countries, "study_key").join(conditions.select("study_key", "condition_key").distinct(),
                                                     "study_key")
    meeting = named.select("*", F.explode("countries").alias("country"))
    a, b = meeting.alias("a"), meeting.alias("b")
    common = F.array_intersect("a.countries", "b.countries")
    met = a.join(b, (F.col("a.condition_key") == F.col("b.condition_key")) & (F.col("a.country") == F.col("b.country"))
                 & (F.col("a.study_key") < F.col("b.study_key")) & _compatible("a", "b")
                 & (F.array_min(common) == F.col("a.country")))
    return met.groupBy(F.col("a.study_key").alias("study_key_a"), F.col("b.study_key").alias("study_key_b")).agg(
        F.count(F.lit(1)).alias("n_conditions"), F.max(F.size(common)).cast("bigint").alias("n_countries"))
