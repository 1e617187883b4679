"""Vanished links, merged names and competing studies on loads made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from trialstar.plans import links, variants
from trialstar.plans.marts import LINKS, Staging
from trialstar.sources import schemas, storage

LOADS = {1: datetime(2025, 10, 1), 2: datetime(2025, 10, 2), 3: datetime(2025, 10, 3), 4: datetime(2025, 10, 4)}


def _staging(spark, rows: dict[str, list[tuple]], failed=()) -> Staging:
    """Staging tables from ``(batch, *values)`` rows, whose values fill the first columns."""
    tables = {}
    for name, schema in schemas.STAGING.items():
        full = schemas.staged(schema)
        filled = [(*r[1:], *[None] * (len(full) - len(r) - 1), LOADS[r[0]], r[0]) for r in rows.get(name, [])]
        tables[name] = spark.createDataFrame(filled, full)
    log = [(b, "", t, t, "FAILED" if b in failed else "SUCCESS", 1) for b, t in LOADS.items()]
    return Staging(tables, spark.createDataFrame(log, schemas.LOAD_BATCHES))


def test_links_vanish_with_the_latest_load_of_their_own_study(spark):
    staging = _staging(spark, {
        "studies": [(1, "a"), (2, "a"), (3, "a"), (1, "b"), (4, "a"), (2, "c")],
        "study_sites": [
            (1, "gone", "a", "s1"), (1, "back", "a", "s2"), (3, "back", "a", "s2"), (3, "new", "a", "s3"),
            (1, "other", "b", "s1"), (1, "emptied", "c", "s1")],
    }, failed=[4])
    got = {r.link_key: (r.link_type, r.study_key, r.entity_key, r.last_seen, r.gone_since)
           for r in links.vanished_links(staging).collect()}
    assert got == {"gone": ("site", "a", "s1", LOADS[1], LOADS[2]), "emptied": ("site", "c", "s1", LOADS[1], LOADS[2])}


def test_every_link_is_written_once_under_the_canonical_name(spark):
    names = {"k1": "Café  Trials", "k2": "café trials ", "k3": "CAFÉ TRIALS", "k4": "Cafe Trials"}
    sponsored = [("a", "k2", True), ("b", "k2", True), ("a", "k1", True), ("a", "k3", False), ("c", "k4", True), ("d", "x", True)]
    staging = _staging(spark, {
        "sponsors": [(1, k, n) for k, n in names.items()],
        "study_sponsors": [(1, f"{s}{k}{lead}", s, k, lead, not lead) for s, k, lead in sponsored]})
    out = storage.new_work_dir(spark, "merged")
    got = {r.entity_key: (r.canonical_key, r.canonical_name, r.n_studies)
           for r in variants.merge_name_variants(staging, staging.entities(), out).collect()}
    assert got == {**{k: ("k2", names["k2"], 2) for k in ("k1", "k2", "k3")}, "k4": ("k4", "Cafe Trials", 1)}
    fact = spark.read.parquet(f"{out}/{LINKS['sponsor'].fact}")
    assert sorted((r.study_key, r.sponsor_key, r.is_lead) for r in fact.collect()) == [
        ("a", "k2", False), ("a", "k2", True), ("b", "k2", True), ("c", "k4", True), ("d", "x", True)]


def test_a_condition_of_very_many_studies_pairs_each_two_once(spark):
    n = 300
    studies = spark.range(n).select(F.format_string("s%03d", "id").alias("study_key"), F.lit("RECRUITING").alias("overall_status"),
                                    F.lit(None).cast("string").alias("sex"), F.lit(18).alias("minimum_age_years"),
                                    F.lit(None).cast("int").alias("maximum_age_years"))
    conditions = studies.select("study_key", F.lit("common").alias("condition_key"))
    sites = spark.createDataFrame([(f"p{i}", f"land {i % 5}") for i in range(10)], "site_key string, country string")
    site_links = studies.select("study_key").crossJoin(sites.select("site_key"))
    got = links.competing_studies(studies, conditions, sites, site_links)
    assert got.count() == n * (n - 1) // 2
    assert got.where("n_conditions != 1 or n_countries != 5").count() == 0
