"""Damaged input, reruns and exact answers on small tables made up for the test."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trialstar.functions.parsing import duration_days
from trialstar.jobs import marts as mart_jobs
from trialstar.operators.graph import connected_components
from trialstar.plans import analytics, loading, marts, model
from trialstar.sources import pages, schemas, storage
from trialstar.sources.registry import json_is_object, json_is_valid
from trialstar.sources.tables import MartStore, StagingStore
from trialstar.sources.warehouse import Warehouse

PAGE = '{"studies": [{"protocolSection": {"identificationModule": {"nctId": "NCT%s"}}}]}'


def _write_page(root, number, text):
    folder = f"{root.removeprefix('file:')}/2025-10-01/run1"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{number}.json", "w") as file:
        file.write(text)


def test_a_half_written_page_stops_the_run_and_lands_after_its_repair(spark):
    root, out, checkpoint = (storage.new_work_dir(spark, n) for n in ("files", "landed", "ingest"))
    _write_page(root, 1, PAGE % 1)
    _write_page(root, 2, (PAGE % 2)[:-9])
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        pages.land_pages(spark, root, storage.new_work_dir(spark, "landed"))
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE"):
        pages.ingest_pages(spark, root, out, checkpoint)
    _write_page(root, 2, PAGE % 2)
    pages.ingest_pages(spark, root, out, checkpoint)
    landed = pages.landed_summary(pages.read_landed(spark, out))
    assert sorted(r.nct_id for r in landed.collect()) == ["NCT1", "NCT2"]


def test_json_text_is_judged_as_a_whole(spark):
    kinds = {'{"a": 1}': (True, True), " {} \n": (True, True), "[1]": (True, False), "null": (True, False),
             "1": (True, False), '"x"': (True, False), '{"a": 1} junk': (False, False), "{}{}": (False, False),
             "{},{}": (False, False), "[] x": (False, False), "": (False, False), "{": (False, False),
             '[{"a":1,"a":2}]': (True, False), None: (False, False)}
    texts = spark.createDataFrame([(t,) for t in kinds], "t string")
    got = texts.select("t", json_is_valid("t"), F.coalesce(json_is_object("t"), F.lit(False))).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == kinds


def test_components_of_a_chain_a_star_and_a_lone_vertex(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    found = connected_components(spark.createDataFrame([(i,) for i in [*range(301), *range(1000, 1100), 5000]], "id long"),
                                 spark.createDataFrame(edges, "src long, dst long"))
    want = {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1100)} | {5000: 5000}
    assert {r.id: r.component for r in found.collect()} == want


def test_distinct_counts_and_quantiles_against_exact_ones(spark):
    countries = [f"c{i}" for i in range(400)]
    sites = spark.createDataFrame([(c, c) for c in countries], "site_key string, country string")
    site_links = spark.createDataFrame([(c, c) for c in countries], "site_key string, study_key string")
    conditions = spark.createDataFrame([(c, f"{c}-{i}") for c in countries for i in range(15)] + [("c0", None)],
                                       "study_key string, condition_key string")
    got = analytics.approx_distinct_conditions_by_country(sites, site_links, conditions).collect()
    assert len(got) == 400 and all(abs(r.approx_conditions - 15) <= 0.75 for r in got)
    studies = spark.createDataFrame([("a", i) for i in range(1, 1001)] + [("a", None), ("b", 7)],
                                    "study_type string, enrollment_count long")
    found = {r.study_type: tuple(r)[1:] for r in analytics.enrollment_quantiles(studies).collect()}
    assert found == {"a": (1000, 500, 900, 990), "b": (1, 7, 7, 7)}


def test_durations_beyond_the_integer_range_are_null(spark):
    texts = spark.createDataFrame([("9999999 Years",), ("2 Weeks",), ("99999999999 Days",)], "t string")
    assert [r[0] for r in texts.select(duration_days("t")).collect()] == [None, 14, None]


def test_compaction_turns_many_shards_into_few_files(spark):
    day = datetime(2025, 10, 1).date()
    folder, out = storage.new_work_dir(spark, "shards"), storage.new_work_dir(spark, "compacted")
    spark.range(300).select(F.lit(day).alias("ingest_date"), "id").repartition(300).write.parquet(folder)
    assert loading.compact(spark.read.parquet(folder), day, out) == 300
    assert sum(name.endswith(".parquet") for name in storage.list_files(spark, out)) <= 2


def _conditions(spark, *names):
    return spark.createDataFrame([(n, n, datetime(2025, 1, 1)) for n in names],
                                 "condition_key string, condition_name string, etl_created_at timestamp")


def test_a_retry_replaces_everything_that_its_batch_wrote(spark):
    base = Warehouse(spark, data_dir("sf0.001"))
    batch = base.staging_table("conditions").agg(F.max("batch_id")).first()[0]
    store = StagingStore(spark, storage.new_work_dir(spark, "retry"), base)
    others = base.staging_table("conditions").where(F.col("batch_id") != batch).count()
    store.write_batch({"conditions": _conditions(spark, "a", "b")}, batch)
    store.record(batch, "x", datetime(2025, 1, 1), datetime(2025, 1, 2), "SUCCESS", 2)
    assert store.read("conditions").count() == others + 2
    store.write_batch({}, batch)
    assert store.read("conditions").count() == others
    assert store.own("conditions").schema == schemas.staged(schemas.STAGING["conditions"])


def test_facts_loaded_in_two_steps_equal_their_definition(spark):
    root = data_dir("sf0.01")
    staging = Warehouse(spark, root).staging
    for kind, job in {"sponsor": mart_jobs.fact_study_sponsor, "site": mart_jobs.fact_study_site}.items():
        got, want = job(spark, root), staging.fact(kind)
        got = got.select(*want.columns)
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()
    store = MartStore(spark, storage.new_work_dir(spark, "fact"))
    model.load_fact(store, staging, marts.LINKS["site"])
    versions = store.table("fact_study_site").versions()
    model.load_fact(store, staging, marts.LINKS["site"])
    assert store.table("fact_study_site").versions() == versions


def test_a_batch_loaded_again_under_its_old_stamp_reaches_the_facts(spark):
    store = StagingStore(spark, storage.new_work_dir(spark, "again"))
    facts = MartStore(spark, storage.new_work_dir(spark, "again-marts"))
    stamp = datetime(2025, 1, 1)

    def load(batch, attempts, *keys):
        rows = spark.createDataFrame([(k, "s", k, stamp.replace(day=batch)) for k in keys],
                                     "study_condition_key string, study_key string, condition_key string, "
                                     "etl_created_at timestamp")
        store.write_batch({"study_conditions": rows}, batch)
        store.record(batch, "x", stamp, stamp, "SUCCESS", attempts)
        model.load_facts(facts, store.staging())
        return sorted(r.study_condition_key for r in facts.read("fact_study_condition").collect())

    assert load(1, 1, "a", "b") == ["a", "b"]
    assert load(2, 1, "c") == ["a", "b", "c"]
    assert load(1, 2, "a", "d") == ["a", "c", "d"]
    assert load(3, 1, "e") == ["a", "c", "d", "e"]
