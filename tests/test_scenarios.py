"""Multi-run behaviour of the load and the model run, on the golden records."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tests.test_golden import RECORDS, _pages
from trialstar.operators.incremental import mark_of
from trialstar.plans import loading, marts, model
from trialstar.sources import schemas, storage
from trialstar.sources.tables import RUNNING, MartStore, StagingStore

DAY = date(2025, 10, 8)
T1 = datetime(2025, 10, 8, 6, 0, tzinfo=timezone.utc)
T2 = datetime(2025, 10, 9, 6, 0, tzinfo=timezone.utc)
T3 = datetime(2025, 10, 10, 6, 0, tzinfo=timezone.utc)


def _counts(store: MartStore) -> dict[str, int]:
    return {n: df.count() for n, df in model.mart_tables(store).items()}


def test_reloads_failed_batches_and_changes(spark):
    import json

    root = storage.new_work_dir(spark, "scenario")
    stage = StagingStore(spark, f"{root}/staging")
    pages = _pages(spark, as_text=False)
    loading.transform_and_load(pages, DAY, 1, T1, stage)
    mart = MartStore(spark, f"{root}/marts")
    model.build_marts(mart, stage.staging(), DAY, T1)
    first = _counts(mart)

    # The same records in a later batch: staging doubles, marts keep their row counts.
    loading.transform_and_load(pages, DAY, 2, T2, stage)
    assert stage.own("studies").count() == 6
    model.build_marts(mart, stage.staging(), date(2025, 10, 9), T2)
    assert _counts(mart) == first
    assert mark_of(mart.read("fact_study_site")) == T2.replace(tzinfo=None)

    # A batch that stops after four of nine tables stays invisible.
    stage.record(3, "landed/broken", T3, None, RUNNING)
    for name in list(schemas.STAGING)[:4]:
        stage.write(name, stage.own(name).where(F.col("batch_id") == 2)
                    .withColumn("batch_id", F.lit(3)).withColumn("etl_created_at", F.lit(T3)))
    model.build_marts(mart, stage.staging(), date(2025, 10, 10), T3)
    assert _counts(mart) == first
    assert mark_of(mart.read("fact_study_site")) == T2.replace(tzinfo=None)

    # A later batch changes a status and drops a site: new status, the site link stays.
    changed = json.loads(json.dumps(RECORDS))
    changed[0]["statusModule"]["overallStatus"] = "SUSPENDED"
    locations = changed[0]["contactsLocationsModule"]["locations"]
    changed[0]["contactsLocationsModule"]["locations"] = locations[:1]
    newer = _pages(spark, as_text=False, records=changed)
    loading.transform_and_load(newer, DAY, 4, T3, stage)
    model.build_marts(mart, stage.staging(), date(2025, 10, 11), T3)
    dim = {r["nct_id"]: r["overall_status"] for r in mart.read("dim_studies").collect()}
    assert dim["NCT00000001"] == "SUSPENDED"
    assert _counts(mart)["fact_study_site"] == first["fact_study_site"]


def test_existing_empty_fact_loads_everything(spark):
    root = storage.new_work_dir(spark, "scenario-empty")
    stage = StagingStore(spark, f"{root}/staging")
    loading.transform_and_load(_pages(spark, as_text=True), DAY, 1, T1, stage)
    mart = MartStore(spark, f"{root}/marts")
    link = marts.LINKS["site"]
    empty = spark.createDataFrame([], schemas.STUDY_SITES)
    mart.table(link.fact).write(empty)
    out = model.load_fact(mart, stage.staging(), link)
    assert out.count() == 2
