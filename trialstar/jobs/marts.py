"""Jobs that build the dimensions, the link facts and the study snapshot."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.jobs.params import RUN_DATE, RUN_TS
from trialstar.plans import marts, model
from trialstar.sources import storage
from trialstar.sources.staging import committed
from trialstar.sources.tables import MartStore
from trialstar.sources.warehouse import Warehouse


def dim_studies(spark: SparkSession, root: str, run_ts: datetime = RUN_TS) -> DataFrame:
    return Warehouse(spark, root).staging.dim_studies(run_ts)


def dim_sponsors(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return marts.dim_sponsors(s.tables["sponsors"], s.batches)


def dim_conditions(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return marts.dim_conditions(s.tables["conditions"], s.batches)


def dim_interventions(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return marts.dim_interventions(s.tables["interventions"], s.batches)


def dim_sites(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return marts.dim_sites(s.tables["sites"], s.batches)


def site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return marts.site_coordinates(s.tables["sites"], s.batches)


def study_snapshot(spark: SparkSession, root: str, snapshot_date: date = RUN_DATE,
                   run_ts: datetime = RUN_TS) -> DataFrame:
    """Status, enrollment, activity and link counts of every study on one date."""
    return Warehouse(spark, root).staging.snapshot(snapshot_date, run_ts)


def child_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per study with any link: link counts in each of the four facts."""
    return marts.child_counts(Warehouse(spark, root).staging.facts())


def _load_fact(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A link fact as two loads leave it: all loads but the last, then what came after its mark.

    The second load reads only the rows stamped after the stored fact's latest
    one, and merges them by link key.
    """
    staging, link = Warehouse(spark, root).staging, marts.LINKS[kind]
    store = MartStore(spark, storage.new_work_dir(spark, link.fact))
    links = staging.tables[link.staging]
    last = committed(links, staging.batches).agg(F.max("etl_created_at")).first()[0]
    if last is not None:
        earlier = links.where(F.col("etl_created_at") < F.lit(last))
        model.load_fact(store, marts.Staging({**staging.tables, link.staging: earlier}, staging.batches), link)
    return model.load_fact(store, staging, link)


def fact_study_sponsor(spark: SparkSession, root: str) -> DataFrame:
    """Study-sponsor links with role flags: latest committed row per link key."""
    return _load_fact(spark, root, "sponsor")


def fact_study_condition(spark: SparkSession, root: str) -> DataFrame:
    return _load_fact(spark, root, "condition")


def fact_study_intervention(spark: SparkSession, root: str) -> DataFrame:
    return _load_fact(spark, root, "intervention")


def fact_study_site(spark: SparkSession, root: str) -> DataFrame:
    return _load_fact(spark, root, "site")
