"""Rebuild a warehouse from its landed records, one staging batch per ingest date.

Landed records are all that a warehouse needs: normalized day by day in date order, they
give the staging batches that daily loads would have written.  Days are independent until the marts are
built, so many of them are normalized in one pass, each as if it were alone, and
written to partitions of their own.  The load log marks a day complete last; a replay
that was stopped goes on with the days that are not marked.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from itertools import batched

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.plans import model, normalize
from trialstar.sources.staging import COMMITTED
from trialstar.sources.tables import RUNNING, MartStore, StagingStore, overwrite_partitions

#: Ingest dates that are normalized in one pass and committed together.
DAYS_AT_ONCE = 31
#: A day is loaded so long after its midnight, the next morning.
LOAD_DELAY = timedelta(hours=30)


def batch_of(day: date) -> int:
    """A day's batch id, ``yyyymmdd``."""
    return int(day.strftime("%Y%m%d"))


def load_time(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + LOAD_DELAY


def days_to_load(pages: DataFrame, store: StagingStore) -> list[date]:
    """Ingest dates without a complete batch, in order; there is one a day, however many records land."""
    done = {r.batch_id for r in store.batches().where(F.col("status") == COMMITTED).select("batch_id").collect()}
    days = pages.select("ingest_date").where("ingest_date is not null").distinct().collect()
    return sorted(r.ingest_date for r in days if batch_of(r.ingest_date) not in done)


def load_days(pages: DataFrame, days: tuple[date, ...], store: StagingStore, quarantine: str) -> None:
    """Write the staging batches and rejected records of ``days`` and mark them complete."""
    started = datetime.now(timezone.utc)
    log = lambda ended, status: store.record_all(
        [(batch_of(d), f"landed/{d.isoformat()}", started, ended, status, 1) for d in days])
    log(None, RUNNING)
    rows = pages.where(F.col("ingest_date").isin(*days))
    batch = F.date_format("ingest_date", "yyyyMMdd").cast("bigint").alias("batch_id")
    midnight = F.unix_date("ingest_date") * F.lit(86_400).cast("bigint")
    stamp = F.timestamp_seconds(midnight + int(LOAD_DELAY.total_seconds()))
    decoded = normalize.decode(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, table in normalize.normalize(decoded, stamp, ["ingest_date"]).items():
            store.write(name, table.withColumn("batch_id", batch).hint("rebalance", "batch_id"))
        rejected = normalize.reject_records(rows).withColumn("batch_id", batch)
        overwrite_partitions(rejected.hint("rebalance", "batch_id"), "batch_id", quarantine)
    finally:
        decoded.unpersist()
    log(datetime.now(timezone.utc), COMMITTED)


def replay(pages: DataFrame, store: StagingStore, marts: MartStore, quarantine: str) -> DataFrame:
    """Load all missing days, build the marts as of the last day and list the studies in them.

    One row per study of the dimension, with its counts in the last snapshot, the number of days
    that loaded it and the last of them.
    """
    for days in batched(days_to_load(pages, store), DAYS_AT_ONCE, strict=False):
        load_days(pages, days, store, quarantine)
    staging = store.staging()
    last = staging.batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        raise ValueError("no landed record has an ingest date")
    day = datetime.strptime(str(last), "%Y%m%d").date()
    model.build_marts(marts, staging, day, load_time(day))
    loads = staging.tables["studies"].groupBy("study_key").agg(
        F.count_distinct("batch_id").alias("n_loads"),
        F.to_date(F.max("batch_id").cast("string"), "yyyyMMdd").alias("last_loaded"))
    counts = marts.snapshot.read_date(last).select("study_key", *[f"num_{x}" for x in (
        "sponsors", "conditions", "interventions", "sites")])
    studies = marts.read("dim_studies").select("study_key", "nct_id", "overall_status", "enrollment_count", "is_active")
    return studies.join(counts, "study_key").join(loads, "study_key")
