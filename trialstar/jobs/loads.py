"""Jobs that write: the staging load, the model run, the quality report and the daily run.

Each job writes into a folder of its own: ``out`` when given, else a fresh
folder under the session's shared ``spark.checkpoint.dir``.  The warehouse
folder passed as ``root`` is only read: its staging tables and load log are
the history a new batch is added to.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.jobs.params import NEW_BATCH_ID, RUN_DATE, RUN_TS
from trialstar.operators import quality as q
from trialstar.operators.incremental import incremental_filter, latest_delta
from trialstar.plans import loading, marts, model, repair, replay, variants
from trialstar.plans.quality import RULES
from trialstar.sources import storage
from trialstar.sources.staging import committed
from trialstar.sources.tables import MartStore, StagingStore, VersionedTable
from trialstar.sources.warehouse import Warehouse

STAGES = ("extract", "load", "model")
UPSERT_MARK = datetime(2025, 10, 5, tzinfo=timezone.utc)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or storage.new_work_dir(spark, name)).rstrip("/")


def transform_and_load(spark: SparkSession, root: str, day: date = RUN_DATE,
                       batch_id: int = NEW_BATCH_ID, run_ts: datetime = RUN_TS,
                       out: str | None = None) -> DataFrame:
    """Load one ingest date of ``root``'s landed records as a new staging batch.

    Returns rows stored per staging table in the batch.
    """
    wh = Warehouse(spark, root)
    folder = _out(spark, out, "staging")
    store = StagingStore(spark, folder, base=wh)
    return loading.transform_and_load(wh.registry(), day, batch_id, run_ts, store,
                                      quarantine=f"{folder}/rejected_records")


def compact_shards(spark: SparkSession, root: str, day: date = RUN_DATE,
                   out: str | None = None) -> DataFrame:
    """Compact one ingest date's landed shards into a few large files; the compacted rows.

    Every landed row is kept, copies included.
    """
    folder = f"{_out(spark, out, 'compacted')}/{day.isoformat()}"
    wh = Warehouse(spark, root)
    loading.compact(wh.registry(), day, folder)
    return spark.read.schema(wh.registry().schema).parquet(folder)


def build_marts(spark: SparkSession, root: str, snapshot_date: date = RUN_DATE,
                run_ts: datetime = RUN_TS, out: str | None = None) -> DataFrame:
    """Model run over ``root``'s committed staging into empty marts; the snapshot rows written."""
    store = MartStore(spark, _out(spark, out, "marts"))
    return model.build_marts(store, Warehouse(spark, root).staging, snapshot_date, run_ts)


def run_quality_checks(spark: SparkSession, root: str, run_ts: datetime = RUN_TS,
                       out: str | None = None) -> DataFrame:
    """Build the marts, run every declared check on them and write the report table.

    One row per rule with its failure count (0 for a pass), read back from
    the written report.
    """
    folder = _out(spark, out, "quality")
    store = MartStore(spark, f"{folder}/marts")
    model.build_marts(store, Warehouse(spark, root).staging, RUN_DATE, run_ts)
    report = q.quality_report(spark, model.mart_tables(store), RULES)
    path = f"{folder}/quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("model", "check", "column_name", "failures")


def daily_etl_run(spark: SparkSession, root: str, stages: Iterable[str] = STAGES,
                  day: date = RUN_DATE, batch_id: int = NEW_BATCH_ID,
                  run_ts: datetime = RUN_TS, out: str | None = None) -> DataFrame:
    """A day's run of the chosen stages, always in the order extract, load, model.

    extract compacts the day's landed shards; load adds the day as batch
    ``batch_id`` to staging (reading the compacted files when extract ran)
    and commits it; model builds the marts from staging including that batch.
    Returns one row per stage run with the rows it wrote.  Choosing no
    stage (or an unknown one) is an error raised before anything is read.
    """
    chosen = set(stages)
    unknown = chosen - set(STAGES)
    if not chosen or unknown:
        raise ValueError(f"choose one or more of {STAGES}; got {sorted(chosen) or 'none'}")
    wh = Warehouse(spark, root)
    folder = _out(spark, out, "daily")
    compacted = f"{folder}/compacted/{day.isoformat()}"
    store = StagingStore(spark, f"{folder}/staging", base=wh)
    counts: list[tuple[str, int]] = []
    if "extract" in chosen:
        counts.append(("extract", loading.compact(wh.registry(), day, compacted)))
    if "load" in chosen:
        pages = wh.registry()
        if "extract" in chosen:
            pages = spark.read.schema(pages.schema).parquet(compacted)
        loaded = loading.transform_and_load(pages, day, batch_id, run_ts, store,
                                            quarantine=f"{folder}/rejected_records",
                                            source_folder=compacted)
        counts.append(("load", int(loaded.agg(F.sum("rows_loaded")).first()[0] or 0)))
    if "model" in chosen:
        written = model.build_marts(MartStore(spark, f"{folder}/marts"), store.staging(), day,
                                    run_ts)
        counts.append(("model", written.count()))
    return spark.createDataFrame(counts, "stage STRING, rows_out BIGINT")


def _split_at_mark(spark: SparkSession, root: str, mark: datetime) -> tuple[DataFrame, DataFrame]:
    """fact_study_site as loaded up to ``mark``, and the committed delta after it."""
    s = Warehouse(spark, root).staging
    link = marts.LINKS["site"]
    rows = committed(s.tables[link.staging], s.batches)
    m = F.lit(mark).cast("timestamp")
    target = latest_delta(rows.where(F.col("etl_created_at") <= m), link.key, link.columns)
    delta_rows = incremental_filter(rows, mark)
    return target, delta_rows


def keyed_upsert(spark: SparkSession, root: str, mark: datetime = UPSERT_MARK,
                 out: str | None = None) -> DataFrame:
    """Upsert the study-site links loaded after ``mark`` into the fact as loaded before it.

    The delta is applied twice, as a retried run would; the stored result
    equals the fact over all committed rows.
    """
    link = marts.LINKS["site"]
    target, rows = _split_at_mark(spark, root, mark)
    delta = latest_delta(rows, link.key, link.columns)
    table = VersionedTable(spark, f"{_out(spark, out, 'upsert')}/{link.fact}")
    table.write(target)
    table.upsert(delta, link.key)
    return table.upsert(delta, link.key).select(*link.columns)


def append_new_columns(spark: SparkSession, root: str, mark: datetime = UPSERT_MARK,
                       out: str | None = None) -> DataFrame:
    """Upsert a delta that also carries ``batch_id``, which the stored fact lacks.

    The column is added to the table: the delta rows' batch, NULL in the
    rows kept from before.
    """
    link = marts.LINKS["site"]
    target, rows = _split_at_mark(spark, root, mark)
    delta = latest_delta(rows, link.key, [*link.columns, "batch_id"])
    table = VersionedTable(spark, f"{_out(spark, out, 'upsert')}/{link.fact}")
    table.write(target)
    return table.upsert(delta, link.key).select(*link.columns, "batch_id")


def merge_name_variants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the link facts with one key for all spellings of a name; every entity with its canonical one."""
    s = Warehouse(spark, root).staging
    return variants.merge_name_variants(s, s.entities(), _out(spark, out, "merged-names"))


def replay_landed_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild staging and marts from the landed records alone, a batch per ingest date; the studies found.

    Give the ``out`` of a stopped replay to go on with it.
    """
    folder = _out(spark, out, "replay")
    return replay.replay(Warehouse(spark, root).registry(), StagingStore(spark, f"{folder}/staging"),
                         MartStore(spark, f"{folder}/marts"), f"{folder}/rejected_records")


def restore_missing_parents(spark: SparkSession, root: str, batch_id: int = NEW_BATCH_ID, run_ts: datetime = RUN_TS,
                            out: str | None = None) -> DataFrame:
    """Add a staging batch with the parents that links lack and the landed records hold; all that were missing."""
    wh = Warehouse(spark, root)
    store = StagingStore(spark, _out(spark, out, "repair"), base=wh)
    return repair.restore_missing_parents(wh.registry(), store, batch_id, run_ts)
