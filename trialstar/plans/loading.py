"""Loading a day of landed records: compaction and the all-or-nothing staging load.

A load is one batch: the day's landed records are decoded once, normalized
into the nine staging tables, written under the batch id and only then
recorded as complete in the load log.  Readers keep to complete batches, so
they never see part of a load; a rerun of the batch replaces its rows.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.plans import normalize
from trialstar.sources.tables import (
    COMMITTED,
    FAILED,
    RUNNING,
    StagingStore,
    overwrite_partition,
)


def day_rows(pages: DataFrame, day: date) -> DataFrame:
    """Landed rows of one ingest date (a partition filter on date-partitioned shards)."""
    return pages.where(F.col("ingest_date") == F.lit(day).cast("date"))


def compact(pages: DataFrame, day: date, out: str) -> int:
    """Rewrite one ingest date's landed shards as a few large Parquet files.

    The rows are rebalanced into partitions of the session's advisory size,
    however many shards and cores there are.  Returns the row count read back
    from the compacted folder.
    """
    day_rows(pages, day).hint("rebalance").write.mode("overwrite").parquet(out)
    return pages.sparkSession.read.parquet(out).count()


def _check_run_time(store: StagingStore, batch_id: int, run_ts: datetime) -> None:
    """Refuse a load stamp at or before a committed one of another batch.

    Facts load incrementally by load stamp, so a batch stamped at or before
    their mark would never reach them.
    """
    if store.loaded_at_or_after(run_ts, excluding=batch_id):
        raise ValueError(f"run timestamp {run_ts} is not after the last committed load "
                         f"{store.last_load_time(excluding=batch_id)}")


def transform_and_load(pages: DataFrame, day: date, batch_id: int, run_ts: datetime,
                       store: StagingStore, quarantine: str | None = None,
                       source_folder: str | None = None) -> DataFrame:
    """Normalize one ingest date into the nine staging tables as batch ``batch_id``.

    Steps: check that ``run_ts`` is later than every committed load of
    another batch (so incremental facts will take the batch); log the batch
    as running; decode the day's records once (kept
    for the nine writes); write the nine tables, entities before links,
    each replacing only this batch's partition; quarantine the rejected
    records under the batch id; log the batch complete.  A failure logs the
    batch as failed and re-raises, and readers keep ignoring it.  Returns,
    per table, the rows stored in the batch.
    """
    spark = pages.sparkSession
    _check_run_time(store, batch_id, run_ts)
    source = source_folder or f"landed/{day.isoformat()}"
    attempts = store.attempts(batch_id) + 1
    started = datetime.now(timezone.utc)
    store.record(batch_id, source, started, None, RUNNING, attempts)
    rows = day_rows(pages, day)
    decoded = normalize.decode(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_batch(normalize.normalize(decoded, run_ts), batch_id)
        if quarantine is not None:
            overwrite_partition(normalize.reject_records(rows), quarantine, batch_id)
    except Exception:
        store.record(batch_id, source, started, None, FAILED, attempts)
        raise
    finally:
        decoded.unpersist()
    store.record(batch_id, source, started, datetime.now(timezone.utc), COMMITTED, attempts)
    return spark.createDataFrame(store.batch_counts(batch_id).collect(),
                                 "table_name STRING, batch_id BIGINT, rows_loaded BIGINT")
