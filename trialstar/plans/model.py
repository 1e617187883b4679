"""A model run: rebuild the dimensions, upsert the link facts, add the day's snapshot.

Everything is read from committed staging batches.  Dimensions are small
relative to staging and are rebuilt whole each run.  Facts grow with every
load, so they are loaded incrementally: only committed link rows stamped
after the fact's high-water mark are read, reduced to the latest row per
link key and merged into the stored fact by key.  A batch that was loaded
again since the last model run may lie before the mark and may have lost rows,
so the facts are then built anew from all committed rows.  The snapshot gets the run
date's rows only when that date is later than every stored one, so reruns
and backdated runs add nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.operators.incremental import LOAD_TIME, incremental_filter, latest_delta
from trialstar.plans import marts
from trialstar.sources import storage
from trialstar.sources.staging import COMMITTED, committed
from trialstar.sources.tables import MartStore

DIMENSIONS = ("dim_studies", "dim_sponsors", "dim_conditions", "dim_interventions", "dim_sites")


def fact_delta(staging: marts.Staging, link: marts.Link, mark: datetime | None) -> DataFrame:
    """Committed link rows after ``mark``, one per link key (latest load, then greater batch)."""
    rows = incremental_filter(committed(staging.tables[link.staging], staging.batches), mark)
    return latest_delta(rows, link.key, link.columns)


def load_fact(store: MartStore, staging: marts.Staging, link: marts.Link) -> DataFrame:
    """Upsert one link fact from the rows loaded since its mark; unchanged when there are none."""
    table = store.table(link.fact)
    delta = fact_delta(staging, link, table.greatest(LOAD_TIME))
    if table.parts() and delta.isEmpty():
        return table.read()
    return table.upsert(delta, link.key)


def _loaded_batches(staging: marts.Staging) -> DataFrame:
    """``(batch_id, attempts)`` of every committed batch, fixed as the load log has it now."""
    storage.ensure_checkpoint_root(staging.batches.sparkSession)
    return (staging.batches.where(F.col("status") == COMMITTED).groupBy("batch_id")
            .agg(F.max("attempts").alias("attempts")).checkpoint())


def _loaded_again(batches: DataFrame, known: DataFrame | None) -> bool:
    """Whether a batch was started more often than when it was last ``known``."""
    if known is None:
        return False
    before = known.withColumnRenamed("attempts", "before")
    return not batches.join(before, "batch_id").where("attempts > before").isEmpty()


def load_facts(store: MartStore, staging: marts.Staging) -> None:
    """Bring all link facts up to date, incrementally unless a batch was loaded again."""
    known = store.table("loaded_batches")
    batches = _loaded_batches(staging)
    again = _loaded_again(batches, known.read())
    for kind, link in marts.LINKS.items():
        if again:
            store.table(link.fact).write(staging.fact(kind))
        else:
            load_fact(store, staging, link)
    known.write(batches)


def snapshot_rows(store: MartStore, snapshot_date: date, run_ts: datetime) -> DataFrame:
    """The day's snapshot from the stored study dimension and link facts."""
    studies = store.read("dim_studies").select(*marts.SNAPSHOT_STUDY_COLUMNS)
    facts = {kind: store.read(link.fact) for kind, link in marts.LINKS.items()}
    return marts.study_snapshot(studies, facts, snapshot_date, run_ts)


def build_marts(store: MartStore, staging: marts.Staging, snapshot_date: date,
                run_ts: datetime) -> DataFrame:
    """Run the model and return the snapshot rows written for ``snapshot_date``.

    The result is empty when the snapshot already holds that date or a later one.
    """
    for name, df in staging.dimensions(run_ts).items():
        store.table(name).write(df)
    load_facts(store, staging)
    snap = store.snapshot
    day_key = int(snapshot_date.strftime("%Y%m%d"))
    if snap.append(snapshot_rows(store, snapshot_date, run_ts), day_key):
        return snap.read_date(day_key)
    return snap.read().where(F.lit(False))


def mart_tables(store: MartStore) -> dict[str, DataFrame]:
    """The nine stored marts by name (the snapshot is not among the checked models)."""
    names = list(DIMENSIONS) + [link.fact for link in marts.LINKS.values()]
    return {n: store.read(n) for n in names}


__all__ = ["DIMENSIONS", "build_marts", "fact_delta", "load_fact", "load_facts", "mart_tables", "snapshot_rows"]
