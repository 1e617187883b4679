"""Change history: per-load snapshots, status transitions, batch diffs, stale reloads.

Committed batches are ordered by their load time, ties by batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialstar.functions import iso_date
from trialstar.plans.marts import COUNT_COLUMNS, LINKS, SNAPSHOT_STUDY_COLUMNS, Staging
from trialstar.functions import date_key, is_active, snapshot_key
from trialstar.sources.staging import committed


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def load_cutoffs(staging: Staging) -> DataFrame:
    """One row per UTC load date: the last committed batch stamped that day.

    Columns: ``snapshot_date``, ``cut_ts`` and ``cut_batch``.  There is one
    row per day with a load, so the table stays small.
    """
    stamps = None
    for name in ["studies", *[link.staging for link in LINKS.values()]]:
        part = committed(staging.tables[name], staging.batches).select("etl_created_at", "batch_id")
        stamps = part if stamps is None else stamps.unionByName(part)
    last = (stamps.distinct()
            .groupBy(utc_date("etl_created_at").alias("snapshot_date"))
            .agg(F.max(F.struct("etl_created_at", "batch_id")).alias("b")))
    return last.select("snapshot_date", F.col("b.etl_created_at").alias("cut_ts"),
                       F.col("b.batch_id").alias("cut_batch"))


def _versions(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each committed row of a key with the load stamp of the row after it.

    The next stamp comes from ``lead`` over the key's rows in load order: one
    shuffle on the key.  Copies of a row carry the same stamp, so every copy
    but the last is replaced by its own copy and never current: copies need
    no separate deduplication.
    """
    w = Window.partitionBy(key).orderBy("etl_created_at", "batch_id")
    rows = rows.select(key, *[c for c in columns if c != key], "etl_created_at", "batch_id")
    return rows.withColumns({
        "next_ts": F.lead("etl_created_at").over(w),
        "next_batch": F.lead("batch_id").over(w),
    })


def _as_of(versions: DataFrame, cuts: DataFrame) -> DataFrame:
    """Each version paired with exactly the load dates it is current for.

    A version is current from its own load date (the cut of that date is the
    day's last load, so at or after the version) up to the day before the
    next version's load date.  Those days are generated per version and
    matched to the load dates by an equi-join with the cut table (one row per
    load date, broadcast), so every (key, date) pair is emitted once and the
    join's output is the snapshot history itself: no pairing of every
    version with every date, no range join.
    """
    # The last load date, a scalar subquery: the open end of each key's latest version.
    last_cut = cuts.agg(F.max("snapshot_date")).scalar()
    first = utc_date("etl_created_at")
    last = F.coalesce(F.date_sub(utc_date("next_ts"), 1), last_cut)
    days = F.when(last >= first, F.sequence(first, last))
    current = versions.select("*", F.explode(days).alias("snapshot_date"))
    return current.join(F.broadcast(cuts), "snapshot_date", "inner")


def _link_changes(versions: DataFrame, kind: str) -> DataFrame:
    """``(study_key, snapshot_date, <count>)``: how a study's links of one kind change on a date.

    A link adds one on the date it becomes current and takes one away on the date it ends.
    """
    first, last = utc_date("etl_created_at"), utc_date("next_ts")
    changes = F.array(F.struct(first.alias("snapshot_date"), F.lit(1).alias("change")),
                      F.struct(last.alias("snapshot_date"), F.lit(-1).alias("change")))
    return (versions.where(F.col("next_ts").isNull() | (last > first))
            .select("study_key", F.inline(changes)).where("snapshot_date is not null")
            .groupBy("study_key", "snapshot_date").agg(F.sum("change").alias(COUNT_COLUMNS[kind])))


def snapshot_history(staging: Staging) -> DataFrame:
    """One study snapshot per load date, as of the last committed batch of that date.

    Link counts are running sums of their changes, so a link costs two rows however many
    load dates it is current for.
    """
    cuts = load_cutoffs(staging)
    studies = _as_of(
        _versions(committed(staging.tables["studies"], staging.batches), "study_key",
                  SNAPSHOT_STUDY_COLUMNS), cuts)
    rows = studies.withColumn("_study", F.lit(True))
    for kind, link in LINKS.items():
        versions = _versions(committed(staging.tables[link.staging], staging.batches), link.key,
                             [link.key, "study_key"])
        rows = rows.unionByName(_link_changes(versions, kind), allowMissingColumns=True)
    so_far = Window.partitionBy("study_key").orderBy("snapshot_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumns({c: F.sum(c).over(so_far) for c in COUNT_COLUMNS.values()}).where("_study")
    day = F.col("snapshot_date")
    return counted.select(
        snapshot_key(day, F.col("study_key")).alias("snapshot_key"),
        date_key(day).alias("snapshot_date_key"),
        "study_key", "overall_status", "enrollment_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS.values()],
        is_active("overall_status").alias("is_active"),
        F.col("cut_ts").alias("created_at"),
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Status changes between consecutive snapshots of each study (NULL equals NULL)."""
    w = Window.partitionBy("study_key").orderBy("snapshot_date_key")
    prev = history.select(
        "study_key", "snapshot_date_key", "overall_status",
        F.lag("snapshot_date_key").over(w).alias("from_date_key"),
        F.lag("overall_status").over(w).alias("from_status"),
    )
    return prev.where(F.col("from_date_key").isNotNull()
                      & _null_safe_differs(F.col("from_status"), F.col("overall_status"))).select(
        "study_key", "from_date_key", F.col("snapshot_date_key").alias("to_date_key"),
        "from_status", F.col("overall_status").alias("to_status"),
    )


def status_durations(history: DataFrame) -> DataFrame:
    """Per study and status: snapshots in that status and the days spent in it.

    A snapshot's status holds until the study's next snapshot; the last
    snapshot adds no days.  The window and the aggregation share the
    partitioning on ``study_key``, so the history is shuffled once.
    """
    w = Window.partitionBy("study_key").orderBy("snapshot_date_key")
    day = F.to_date(F.col("snapshot_date_key").cast("string"), "yyyyMMdd")
    spans = history.select("study_key", "overall_status", day.alias("d"),
                           F.lead(day).over(w).alias("next_d"))
    return spans.groupBy("study_key", "overall_status").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.coalesce(F.sum(F.datediff("next_d", "d")), F.lit(0)).cast("bigint")
        .alias("days_in_status"),
        F.min("d").alias("first_seen"),
        F.max("d").alias("last_seen"),
    )


def batch_diff(stg_studies: DataFrame, batches: DataFrame) -> DataFrame:
    """Each committed study row classified against the study's previous committed version."""
    rows = (committed(stg_studies, batches)
            .select("batch_id", "study_key", "etl_created_at", "overall_status",
                    "enrollment_count", "source_last_updated_date")
            .dropDuplicates(["batch_id", "study_key"]))
    w = Window.partitionBy("study_key").orderBy("etl_created_at", "batch_id")
    tracked = ["overall_status", "enrollment_count", "source_last_updated_date"]
    prev = rows.select(
        "batch_id", "study_key", *tracked,
        F.lag(F.struct(*tracked)).over(w).alias("p"),
    )
    changed = None
    for c in tracked:
        d = _null_safe_differs(F.col(c), F.col(f"p.{c}"))
        changed = d if changed is None else (changed | d)
    change = F.when(F.col("p").isNull(), "new").when(changed, "changed").otherwise("unchanged")
    return prev.select("batch_id", "study_key", change.alias("change"))


def stale_reloads(stg_studies: DataFrame, batches: DataFrame) -> DataFrame:
    """Committed study rows older (by source update date) than one loaded earlier."""
    rows = committed(stg_studies, batches).select(
        "batch_id", "study_key", "etl_created_at",
        iso_date("source_last_updated_date").alias("update_date"),
    )
    earlier = (Window.partitionBy("study_key")
               .orderBy(F.unix_micros("etl_created_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("prior_update_date", F.max("update_date").over(earlier))
    return (flagged.where(F.col("update_date") < F.col("prior_update_date"))
            .select("batch_id", "study_key", "update_date", "prior_update_date")
            .dropDuplicates(["batch_id", "study_key"]))
