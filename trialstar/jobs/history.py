"""History and audit jobs over the staging tables of a warehouse folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trialstar.plans import audit, history, links
from trialstar.sources.warehouse import Warehouse

DEFAULT_MARK = datetime(2025, 10, 5, tzinfo=timezone.utc)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_history(Warehouse(spark, root).staging)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.status_transitions(snapshot_history(spark, root))


def status_durations(spark: SparkSession, root: str) -> DataFrame:
    return history.status_durations(snapshot_history(spark, root))


def batch_diff(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return history.batch_diff(s.tables["studies"], s.batches)


def stale_reloads(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return history.stale_reloads(s.tables["studies"], s.batches)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return audit.load_audit(s.tables, s.batches)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return audit.committed_batches(s.tables, s.batches)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    s = Warehouse(spark, root).staging
    return audit.high_water_marks(s.tables, s.batches)


def incremental_filter(spark: SparkSession, root: str,
                       mark: datetime | None = DEFAULT_MARK) -> DataFrame:
    """Committed study-site links stamped after ``mark``."""
    s = Warehouse(spark, root).staging
    return audit.rows_after_mark(s.tables["study_sites"], s.batches, mark)


def key_consistency(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_consistency(Warehouse(spark, root).staging.tables)


def vanished_links(spark: SparkSession, root: str) -> DataFrame:
    """Links in the facts that the latest load of their study no longer lists."""
    return links.vanished_links(Warehouse(spark, root).staging)
