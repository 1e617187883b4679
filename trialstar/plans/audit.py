"""Audits of the staging tables: loads, visibility, marks and key consistency."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.functions import surrogate_key
from trialstar.operators.incremental import incremental_filter
from trialstar.sources import schemas
from trialstar.sources.staging import committed, staging_table_name


def _union(parts: list[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def load_audit(tables: Mapping[str, DataFrame], batches: DataFrame) -> DataFrame:
    """Per staging table and batch: rows, distinct keys, duplicate rows, batch status.

    Rows are told apart by key and a 64-bit hash of all columns, so long texts
    are read but never shuffled.  The hash skips NULLs, hence the flags beside the values.
    """
    parts = []
    for name, df in tables.items():
        cols = schemas.staged(schemas.STAGING[name]).fieldNames()
        key = cols[0]
        row = F.xxhash64(*cols, *[F.isnull(c) for c in cols]).alias("_row")
        grouped = df.groupBy("batch_id", key, row).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.groupBy("batch_id").agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count_distinct(key).alias("n_keys"),
            F.count(F.lit(1)).alias("_distinct"),
        ).select(F.lit(staging_table_name(name)).alias("table_name"), "batch_id", "n_rows",
                 "n_keys", (F.col("n_rows") - F.col("_distinct")).alias("n_duplicates")))
    return _union(parts).join(batches.select("batch_id", "status"), "batch_id", "left").select(
        "table_name", "batch_id", "n_rows", "n_keys", "n_duplicates", "status")


def committed_batches(tables: Mapping[str, DataFrame], batches: DataFrame) -> DataFrame:
    """Per staging table and visible (committed) batch: its rows there."""
    return _union([
        committed(df, batches).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(staging_table_name(name)).alias("table_name"), "batch_id", "n_rows")
        for name, df in tables.items()
    ])


def high_water_marks(tables: Mapping[str, DataFrame], batches: DataFrame) -> DataFrame:
    """Per staging table: the greatest committed load time and the committed row count."""
    return _union([
        committed(df, batches).agg(
            F.max("etl_created_at").alias("high_water_mark"),
            F.count(F.lit(1)).alias("n_committed_rows"),
        ).select(F.lit(staging_table_name(name)).alias("table_name"), "high_water_mark",
                 "n_committed_rows")
        for name, df in tables.items()
    ])


def rows_after_mark(staging: DataFrame, batches: DataFrame, mark: datetime | None) -> DataFrame:
    """Committed staging rows stamped strictly after ``mark`` (all when it is None)."""
    return incremental_filter(committed(staging, batches), mark)


# The key of each staging table, recomputed from the row's own values.
EXPECTED_KEYS = {
    "studies": ("study_key", lambda: surrogate_key("nct_id")),
    "sponsors": ("sponsor_key", lambda: surrogate_key("sponsor_name")),
    "conditions": ("condition_key", lambda: surrogate_key("condition_name")),
    "interventions": ("intervention_key",
                      lambda: surrogate_key("intervention_type", "intervention_name")),
    "sites": ("site_key", lambda: surrogate_key("facility_name", "city", "country")),
    "study_sponsors": ("study_sponsor_key", lambda: surrogate_key(
        "study_key", "sponsor_key", F.when(F.col("is_lead"), "lead").otherwise("collab"))),
    "study_conditions": ("study_condition_key",
                         lambda: surrogate_key("study_key", "condition_key")),
    "study_interventions": ("study_intervention_key",
                            lambda: surrogate_key("study_key", "intervention_key")),
    "study_sites": ("study_site_key", lambda: surrogate_key("study_key", "site_key")),
}


def key_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct stored keys that differ from the key recomputed from the row."""
    parts = []
    for name, df in tables.items():
        stored, expected = EXPECTED_KEYS[name]
        parts.append(
            df.select(F.lit(staging_table_name(name)).alias("table_name"),
                      F.col(stored).alias("stored_key"), expected().alias("expected_key"))
            .where(~F.col("stored_key").eqNullSafe(F.col("expected_key")))
        )
    return _union(parts).distinct()
