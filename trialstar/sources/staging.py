"""Staging tables and their load log.

Staging is append-only: each load (batch) adds rows to the nine tables under
its ``batch_id``.  A load becomes visible to readers only once the load log
records it as ``SUCCESS``; failed or unrecorded batches stay invisible even
where their rows exist (a load is all nine tables or none).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.sources import schemas

COMMITTED = "SUCCESS"


def staging_table_name(name: str) -> str:
    """``studies`` -> ``stg_studies``."""
    return f"stg_{name}"


def read_staging(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A staging table (file or ``batch_id``-partitioned folder) with its declared schema."""
    return spark.read.schema(schemas.staged(schemas.STAGING[name])).parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOAD_BATCHES).parquet(path)


def committed_ids(batches: DataFrame) -> DataFrame:
    """Ids of the batches recorded as complete.

    The load log has one row per load, so it stays small whatever the data
    size; the planner broadcasts it by its measured size.
    """
    return batches.where(F.col("status") == COMMITTED).select("batch_id")


def committed(staging: DataFrame, batches: DataFrame) -> DataFrame:
    """Only the rows of batches recorded as complete."""
    return staging.join(committed_ids(batches), "batch_id", "left_semi").select(*staging.columns)
