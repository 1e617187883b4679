"""Incremental loading: high-water marks, delta selection and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialstar.operators.dedup import latest_wins

LOAD_TIME = "etl_created_at"


def high_water_mark(df: DataFrame, column: str = LOAD_TIME) -> Column:
    """Aggregate expression for a table's mark: its greatest load time."""
    return F.max(column)


def mark_of(df: DataFrame | None, column: str = LOAD_TIME) -> datetime | None:
    """The mark of an existing target as a value; NULL for a missing or empty one."""
    if df is None:
        return None
    return df.agg(F.max(column).alias("m")).first()["m"]


def incremental_filter(df: DataFrame, mark: datetime | Column | None,
                       column: str = LOAD_TIME) -> DataFrame:
    """Rows stamped strictly after ``mark``; every row when there is no mark."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else F.lit(mark).cast("timestamp")
    return df.where(m.isNull() | (F.col(column) > m))


def latest_delta(delta: DataFrame, key: str, columns: Sequence[str],
                 order: Sequence[str] = (LOAD_TIME, "batch_id")) -> DataFrame:
    """The delta reduced to one row per key: the latest load, ties to the greater batch."""
    return latest_wins(delta, [key], order, list(columns))


def keyed_upsert(target: DataFrame | None, delta: DataFrame,
                 key: str | Sequence[str]) -> DataFrame:
    """Delta keys replace target rows; other target rows stay; nothing is deleted.

    Keys match null-safely, so a NULL key part is a key like any other.
    Columns the delta adds are appended, NULL in rows kept from the target;
    columns only the target has stay, NULL in delta rows; a column both have
    keeps the target's type.  The delta must hold one row per key.  Applying
    the same delta twice gives the same table.
    """
    if target is None:
        return delta
    keys = [key] if isinstance(key, str) else list(key)
    types = dict(target.dtypes)
    delta = delta.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in delta.columns])
    delta_keys = delta.select(*[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(delta_keys[f"_d_{k}"])
        cond = c if cond is None else cond & c
    kept = target.join(delta_keys, cond, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)
