"""Keyed deduplication that keeps whole rows.

Both operators aggregate a single struct per key with ``min``/``max``.  The
struct leads with the ordering columns, so the comparison picks the winning
row and carries its payload with it; whole rows are never blended from
different inputs.  Aggregation is partial (map-side) before the shuffle, so a
hot key -- a sponsor that leads a tenth of all studies -- sends one row per
map partition rather than all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
          values: Sequence[str], agg) -> DataFrame:
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(v).alias(v) for v in values if v not in keys],
    )
    picked = df.groupBy(*keys).agg(agg(packed).alias("_w"))
    extra_keys = [k for k in keys if k not in values]
    return picked.select(
        *extra_keys,
        *[F.col(v) if v in keys else F.col(f"_w.{v}").alias(v) for v in values],
    )


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is first by ``order``, taken whole.

    Output columns: the keys not listed in ``values``, then ``values`` in order.
    """
    return _pick(df, keys, order, values, F.min)


def latest_wins(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is last by ``order``, taken whole."""
    return _pick(df, keys, order, values, F.max)
