"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialstar.functions._util import as_col


def surrogate_key(*parts: Column | str) -> Column:
    """First 16 hex characters of the MD5 of the non-NULL parts joined by ``|``.

    NULL parts are skipped (``concat_ws`` drops them) while empty strings are
    kept, and nothing is trimmed or case-folded, so ``(NULL, 'Lyon', 'France')``
    and ``('Lyon', NULL, 'France')`` share a key.
    """
    return F.substring(F.md5(F.concat_ws("|", *[as_col(p) for p in parts])), 1, 16)


def snapshot_key(snapshot_date: Column | str, study_key: Column | str) -> Column:
    """Full 32-character MD5 of ``yyyy-MM-dd|study_key``; NULL parts become ``''``."""
    day = F.coalesce(F.date_format(as_col(snapshot_date), "yyyy-MM-dd"), F.lit(""))
    return F.md5(F.concat(day, F.lit("|"), F.coalesce(as_col(study_key), F.lit(""))))
