"""Classifiers used by the study dimension and the snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialstar.functions._util import as_col

# Overall statuses that count as an active study.
ACTIVE_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")


def is_active(status: Column | str) -> Column:
    """True for the three active statuses, exact text; false otherwise, NULL too."""
    return F.coalesce(as_col(status).isin(*ACTIVE_STATUSES), F.lit(False))


def enrollment_category(count: Column | str) -> Column:
    """>= 1000 Large, >= 100 Medium, > 0 Small, else Unknown (NULL, 0, negative)."""
    c = as_col(count)
    return (
        F.when(c >= 1000, "Large")
        .when(c >= 100, "Medium")
        .when(c > 0, "Small")
        .otherwise("Unknown")
    )


def age_group(min_years: Column | str, max_years: Column | str) -> Column:
    """First match: min >= 65 Seniors, min >= 18 Adults, max < 18 Pediatric, else All Ages."""
    lo, hi = as_col(min_years), as_col(max_years)
    return (
        F.when(lo >= 65, "Seniors")
        .when(lo >= 18, "Adults")
        .when(hi < 18, "Pediatric")
        .otherwise("All Ages")
    )


def date_key(day: Column | str) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    return F.date_format(as_col(day), "yyyyMMdd").cast("int")
