"""Parsers for the registry's free-text fields (ages, partial dates, durations)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialstar.functions._util import as_col

# First whitespace-separated token, when it is an optional sign and ASCII digits.
# \z rather than $: Java's $ also matches before a trailing newline.
_AGE_TOKEN = r"^\s*([+-]?[0-9]+)(?:\s|\z)"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DURATION = r"^([0-9]+) +(day|week|month|year)s?\z"

# Days per unit of a target duration.
DURATION_UNIT_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def age_years(text: Column | str) -> Column:
    """``'18 Years'`` -> 18 and ``'6 Months'`` -> 6 (the unit is ignored).

    NULL for NULL, empty, ``N/A``, decimals such as ``1.5 Years`` and glued
    tokens such as ``18Years``.
    """
    token = F.regexp_extract(as_col(text), _AGE_TOKEN, 1)
    return F.when(token != "", token.try_cast("int"))


def month_start(text: Column | str) -> Column:
    """``'2020-03'`` -> 2020-03-01. Anything else, full dates included, is NULL."""
    t = as_col(text)
    return F.when(t.rlike(_YEAR_MONTH), F.concat(t, F.lit("-01")).try_cast("date"))


def iso_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text read as a date; NULL when it does not parse."""
    t = as_col(text)
    return F.when(t.rlike(_ISO_DAY), t.try_cast("date"))


def duration_days(text: Column | str) -> Column:
    """``'12 Months'`` -> 360; units day, week, month, year, singular or plural.

    The text is trimmed and matched case-insensitively; anything else is NULL,
    and so is a duration beyond the integer range.
    """
    t = F.lower(F.regexp_replace(as_col(text), r"^\s+|\s+\z", ""))
    number = F.regexp_extract(t, _DURATION, 1)
    unit = F.regexp_extract(t, _DURATION, 2)
    factor = F.lit(None).cast("int")
    for name, days in DURATION_UNIT_DAYS.items():
        factor = F.when(unit == name, F.lit(days)).otherwise(factor)
    return F.when(number != "", F.try_multiply(number.try_cast("int"), factor))


def integral_count(text: Column | str) -> Column:
    """A count written in JSON text (``120`` or ``120.0``) as BIGINT; else NULL."""
    t = F.trim(as_col(text))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)(\.0*)?$", 1)
    return F.when(whole != "", whole.try_cast("bigint"))
