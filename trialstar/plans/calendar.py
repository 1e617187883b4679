"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialstar.functions import date_key


def dim_date(spark: SparkSession, holidays: DataFrame, first: date, last: date,
             country: str) -> DataFrame:
    """One row per calendar date in ``[first, last]`` with ISO week and holiday flag.

    Dates come from a distributed ``range`` rather than one exploded array;
    ``day_of_week`` runs 1 = Monday to 7 = Sunday.  The holiday flag is a
    semi-join against the calendar rows of ``country`` (exact text), so
    repeated calendar rows change nothing.
    """
    n_days = (last - first).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date"))
    hol = (holidays.where(F.col("country") == country)
           .select(F.col("holiday_date").alias("full_date")).distinct()
           .withColumn("is_holiday", F.lit(True)))
    dow = F.weekday("full_date") + 1
    return days.join(hol, "full_date", "left").select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.cast("int").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.coalesce(F.col("is_holiday"), F.lit(False)).alias("is_holiday"),
    )
