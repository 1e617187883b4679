"""Column expressions: surrogate keys, text parsers and classifiers.

Every function here returns a :class:`pyspark.sql.Column` built from built-in
Spark SQL functions, so it stays inside whole-stage code generation.
"""

from trialstar.functions.keys import snapshot_key, surrogate_key
from trialstar.functions.parsing import (
    age_years,
    duration_days,
    integral_count,
    iso_date,
    month_start,
)
from trialstar.functions.classify import (
    ACTIVE_STATUSES,
    age_group,
    date_key,
    enrollment_category,
    is_active,
)
from trialstar.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "ACTIVE_STATUSES",
    "EARTH_RADIUS_KM",
    "age_group",
    "age_years",
    "date_key",
    "duration_days",
    "enrollment_category",
    "haversine_km",
    "integral_count",
    "is_active",
    "iso_date",
    "month_start",
    "snapshot_key",
    "surrogate_key",
]
