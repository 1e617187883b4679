"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialstar.functions._util import as_col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
