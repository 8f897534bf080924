"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees."""
    c = [F.radians(F.col(x) if isinstance(x, str) else x) for x in (lat1, lon1, lat2, lon2)]
    dlat = c[2] - c[0]
    dlon = c[3] - c[1]
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(c[0]) * F.cos(c[2]) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
