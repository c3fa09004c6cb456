"""Distances on the earth's surface."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees; null when a coordinate is."""
    lat1, lat2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.sqrt(h), F.when(h.isNotNull(), 1.0)))
