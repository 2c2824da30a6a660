"""Distance and travel-budget expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def travel_hours_per_km(speed_kmh=15.0, circuity=1.35, delay=2.22):
    """Hours needed per straight-line km: circuity * delay / speed."""
    return circuity * delay / speed_kmh


def travel_radius_km(minutes=10.0, speed_kmh=15.0, circuity=1.35, delay=2.22) -> float:
    """Largest straight-line distance covered within the travel budget (0.834168 km by default)."""
    return (minutes / 60.0) / travel_hours_per_km(speed_kmh, circuity, delay)


def travel_radius_col(minutes: Column, speed: Column, circuity: Column, delay: Column) -> Column:
    """Column form of :func:`travel_radius_km`, so parameters may vary by row."""
    return (minutes / 60.0) / (circuity * delay / speed)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def haversine_np(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    """NumPy form of :func:`haversine_km` for grouped (Arrow) steps."""
    import numpy as np

    p1, p2 = np.radians(lat1), np.radians(lat2)
    dlat = p2 - p1
    dlon = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    return 2 * radius * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def degree_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Plain Euclidean distance in degrees."""
    return F.sqrt(F.pow(lat1 - lat2, 2) + F.pow(lon1 - lon2, 2))


def unit_vector(lat: Column, lon: Column):
    """3-D unit vector of a position; used for grid bucketing free of pole/antimeridian cases."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere that corresponds to a great-circle distance."""
    return 2.0 * math.sin(min(km / radius, math.pi) / 2.0)
