"""Geographic expressions: great-circle distance, bounding boxes and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in metres.
EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    Null if any coordinate is null.  The haversine term is clamped at 1 so that
    rounding never pushes ``asin`` out of its domain.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def metres_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance between two points given as plain numbers."""
    a = (
        math.sin(math.radians(lat2 - lat1) / 2) ** 2
        + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude box; every edge belongs to the box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column, lon: Column) -> Column:
        """True inside the box, false outside, null for a null coordinate."""
        return lat.between(self.lat_min, self.lat_max) & lon.between(
            self.lon_min, self.lon_max
        )


# The region of the positions mart: latitude -23.60..-23.50, longitude -46.50..-46.40.
REGION = BoundingBox(-23.60, -23.50, -46.50, -46.40)


def grid_cell(coord: Column, decimals: int = 3) -> Column:
    """Snap a coordinate to a grid of ``decimals`` places, halves away from zero.

    Spark rounds the shortest decimal form of the double, so -23.5505 becomes
    -23.551.
    """
    return F.round(coord, decimals)
