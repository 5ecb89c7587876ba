"""Join helpers: size-checked broadcasts and grid-bucketed distance joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_M, haversine_m

# Largest side, in rows, that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged and joins by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def within_distance(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    cell_deg: float = 0.001,
    point_cols: tuple[str, str] = ("lat", "lon"),
    site_cols: tuple[str, str] = ("site_lat", "site_lon"),
    how: str = "inner",
) -> DataFrame:
    """Pairs of a point and a site at most ``radius_m`` metres apart, with ``distance_m``.

    With ``how="left"`` every point is kept, together with all sites of its
    cell (``distance_m`` may then exceed the radius; no site gives nulls).

    An exact range join: each site is copied to every grid cell its radius box
    touches (the box widens with latitude), each point looks only in its own
    cell, and the haversine distance settles the pairs.  The site side is
    broadcast when its size is bounded, else both sides shuffle on the cell.
    """
    plat, plon = point_cols
    slat, slon = site_cols
    dlat = radius_m / (math.pi * EARTH_RADIUS_M / 180.0) * 1.01
    coslat = F.greatest(F.cos(F.radians(F.col(slat))), F.lit(0.01))
    dlon = F.lit(dlat) / coslat
    cells = sites.where(F.col(slat).isNotNull() & F.col(slon).isNotNull()).select(
        "*",
        F.explode(
            F.sequence(
                F.floor((F.col(slat) - dlat) / cell_deg), F.floor((F.col(slat) + dlat) / cell_deg)
            )
        ).alias("_cell_y"),
    ).select(
        "*",
        F.explode(
            F.sequence(
                F.floor((F.col(slon) - dlon) / cell_deg), F.floor((F.col(slon) + dlon) / cell_deg)
            )
        ).alias("_cell_x"),
    )
    located = points.withColumn("_cell_y", F.floor(F.col(plat) / cell_deg)).withColumn(
        "_cell_x", F.floor(F.col(plon) / cell_deg)
    )
    pairs = located.join(broadcast_if_small(cells), ["_cell_y", "_cell_x"], how)
    pairs = pairs.withColumn(
        "distance_m", haversine_m(F.col(plat), F.col(plon), F.col(slat), F.col(slon))
    ).drop("_cell_y", "_cell_x")
    if how == "inner":
        return pairs.where(F.col("distance_m") <= radius_m)
    return pairs
