"""Which zones contain a point: an exact polygon test behind a grid.

Every zone is cut into grid cells once.  A cell keeps only those edges that a ray running
east from one of its points can meet, so a point is tested against a handful of edges of the
zones near it and never against whole outlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.joins import broadcast_if_small

CELL_DEG = 0.005
#: A point this close to an edge, in degrees, is on the border and belongs to the zone.
BORDER_DEG = 1e-9


def _cells(low: Column, high: Column, cell_deg: float) -> Column:
    return F.explode(F.sequence(F.floor((low - BORDER_DEG) / cell_deg), F.floor((high + BORDER_DEG) / cell_deg)))


def zone_cells(corners: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Grid cells of every zone with the edges to test: ``cell_y``, ``cell_x``, ``zone_id``, ``edges``.

    ``corners`` has one row per corner: ``zone_id``, ``ring``, ``seq`` and the position ``py``,
    ``px``.  Each ring runs through its corners by ``seq`` and closes from the last to the first.
    """
    ring = Window.partitionBy("zone_id", "ring").orderBy("seq")  # one outline at most
    whole = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = [F.coalesce(F.lead(c).over(ring), F.first(c).over(whole)) for c in ("py", "px")]
    edges = (
        corners.dropDuplicates(["zone_id", "ring", "seq"])
        .select("zone_id", F.struct(F.col("py").alias("y1"), F.col("px").alias("x1"), following[0].alias("y2"), following[1].alias("x2")).alias("e"))
        .select("zone_id", "e", F.greatest("e.x1", "e.x2").alias("east"), F.least("e.x1", "e.x2").alias("west"),
                _cells(F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2"), cell_deg).alias("cell_y"))
    )
    # Inside a row of cells a zone lies between its westmost and eastmost edge there.
    rows = edges.groupBy("zone_id", "cell_y").agg(
        F.collect_list(F.struct("e", "east")).alias("edges"), F.min("west").alias("west"), F.max("east").alias("east")
    )
    cells = rows.select("zone_id", "cell_y", "edges", _cells(F.col("west"), F.col("east"), cell_deg).alias("cell_x"))
    reachable = F.filter("edges", lambda e: e["east"] + BORDER_DEG >= F.col("cell_x") * cell_deg)
    return cells.select("cell_y", "cell_x", "zone_id", F.transform(reachable, lambda e: e["e"]).alias("edges"))


def _crosses(e: Column, y: Column, x: Column) -> Column:
    """Whether a ray east from the point meets the edge; each edge owns its lower end only."""
    at = e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / F.nullif(e["y2"] - e["y1"], F.lit(0.0))
    return ((e["y1"] > y) != (e["y2"] > y)) & (x < at)


def _touches(e: Column, y: Column, x: Column) -> Column:
    dy, dx = e["y2"] - e["y1"], e["x2"] - e["x1"]
    along = F.coalesce(((y - e["y1"]) * dy + (x - e["x1"]) * dx) / F.nullif(dy * dy + dx * dx, F.lit(0.0)), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(y - e["y1"] - along * dy, x - e["x1"] - along * dx) <= BORDER_DEG


def in_zones(points: DataFrame, corners: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """``points`` (with ``lat`` and ``lon``) joined with the zones that contain them, as ``zone_id``.

    A point is in a zone when a ray from it crosses the zone's edges an odd number of times, so
    a ring inside a ring is a hole, or when it lies on an edge.  Points on a shared border are
    in both zones; points in no zone are absent.
    """
    y, x = F.col("lat"), F.col("lon")
    placed = points.withColumns({"cell_y": F.floor(y / cell_deg), "cell_x": F.floor(x / cell_deg)})
    crossings = F.array_size(F.filter("edges", lambda e: _crosses(e, y, x)))
    inside = (crossings % 2 == 1) | F.exists("edges", lambda e: _touches(e, y, x))
    cells = broadcast_if_small(zone_cells(corners, cell_deg), 200_000)
    return placed.join(cells, ["cell_y", "cell_x"]).where(inside).drop("cell_y", "cell_x", "edges")


def zone_supply(pings: DataFrame, corners: DataFrame) -> DataFrame:
    """Vehicles, accessible vehicles and lines seen in each zone and hour."""
    hour = F.date_trunc("hour", "ts").alias("hour")
    # One row per vehicle and line first: the distinct counts then see few rows.
    seen = in_zones(pings, corners).groupBy("zone_id", hour, "vehicle_id", "line_id").agg(
        F.coalesce(F.bool_or("accessible"), F.lit(False)).alias("accessible")
    )
    return seen.groupBy("zone_id", "hour").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct(F.when(F.col("accessible"), F.col("vehicle_id"))).alias("accessible_vehicles"),
        F.count_distinct("line_id").alias("lines"),
    )
