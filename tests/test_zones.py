"""The grid behind zone tests changes nothing: equal to testing every edge, holes and borders included."""

import math
import random

import pytest

from fleetlake.operators.zones import in_zones

# Made-up zones: a square with a hole, the zone in that hole, a star beside it, and a triangle.
STAR = [(1.5 + (0.5 if i % 2 else 0.2) * math.sin(i * math.pi / 5), 2.5 + (0.5 if i % 2 else 0.2) * math.cos(i * math.pi / 5)) for i in range(10)]
RINGS = {
    (1, 1): [(0, 0), (0, 2), (2, 2), (2, 0)],
    (1, 2): [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)],
    (2, 1): [(0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5)],
    (3, 1): STAR,
    (4, 1): [(0, 2), (2, 2), (1, 3)],
}


def _contains(zone, y, x):
    crossings = 0
    for (z, _), ring in RINGS.items():
        if z != zone:
            continue
        for (y1, x1), (y2, x2) in zip(ring, ring[1:] + ring[:1]):
            length = (y2 - y1) ** 2 + (x2 - x1) ** 2
            t = max(0, min(1, ((y - y1) * (y2 - y1) + (x - x1) * (x2 - x1)) / length))
            if math.hypot(y - y1 - t * (y2 - y1), x - x1 - t * (x2 - x1)) <= 1e-9:
                return True
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return crossings % 2 == 1


@pytest.mark.parametrize("cell_deg", [0.13, 5.0])
def test_equals_a_test_of_every_edge(spark, cell_deg):
    rng = random.Random(1)
    points = [(rng.uniform(-0.2, 2.2), rng.uniform(-0.2, 3.2)) for _ in range(1500)]
    points += [(y / 4, x / 4) for y in range(9) for x in range(13)]  # corners, and points on edges
    points += [(1.0, 2 - 5e-10), (1.0, 2 + 5e-10), (1.0, -1e-8), (0.5, 0.5 + 1e-10)]
    corners = [(z, r, i, float(y), float(x)) for (z, r), ring in RINGS.items() for i, (y, x) in enumerate(ring, 1)]
    rng.shuffle(corners)
    found = in_zones(
        spark.createDataFrame([(i, float(y), float(x)) for i, (y, x) in enumerate(points)], "i int, lat double, lon double"),
        spark.createDataFrame(corners, "zone_id bigint, ring bigint, seq bigint, py double, px double"),
        cell_deg,
    )
    expected = sorted((i, z) for i, (y, x) in enumerate(points) for z in (1, 2, 3, 4) if _contains(z, y, x))
    assert sorted((r.i, r.zone_id) for r in found.collect()) == expected
