"""Hand-computed results of the six marts on ten pings of one line.

Along a meridian 0.001 degrees is 111.1949 m, which is 6.6717 km/h over 60 s.
"""

from datetime import datetime, timedelta

import pytest

from fleetlake.operators import marts, pings

BASE = datetime(2026, 3, 2, 10, 0, 0)
SNAPSHOT_SCHEMA = (
    "cl bigint, c string, sl bigint, lt0 string, lt1 string, qv bigint, "
    "vs array<struct<p:string,a:boolean,ta:string,py:double,px:double>>, hr string, "
    "collected_at timestamp, ingested_at timestamp, msg_offset bigint"
)

# Made-up pings for the test: (vehicle, second or None for an unparseable time, lat, lon, accessible)
PINGS = [
    ("A", 0, -23.5500, -46.45, True),  # first ping gives no segment
    ("A", 60, -23.5510, -46.45, True),  # plain segment
    ("A", 360, -23.5610, -46.45, True),  # the ping at 60 s is exactly 300 s back
    ("A", 361, -23.5610, -46.45, True),  # standing still; 60 s has left the frame
    ("B", 0, -23.5504, -46.45, False),  # same instant and cell as the first
    ("B", 60, -23.5554, -46.45, None),  # null counts as not accessible
    ("B", 60, -23.5554, -46.45, None),  # repeat of the previous ping
    ("C", 90, -23.6000, -46.40, True),  # on the corner of the box: kept
    ("C", 120, -23.6001, -46.40, True),  # outside the box: dropped
    ("C", None, -23.5500, -46.45, True),  # bad time: dropped
]


@pytest.fixture(scope="module")
def region(spark):
    rows = []
    for i, (v, sec, lat, lon, acc) in enumerate(PINGS):
        ta = "n/a" if sec is None else (BASE + timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(
            (1, "5000-10", 1, "O", "D", 1, [(v, acc, ta, lat, lon)], "07:00",
             BASE + timedelta(milliseconds=i), BASE, i)
        )
    snaps = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    return pings.region_pings(snaps)


def _sec(ts):
    return int((ts - BASE).total_seconds())


def _r(x):
    return None if x is None else round(x, 4)


def test_region_positions(region):
    got = sorted((r.vehicle_id, _sec(r.ts), r.lat) for r in marts.region_positions(region).collect())
    want = sorted((v, s, lat) for v, s, lat, _, _ in PINGS[:8])
    assert got == want


def test_vehicle_speed(region):
    got = sorted(
        ((r.vehicle_id, _sec(r.ts), _r(r.speed_kmh), _r(r.rolling_kmh))
         for r in marts.vehicle_speed(marts.segments(region)).collect()),
        key=lambda t: (t[0], t[1], t[2] is None, t[2] or 0),
    )
    assert got == [
        ("A", 60, 6.6717, 6.6717),
        ("A", 360, 13.3434, 10.0075),
        ("A", 361, 0.0, 6.6717),
        ("B", 60, 33.3585, 33.3585),
        ("B", 60, None, 33.3585),
    ]


def test_line_speed(region):
    got = sorted((_sec(r.ts), _r(r.mean_kmh), _r(r.rolling_kmh)) for r in marts.line_speed(marts.segments(region)).collect())
    assert got == [(60, 20.0151, 20.0151), (360, 13.3434, 17.7912), (361, 0.0, 6.6717)]


def test_headway(region):
    got = sorted((_sec(r.ts), r.vehicle_id, r.prev_vehicle_id, r.headway_s) for r in marts.headway(region).collect())
    assert got == [(0, "B", "A", 0.0), (60, "A", "B", 60.0), (60, "B", "A", 0.0), (90, "C", "B", 30.0), (360, "A", "C", 270.0)]


def test_grid_density(region):
    got = sorted((_sec(r.ts), r.cell_lat, r.ping_count) for r in marts.grid_density(region).collect())
    assert got == [(0, -23.55, 2), (60, -23.555, 2), (60, -23.551, 1), (90, -23.6, 1), (360, -23.561, 1), (361, -23.561, 1)]


def test_accessibility_share(region):
    got = sorted((_sec(r.ts), _r(r.pct_accessible), r.active_fleet) for r in marts.accessibility_share(region).collect())
    assert got == [(0, 50.0, 2), (60, 33.3333, 2), (90, 100.0, 1), (360, 100.0, 1), (361, 100.0, 1)]


def test_segment_across_a_line_change_belongs_to_the_later_line(spark):
    rows = []
    # One vehicle: two pings on line 1, then one on line 2 (the direction flips at a terminal).
    for i, (sec, line, lat) in enumerate([(0, 1, -23.5500), (60, 1, -23.5510), (120, 2, -23.5520)]):
        ta = (BASE + timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((line, f"L{line}", line, "O", "D", 1, [("A", True, ta, lat, -46.45)], "07:00",
                     BASE + timedelta(milliseconds=i), BASE, i))
    region = pings.region_pings(spark.createDataFrame(rows, SNAPSHOT_SCHEMA))
    got = sorted((_sec(r.ts), r.line_id, _r(r.speed_kmh), _r(r.rolling_kmh))
                 for r in marts.vehicle_speed(marts.segments(region)).collect())
    assert got == [(60, 1, 6.6717, 6.6717), (120, 2, 6.6717, 6.6717)]


def test_results_do_not_depend_on_the_session_zone(spark):
    from pyspark.sql import functions as F

    from fleetlake.functions.time import parse_event_time, partition_date, partition_hour

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2026-03-02T23:30:00Z",), ("2026-03-02 23:30:00",), ("n/a",), ("10:30",)], "ta string")
        out = df.select(F.unix_seconds(parse_event_time(F.col("ta"))).alias("s"),
                        partition_date(parse_event_time(F.col("ta"))).alias("d"),
                        partition_hour(parse_event_time(F.col("ta"))).alias("h")).collect()
        assert [tuple(r) for r in out] == [
            (1772494200, "2026-03-02", "23"), (1772494200, "2026-03-02", "23"), (None, None, None), (None, None, None)
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
