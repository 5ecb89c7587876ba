"""Queries without reference SQL: checked against brute force and error bounds."""

import math
from collections import defaultdict

from fleetlake.plans import analytics
from tests.compare import reference_sql, run_duckdb

R = 6371000.0


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, a)))


def test_stationary_runs_match_brute_force(spark, tables):
    sql = reference_sql("vehicle_daily_distance")
    body = sql[: sql.index("SELECT vehicle_id, count(*)")]
    pts = run_duckdb(body + "SELECT vehicle_id, ts, p.lat AS lat, p.lon AS lon FROM positioned", tables)
    by_vehicle = defaultdict(list)
    for v, ts, lat, lon in pts.itertuples(index=False):
        by_vehicle[v].append((ts, lat, lon))
    want = set()
    for v, seq in by_vehicle.items():
        seq.sort()
        i = 0
        while i < len(seq):
            j = i + 1
            while j < len(seq) and _hav(seq[i][1], seq[i][2], seq[j][1], seq[j][2]) <= 30.0:
                j += 1
            if (seq[j - 1][0] - seq[i][0]).total_seconds() >= 600:
                want.add((v, seq[i][0].value // 1000, seq[j - 1][0].value // 1000, j - i))
            i = j
    got = {
        (r.vehicle_id, int(r.start_ts.timestamp() * 1e6), int(r.end_ts.timestamp() * 1e6), r.pings)
        for r in analytics.stationary_vehicles(spark, tables).collect()
    }
    assert got == want


def test_approx_active_fleet_within_five_percent(spark, tables):
    exact = {r.hour: r.vehicles for r in analytics.hourly_active_fleet(spark, tables).collect()}
    approx = {r.hour: r.approx_vehicles for r in analytics.approx_hourly_active_fleet(spark, tables).collect()}
    assert set(exact) == set(approx)
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= 0.05 * n, hour


def test_earliest_visit_after_matches_brute_force(spark):
    import random
    from datetime import datetime, timedelta

    from fleetlake.operators.predictions import earliest_visit_after

    # Made-up predictions and visits for the test, on a 30 s grid so that ties occur.
    rnd = random.Random(5)
    base = datetime(2026, 3, 2, 9, 0)
    preds, visits = [], []
    for _ in range(250):
        preds.append((rnd.choice(["A", "B", None]), rnd.choice([1, 2]), base + timedelta(seconds=rnd.randrange(0, 5 * 3600, 30))))
    for _ in range(120):
        visits.append((rnd.choice(["A", "B", None]), rnd.choice([1, 2]), base + timedelta(seconds=rnd.randrange(0, 5 * 3600, 30))))
    pdf = spark.createDataFrame(preds, "vehicle_id string, stop_id bigint, collected_at timestamp")
    vdf = spark.createDataFrame(visits, "vehicle_id string, stop_id bigint, arrived_at timestamp")
    got = sorted(
        ((r.vehicle_id or "", r.stop_id, r.collected_at, r.observed_at)
         for r in earliest_visit_after(pdf, vdf, horizon_s=3600, bucket_s=600).collect()),
        key=str,
    )
    want = []
    for v, s, at in preds:
        later = [a for vv, ss, a in visits if vv == v and ss == s and a >= at]
        first = min(later) if later else None
        if first is not None and (first - at).total_seconds() > 3600:
            first = None
        want.append((v or "", s, at, first))
    assert got == sorted(want, key=str)


def test_prediction_accuracy_is_consistent(spark, tables):
    rows = analytics.prediction_accuracy(spark, tables).collect()
    assert rows
    for r in rows:
        assert r.predicted_at is not None
        if r.observed_at is not None:
            assert r.collected_at <= r.observed_at
            assert r.error_s == (int(r.observed_at.timestamp()) - int(r.predicted_at.timestamp()))


def _greedy(seq, radius=30.0, min_s=600):
    out, i = [], 0
    while i < len(seq):
        j = i + 1
        while j < len(seq) and _hav(seq[i][1], seq[i][2], seq[j][1], seq[j][2]) <= radius:
            j += 1
        if (seq[j - 1][0] - seq[i][0]).total_seconds() >= min_s:
            out.append((seq[i][0], seq[j - 1][0], j - i))
        i = j
    return out


def test_stationary_runs_on_creeping_and_parked_vehicles(spark):
    import random
    from datetime import datetime, timedelta

    from fleetlake.operators.analytics import stationary_runs

    # Made-up vehicles for the test: one parked with jitter, one creeping, one crawling then jumping.
    rnd = random.Random(7)
    rows, by_vehicle = [], {}
    base = datetime(2026, 3, 2, 22, 40)
    for v in ("parked", "creeping", "mixed"):
        lat, lon, t = -23.55, -46.45, base
        seq = []
        for k in range(400):
            t += timedelta(seconds=rnd.choice([20, 30, 45]))
            if v == "creeping":
                lat += 0.00012  # about 13 m per step: chains of small steps
            elif v == "mixed":
                lat += 0.0001 if k % 50 < 40 else 0.002  # crawl, then jumps of about 220 m
            else:
                lat += rnd.uniform(-0.00005, 0.00005)  # jitter of a few metres
            seq.append((t, lat, lon))
            rows.append((v, t, lat, lon))
        by_vehicle[v] = seq
    df = spark.createDataFrame(rows, "vehicle_id string, ts timestamp, lat double, lon double")
    got = sorted((r.vehicle_id, r.start_ts, r.end_ts, r.pings) for r in stationary_runs(df, bucket_s=600).collect())
    want = sorted((v, a, b, n) for v, seq in by_vehicle.items() for a, b, n in _greedy(seq))
    assert got == want and want


def test_dwell_profile_matches_visits(spark, tables):
    visits = defaultdict(list)
    for r in analytics.stop_visits(spark, tables).collect():
        hour = r.arrived_at.replace(minute=0, second=0, microsecond=0)
        visits[(r.stop_id, hour)].append(r.dwell_s)
    got = analytics.stop_dwell_profile(spark, tables).collect()
    assert {(r.stop_id, r.hour) for r in got} == set(visits)
    for r in got:
        values = sorted(visits[(r.stop_id, r.hour)])
        n = len(values)
        assert r.visits == n and abs(r.mean_dwell_s - sum(values) / n) < 1e-6
        ranks = [i + 1 for i, x in enumerate(values) if x == r.p90_dwell_s]
        assert ranks and min(abs(k - math.ceil(0.9 * n)) for k in ranks) <= max(0.01 * n, 1)


def test_latest_prediction_before_matches_brute_force(spark):
    import random
    from datetime import datetime, timedelta

    from fleetlake.operators.predictions import latest_prediction_before

    # Made-up predictions and visits for the test, on a 30 s grid so that ties occur.
    rnd = random.Random(11)
    base = datetime(2026, 3, 2, 9, 0)
    preds, visits = [], []
    for _ in range(300):
        v, s = rnd.choice(["A", "B", None]), rnd.choice([1, 2])
        at = base + timedelta(seconds=rnd.randrange(0, 4 * 3600, 30))
        preds.append((v, s, at, at + timedelta(minutes=rnd.randint(0, 40)), rnd.choice([10, 20])))
    for _ in range(120):
        v, s = rnd.choice(["A", "B", None]), rnd.choice([1, 2])
        at = base + timedelta(seconds=rnd.randrange(0, 4 * 3600, 30))  # on the same grid: ties occur
        visits.append((v, s, at, at + timedelta(seconds=40)))
    pdf = spark.createDataFrame(preds, "vehicle_id string, stop_id bigint, collected_at timestamp, predicted_at timestamp, line_id bigint")
    vdf = spark.createDataFrame(visits, "vehicle_id string, stop_id bigint, arrived_at timestamp, departed_at timestamp")
    got = sorted(
        ((r.vehicle_id or "", r.stop_id, r.arrived_at, r.predicted_from, r.predicted_at)
         for r in latest_prediction_before(vdf, pdf, max_age_s=1800, bucket_s=600).collect()),
        key=str,
    )
    want = []
    for v, s, at, _ in visits:
        best = None
        for pv, ps, pat, pred, line in preds:
            if pv == v and ps == s and pat <= at and (best is None or (pat, pred) > (best[0], best[1])):
                best = (pat, pred)
        if best is not None and (at - best[0]).total_seconds() > 1800:
            best = None
        want.append((v or "", s, at, best[0] if best else None, best[1] if best else None))
    assert got == sorted(want, key=str)
