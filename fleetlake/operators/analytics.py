"""Fleet analytics beyond the six marts: distances, trips, stops, audits and profiles."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import BoundingBox, grid_cell, haversine_m, metres_between
from fleetlake.functions.time import exact_seconds, hour_of, parse_event_time
from fleetlake.operators.joins import broadcast_if_small, within_distance
from fleetlake.operators.marts import LINE
from fleetlake.operators.predictions import LOCAL_OFFSET_HOURS
from fleetlake.operators.sequence import DEFAULT_BUCKET_S, with_last_marked, with_previous

# Line ids of the two directions of one route differ by this much.
DIRECTION_OFFSET = 32768


def has_vehicle(v: Column) -> Column:
    """Vehicle-element filter: a vehicle id."""
    return v["p"].isNotNull()


def has_position(v: Column) -> Column:
    """Vehicle-element filter: a vehicle id and a real position (not null, not 0,0)."""
    return (
        has_vehicle(v)
        & v["py"].isNotNull()
        & v["px"].isNotNull()
        & ~((v["py"] == 0.0) & (v["px"] == 0.0))
    )


def one_position_per_instant(pings: DataFrame) -> DataFrame:
    """One ping per (vehicle_id, ts): the smallest latitude, then longitude (with that ping's line)."""
    return (
        pings.groupBy("vehicle_id", "ts")
        .agg(F.min(F.struct("lat", "lon", "line_id")).alias("_p"))
        .select("vehicle_id", "ts", "_p.lat", "_p.lon", "_p.line_id")
    )


def vehicle_distance(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Distance each vehicle travelled between its consecutive positions, in km.

    ``pings`` holds one row per (vehicle_id, ts) with a real position.
    """
    linked = with_previous(
        pings,
        keys=["vehicle_id"],
        order=["ts"],
        carry={"prev_lat": "lat", "prev_lon": "lon"},
        bucket_s=bucket_s,
    )
    step = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return linked.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.coalesce(F.sum(step), F.lit(0.0)) / 1000.0).alias("distance_km"),
    )


def line_hourly_speed(segs: DataFrame) -> DataFrame:
    """Segments, timed segments, mean and top speed per line direction and UTC hour."""
    return segs.groupBy("line_id", "direction", hour_of(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count("speed_kmh").alias("timed"),
        F.avg("speed_kmh").alias("mean_kmh"),
        F.max("speed_kmh").alias("max_kmh"),
    )


def headway_regularity(headways: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and coefficient of variation of headways per line and hour."""
    return (
        headways.groupBy(*LINE, hour_of(F.col("ts")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("headways"),
            F.avg("headway_s").alias("mean_s"),
            F.stddev_samp("headway_s").alias("stddev_s"),
        )
        .withColumn(
            "cv",
            F.when(F.col("mean_s") != 0, F.col("stddev_s") / F.col("mean_s")),
        )
    )


def bunching(pairs: DataFrame, max_gap_s: float = 60.0, max_gap_m: float = 200.0) -> DataFrame:
    """Headway pairs of two vehicles reported close in time and in space."""
    gap = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return (
        pairs.withColumn("gap_m", gap)
        .where((F.col("headway_s") <= max_gap_s) & (F.col("gap_m") <= max_gap_m))
        .select("ts", "line_id", "direction", "vehicle_id", "prev_vehicle_id", "headway_s", "gap_m")
    )


def line_transitions(pings: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each distinct (vehicle_id, ts, line_id) with the vehicle's previous ping.

    A vehicle's pings are ordered by time, then line id (nulls first).
    """
    distinct = pings.select("vehicle_id", "ts", "line_id").distinct()
    return with_previous(
        distinct,
        keys=["vehicle_id"],
        order=["ts", "line_id"],
        carry={"prev_ts": "ts", "from_line": "line_id"},
        bucket_s=bucket_s,
    )


def line_changes(transitions: DataFrame) -> DataFrame:
    """Pings whose predecessor was on another line (null-safe: null to a value is a change)."""
    return transitions.where(
        F.col("prev_ts").isNotNull() & ~F.col("line_id").eqNullSafe(F.col("from_line"))
    ).select(
        "vehicle_id",
        "ts",
        "from_line",
        F.col("line_id").alias("to_line"),
        F.coalesce(
            F.abs(F.col("line_id") - F.col("from_line")) == DIRECTION_OFFSET, F.lit(False)
        ).alias("same_route"),
    )


def trips(transitions: DataFrame, max_silence_s: float = 900.0, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Split each vehicle's pings into trips.

    A trip starts at the vehicle's first ping, at a change of line and after a
    silence of more than ``max_silence_s``.  Every ping is labelled with the
    start of its trip, so a trip is a plain group, however long it runs.
    """
    starts = transitions.withColumn(
        "_start",
        F.col("prev_ts").isNull()
        | ~F.col("line_id").eqNullSafe(F.col("from_line"))
        | (exact_seconds(F.col("ts"), F.col("prev_ts")) > max_silence_s),
    )
    labelled = with_last_marked(
        starts,
        keys=["vehicle_id"],
        order=["ts", "line_id"],
        mark="_start",
        value_col="ts",
        out="trip_start",
        bucket_s=bucket_s,
    )
    return labelled.groupBy("vehicle_id", "line_id", "trip_start").agg(
        F.max("ts").alias("trip_end"), F.count(F.lit(1)).alias("pings")
    ).select("vehicle_id", "line_id", "trip_start", "trip_end", "pings")


STATIONARY_SCHEMA = (
    "vehicle_id string, start_ts timestamp, end_ts timestamp, lat double, lon double, pings bigint"
)


def complete_trips(trips: DataFrame) -> DataFrame:
    """Trips from one terminal to the other.

    The vehicle's trips just before and after such a trip both run in the opposite direction
    of its route, so it was seen from turn to turn.  The window holds one row per trip.
    """
    w = Window.partitionBy("vehicle_id").orderBy("trip_start", "line_id")

    def opposite(line: Column) -> Column:
        return F.coalesce(F.abs(F.col("line_id") - line) == DIRECTION_OFFSET, F.lit(False))

    turned = opposite(F.lag("line_id").over(w)) & opposite(F.lead("line_id").over(w))
    return trips.withColumn("_turned", turned).where("_turned").drop("_turned")


def running_times(trips: DataFrame) -> DataFrame:
    """Number, mean and median of the trips' running times per line and UTC hour of their start."""
    took = exact_seconds(F.col("trip_end"), F.col("trip_start"))
    return trips.groupBy("line_id", hour_of(F.col("trip_start")).alias("hour")).agg(
        F.count("*").alias("trips"), F.avg(took).alias("mean_s"), F.median(took).alias("median_s")
    )


def positions_at_instants(
    pings: DataFrame, every_s: int = 300, max_gap_s: int = 900, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Every vehicle's position at each full ``every_s`` seconds, on the line between its reports.

    ``pings`` holds one row per (vehicle_id, ts).  Reports more than ``max_gap_s`` apart are
    not connected; a report at a full instant counts in any case.
    """
    linked = with_previous(
        pings.select("vehicle_id", "ts", "lat", "lon"),
        keys=["vehicle_id"],
        order=["ts"],
        carry={"prev_ts": "ts", "prev_lat": "lat", "prev_lon": "lon"},
        bucket_s=bucket_s,
    )
    step, now, before = every_s * 1_000_000, F.unix_micros("ts"), F.unix_micros("prev_ts")
    last = F.floor(now / step)
    connected = F.coalesce(now - before <= max_gap_s * 1_000_000, F.lit(False))
    first = F.when(connected, F.floor(before / step) + 1).otherwise(F.ceil(now / step))
    at = linked.where(first <= last).withColumn("_n", F.explode(F.sequence(first, last))).withColumn("_at", F.col("_n") * step)
    part = (F.col("_at") - before) / (now - before)

    def between(start: str, end: str) -> Column:
        straight = F.col(start) + (F.col(end) - F.col(start)) * part
        return F.when(F.col("_at") == now, F.col(end)).otherwise(straight).alias(end)

    return at.select(
        "vehicle_id", F.timestamp_micros("_at").alias("instant"), between("prev_lat", "lat"), between("prev_lon", "lon")
    )


def _greedy_runs(radius_m: float, min_duration_s: float):
    """Scan of pings sorted by vehicle, episode and time, whatever their number.

    Only the current run is kept from one batch of rows to the next.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        episode, run = None, None  # run: vehicle, start, end, latitude, longitude, pings

        def long_runs(finished: list[list | None]) -> pd.DataFrame:
            kept = [r for r in finished if r is not None and (r[2] - r[1]).total_seconds() >= min_duration_s]
            return pd.DataFrame(kept, columns=["vehicle_id", "start_ts", "end_ts", "lat", "lon", "pings"])

        for pdf in batches:
            finished = []
            for vehicle, start, ts, lat, lon in pdf.itertuples(index=False, name=None):
                if episode == (vehicle, start) and metres_between(run[3], run[4], lat, lon) <= radius_m:
                    run[2], run[5] = ts, run[5] + 1
                else:
                    finished.append(run)
                    episode, run = (vehicle, start), [vehicle, ts, ts, lat, lon, 1]
            yield long_runs(finished)
        yield long_runs([run])

    return scan


def stationary_runs(
    pings: DataFrame,
    radius_m: float = 30.0,
    min_duration_s: float = 600.0,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Runs in which a vehicle stays within ``radius_m`` of the run's first ping.

    Runs are formed greedily in time order; those lasting at least
    ``min_duration_s`` are returned.  ``pings`` holds one row per
    (vehicle_id, ts).

    The greedy rule is sequential, but it restarts at known places: when two
    consecutive pings are more than ``2 * radius_m`` apart, no anchor lies
    within ``radius_m`` of both, so a new run starts at the second whatever
    came before.  Each vehicle's pings are cut there into independent
    episodes (found with skew-safe sequence windows) and scanned once in time order.
    """
    linked = with_previous(
        pings.select("vehicle_id", "ts", "lat", "lon"),
        keys=["vehicle_id"],
        order=["ts"],
        carry={"_prev_lat": "lat", "_prev_lon": "lon"},
        bucket_s=bucket_s,
    )
    step = haversine_m(F.col("_prev_lat"), F.col("_prev_lon"), F.col("lat"), F.col("lon"))
    cut = linked.withColumn("_cut", F.col("_prev_lat").isNull() | (step > 2 * radius_m))
    episodes = with_last_marked(
        cut, keys=["vehicle_id"], order=["ts"], mark="_cut", value_col="ts", out="_episode", bucket_s=bucket_s
    )
    episodes = episodes.select("vehicle_id", "_episode", "ts", "lat", "lon")
    # An episode shorter than the minimum duration cannot hold a long enough run.
    long_enough = (
        episodes.groupBy("vehicle_id", "_episode")
        .agg((F.max(F.unix_micros("ts")) - F.min(F.unix_micros("ts"))).alias("_span"))
        .where(F.col("_span") >= F.lit(int(min_duration_s * 1_000_000)))
        .select("vehicle_id", "_episode")
    )
    return (
        episodes.join(long_enough, ["vehicle_id", "_episode"], "left_semi")
        .repartition("vehicle_id", "_episode")
        .sortWithinPartitions("vehicle_id", "_episode", "ts")
        .mapInPandas(_greedy_runs(radius_m, min_duration_s), STATIONARY_SCHEMA)
    )


def accessibility_by_line(pings: DataFrame) -> DataFrame:
    """Accessible share of each line direction's pings and its distinct vehicles."""
    return (
        pings.groupBy("line_id", "direction")
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.col("accessible") == F.lit(True)).alias("accessible_pings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .withColumn("pct_accessible", F.lit(100.0) * F.col("accessible_pings") / F.col("pings"))
        .select("line_id", "direction", "pings", "accessible_pings", "pct_accessible", "vehicles")
    )


def hourly_active_fleet(pings: DataFrame) -> DataFrame:
    """Exact distinct vehicles and lines per UTC hour."""
    return pings.groupBy(hour_of(F.col("ts")).alias("hour")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("line_id").alias("lines"),
    )


def approx_hourly_active_fleet(pings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    return pings.groupBy(hour_of(F.col("ts")).alias("hour")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")
    )


def grid_hourly_density(pings: DataFrame, decimals: int = 3) -> DataFrame:
    """Pings and distinct vehicles per grid cell and UTC hour."""
    return pings.groupBy(
        hour_of(F.col("ts")).alias("hour"),
        grid_cell(F.col("lat"), decimals).alias("cell_lat"),
        grid_cell(F.col("lon"), decimals).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def busiest_cells(pings: DataFrame, k: int = 20, decimals: int = 3) -> DataFrame:
    """The ``k`` grid cells with the most pings, ranked 1..k (ties by cell ascending).

    Cells are counted with a partial aggregation; the top ``k`` are taken per
    partition and merged, so no global sort of the cells happens.
    """
    counts = pings.groupBy(
        grid_cell(F.col("lat"), decimals).alias("cell_lat"),
        grid_cell(F.col("lon"), decimals).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("pings"))
    order = [F.col("pings").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = counts.orderBy(*order).limit(k).coalesce(1)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_lat",
        "cell_lon",
        "pings",
    )


def nearest_stop(pings: DataFrame, stops: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Each distinct ping with the nearest stop within ``radius_m`` (ties to the smaller id)."""
    distinct = pings.select("vehicle_id", "ts", "lat", "lon").distinct()
    sites = stops.select(
        F.col("cp").alias("stop_id"), F.col("py").alias("site_lat"), F.col("px").alias("site_lon")
    )
    pairs = within_distance(distinct, sites, radius_m)
    return (
        pairs.groupBy("vehicle_id", "ts", "lat", "lon")
        .agg(F.min(F.struct("distance_m", "stop_id")).alias("_best"))
        .select("vehicle_id", "ts", "lat", "lon", "_best.stop_id", "_best.distance_m")
    )


def nearest_stop_of_every_ping(
    pings: DataFrame, stops: DataFrame, radius_m: float = 50.0, order: Sequence[str] = ("ts",)
) -> DataFrame:
    """Each ping (one per vehicle and ``order`` values) with its nearest stop within ``radius_m``, or null."""
    sites = stops.select(
        F.col("cp").alias("stop_id"), F.col("py").alias("site_lat"), F.col("px").alias("site_lon")
    )
    pairs = within_distance(pings.select(*dict.fromkeys(["vehicle_id", *order, "lat", "lon", "line_id"])), sites, radius_m, how="left")
    candidate = F.when(F.col("distance_m") <= radius_m, F.struct("distance_m", "stop_id"))
    placed = pairs.groupBy("vehicle_id", *order).agg(F.min(candidate).alias("_best"), F.any_value("line_id").alias("_line"))
    return placed.select(
        "vehicle_id", *[c for c in order if c != "line_id"], F.col("_line").alias("line_id"), F.col("_best.stop_id").alias("stop_id")
    )


def stop_visits(
    pings: DataFrame,
    stops: DataFrame,
    radius_m: float = 50.0,
    bucket_s: int = DEFAULT_BUCKET_S,
    order: Sequence[str] = ("ts",),
) -> DataFrame:
    """Visits of vehicles to stops, with arrival, departure and dwell time.

    A visit is a maximal run of a vehicle's consecutive pings whose nearest
    stop within ``radius_m`` is the same stop; any other ping (another stop or
    none) ends it.  ``line_id`` is the line of the arrival ping.  A vehicle's
    pings are consecutive in ``order``, which starts with ``ts``.
    """
    order = list(order)
    placed = nearest_stop_of_every_ping(pings, stops, radius_m, order).withColumn("_at", F.struct(*order))
    linked = with_previous(
        placed, keys=["vehicle_id"], order=order, carry={"_prev_stop": "stop_id", "_prev_ts": "ts"}, bucket_s=bucket_s
    )
    starts = linked.withColumn(
        "_start",
        F.col("stop_id").isNotNull()
        & (F.col("_prev_ts").isNull() | ~F.col("stop_id").eqNullSafe(F.col("_prev_stop"))),
    )
    labelled = with_last_marked(
        starts, keys=["vehicle_id"], order=order, mark="_start", value_col="_at", out="_visit", bucket_s=bucket_s
    )
    return (
        labelled.where(F.col("stop_id").isNotNull())
        .groupBy("vehicle_id", "stop_id", "_visit")
        .agg(
            F.min("ts").alias("arrived_at"),
            F.max("ts").alias("departed_at"),
            F.count(F.lit(1)).alias("pings"),
            F.min_by("line_id", "_at").alias("line_id"),
        )
        .select(
            "vehicle_id",
            "stop_id",
            "line_id",
            "arrived_at",
            "departed_at",
            "pings",
            ((F.unix_micros("departed_at") - F.unix_micros("arrived_at")) / 1e6).alias("dwell_s"),
        )
    )


def stop_headways(visits: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Gaps between consecutive visits of a line's vehicles at each stop.

    Visits of one (stop, line) are ordered by arrival, then vehicle; a visit
    gives a row when the visit before it came from another vehicle.  This is
    the passage-based headway that the report-based headway mart approximates.
    """
    linked = with_previous(
        visits.select("stop_id", "line_id", "vehicle_id", "arrived_at"),
        keys=["stop_id", "line_id"],
        order=["arrived_at", "vehicle_id"],
        carry={"prev_vehicle_id": "vehicle_id", "prev_arrived_at": "arrived_at"},
        bucket_s=bucket_s,
    )
    return linked.where(
        F.col("prev_vehicle_id").isNotNull() & (F.col("vehicle_id") != F.col("prev_vehicle_id"))
    ).select(
        "stop_id",
        "line_id",
        "vehicle_id",
        "arrived_at",
        "prev_vehicle_id",
        "prev_arrived_at",
        ((F.unix_micros("arrived_at") - F.unix_micros("prev_arrived_at")) / 1e6).alias("headway_s"),
    )


def expected_wait(gap: Column) -> Column:
    """Mean wait of riders who arrive at random: squared gaps over twice the gaps, null without any."""
    return F.try_divide(F.sum(gap * gap), 2 * F.sum(gap))


def scheduled_wait(timetable: DataFrame) -> DataFrame:
    """Expected wait per line, stop, day type and local hour of the later departure."""
    w = Window.partitionBy("cl", "cp", "day_type").orderBy("dep_min")  # one day of one line at one stop
    gaps = timetable.withColumn("gap", (F.col("dep_min") - F.lag("dep_min").over(w)).cast("double") * 60)
    return (
        gaps.where("gap is not null")
        .groupBy("cl", "cp", "day_type", F.floor(F.col("dep_min") / 60).alias("local_hour"))
        .agg(expected_wait(F.col("gap")).alias("scheduled_wait_s"))
    )


def excess_wait(headways: DataFrame, timetable: DataFrame) -> DataFrame:
    """Riders' expected wait per line, stop and hour, against what the timetable promises."""
    hour = hour_of(F.col("arrived_at"))
    observed = (
        headways.where("line_id is not null")
        .groupBy("line_id", "stop_id", hour.alias("hour"))
        .agg(F.count("*").alias("gaps"), expected_wait(F.col("headway_s")).alias("wait_s"))
    )
    local = F.unix_seconds("hour") + LOCAL_OFFSET_HOURS * 3600
    weekday = F.pmod(F.floor(local / 86400) + 3, F.lit(7))  # 0 is Monday
    observed = observed.withColumn("local_hour", F.floor(F.pmod(local, F.lit(86400)) / 3600)).withColumn(
        "day_type", F.when(weekday == 5, "saturday").when(weekday == 6, "sunday").otherwise("weekday")
    )
    planned = scheduled_wait(timetable).withColumnsRenamed({"cl": "line_id", "cp": "stop_id"})
    return observed.join(planned, ["line_id", "stop_id", "day_type", "local_hour"], "left").select(
        "line_id", "stop_id", "hour", "gaps", "wait_s", "scheduled_wait_s",
        (F.col("wait_s") - F.col("scheduled_wait_s")).alias("excess_s"),
    )


def service_gaps(pings: DataFrame, min_gap_s: float = 900.0, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Stretches longer than ``min_gap_s`` in which a line had no report at all.

    Each line's reports are ordered by time; a gap row links two consecutive
    reports more than ``min_gap_s`` apart, whichever vehicles sent them.
    """
    linked = with_previous(
        pings.select("ts", *LINE).distinct(),
        keys=LINE,
        order=["ts"],
        carry={"gap_start": "ts"},
        bucket_s=bucket_s,
    )
    gap = exact_seconds(F.col("ts"), F.col("gap_start"))
    return linked.where(F.col("gap_start").isNotNull() & (gap > min_gap_s)).select(
        *LINE, "gap_start", F.col("ts").alias("gap_end"), gap.alias("gap_s")
    )


def stop_headway_regularity(headways: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and coefficient of variation of stop headways per stop, line and hour."""
    return (
        headways.groupBy("stop_id", "line_id", hour_of(F.col("arrived_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("headways"),
            F.avg("headway_s").alias("mean_s"),
            F.stddev_samp("headway_s").alias("stddev_s"),
        )
        .withColumn("cv", F.when(F.col("mean_s") != 0, F.col("stddev_s") / F.col("mean_s")))
    )


def dwell_profile(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Visits, mean dwell and approximate 90th-percentile dwell per stop and UTC hour of arrival.

    The percentile is a value of the group whose rank is within ``n / accuracy``
    of the exact one.
    """
    return visits.groupBy("stop_id", hour_of(F.col("arrived_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("dwell_s").alias("mean_dwell_s"),
        F.percentile_approx("dwell_s", 0.9, accuracy).alias("p90_dwell_s"),
    )


def in_regions(pings: DataFrame, regions: Mapping[str, BoundingBox]) -> DataFrame:
    """One row per (region, ping inside it), in one pass over the pings.

    Each ping carries the names of the boxes that contain it and is exploded
    once per name, so overlapping boxes repeat the ping without a join.
    """
    names = F.array(
        *[
            F.when(F.coalesce(box.contains(F.col("lat"), F.col("lon")), F.lit(False)), F.lit(name))
            for name, box in regions.items()
        ]
    )
    return pings.withColumn(
        "region", F.explode(F.filter(names, lambda n: n.isNotNull()))
    )


def catalog_coverage(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Line ids of the feed against the catalogue, both ways, with feed counts."""
    seen = (
        feed.where(F.col("cl").isNotNull())
        .groupBy("cl")
        .agg(F.count(F.lit(1)).alias("feed_rows"), F.max("collected_at").alias("last_seen"))
        .withColumn("in_feed", F.lit(True))
    )
    listed = catalog.where(F.col("cl").isNotNull()).select("cl").distinct().withColumn(
        "in_catalog", F.lit(True)
    )
    return listed.join(seen, "cl", "full_outer").select(
        "cl",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed"),
        F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        "last_seen",
    )


def replay_audit(snapshots: DataFrame) -> DataFrame:
    """Rows, distinct line snapshots, surplus and exact repeats per collection hour.

    Copies share ``(ingested_at, msg_offset)``, so whole-row repeats are counted
    on that narrow pair instead of on the nested payload.
    """
    return (
        snapshots.groupBy(hour_of(F.col("collected_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("cl", "collected_at")).alias("keys"),
            F.count_distinct(F.struct("ingested_at", "msg_offset")).alias("_distinct_rows"),
        )
        .select(
            "hour",
            "rows",
            "keys",
            (F.col("rows") - F.col("keys")).alias("surplus"),
            (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
        )
    )


def report_lag(pings: DataFrame, stale_s: float = 600.0) -> DataFrame:
    """Age of reports at collection per line id and UTC hour of collection."""
    lag = exact_seconds(F.col("collected_at"), F.col("ts"))
    return (
        pings.withColumn("lag_s", lag)
        .groupBy(F.col("line_id").alias("cl"), hour_of(F.col("collected_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.avg("lag_s").alias("mean_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
            F.count_if(F.col("lag_s") > stale_s).alias("stale"),
        )
    )


def quarantine_reason(max_future_s: float = 60.0) -> Column:
    """The first reason a raw ping is unusable, or null for a good ping."""
    ts = parse_event_time(F.col("reported"))
    return (
        F.when(F.col("vehicle_id").isNull() | (F.trim(F.col("vehicle_id")) == ""), F.lit("no_vehicle"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
        .when((F.col("lat") == 0.0) & (F.col("lon") == 0.0), F.lit("zero_position"))
        .when(exact_seconds(ts, F.col("collected_at")) > max_future_s, F.lit("future"))
    )


def speed_outliers(segs: DataFrame, limit_kmh: float = 120.0) -> DataFrame:
    """Segments faster than ``limit_kmh``; null speeds are not flagged."""
    return segs.where(F.col("speed_kmh") > limit_kmh).select(
        "ts", "vehicle_id", "line_id", "prev_ts", "dist_m", "elapsed_s", "speed_kmh"
    )


def ingestion_lag(snapshots: DataFrame, late_s: float = 3600.0) -> DataFrame:
    """Rows, earliest collection, largest delay and late rows per ingestion run."""
    delay = exact_seconds(F.col("ingested_at"), F.col("collected_at"))
    return snapshots.withColumn("_delay", delay).groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("collected_at").alias("min_collected_at"),
        F.max("_delay").alias("max_delay_s"),
        F.count_if(F.col("_delay") > late_s).alias("late_rows"),
    )


def speed_quantiles(segs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of timed segment speeds per line direction.

    The rank error is at most ``n / accuracy``.
    """
    timed = segs.where(F.col("speed_kmh").isNotNull())
    return (
        timed.groupBy("line_id", "direction")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("speed_kmh", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "line_id",
            "direction",
            "n",
            F.col("_q")[0].alias("p50_kmh"),
            F.col("_q")[1].alias("p90_kmh"),
        )
    )


def watched_ids(keys: DataFrame) -> DataFrame:
    """Watch-list keys that are all digits, as line ids; size-checked for broadcast."""
    ids = keys.where(F.col("key").rlike(r"^\d+$")).select(
        F.col("key").cast("bigint").alias("cl")
    ).distinct()
    return broadcast_if_small(ids)
