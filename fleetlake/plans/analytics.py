"""Analytic queries over fleet snapshots, predictions and catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import fresh_dir, use_utc
from fleetlake.functions.geo import REGION, BoundingBox
from fleetlake.functions.time import exact_seconds, parse_event_time
from fleetlake.operators import analytics, marts, pings, predictions, zones
from fleetlake.operators.snapshots import latest_per_key as keep_latest
from fleetlake.sources.tables import read_table
from fleetlake.sources.watchlist import watchlist_keys

# Named boxes for the multi-region positions mart (edges included).
REGIONS = {
    "east": BoundingBox(-23.60, -23.50, -46.50, -46.40),
    "centre": BoundingBox(-23.58, -23.52, -46.66, -46.60),
    "south": BoundingBox(-23.75, -23.62, -46.75, -46.55),
    "wide": BoundingBox(-23.65, -23.45, -46.55, -46.35),
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _snapshots(spark, tables_dir):
    return _table(spark, tables_dir, "position_snapshots")


def _region(spark, tables_dir):
    return pings.region_pings(_snapshots(spark, tables_dir), REGION)


def vehicle_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres each vehicle travelled between its consecutive valid positions citywide."""
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_position)
    return analytics.vehicle_distance(analytics.one_position_per_instant(kept))


def line_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly speed profile of each line direction inside the region."""
    return analytics.line_hourly_speed(marts.segments(_region(spark, tables_dir)))


def headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and spread of approximate headways per line and hour."""
    return analytics.headway_regularity(marts.headway(_region(spark, tables_dir)))


def bunching_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two vehicles of a line reported within 60 s and 200 m of each other."""
    return analytics.bunching(marts.headway_pairs(_region(spark, tables_dir)))


def _transitions(spark, tables_dir):
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_vehicle)
    return analytics.line_transitions(kept)


def line_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments when a vehicle starts reporting on another line."""
    return analytics.line_changes(_transitions(spark, tables_dir))


def trip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips: split at a change of line or a silence over 15 minutes."""
    return analytics.trips(_transitions(spark, tables_dir))


def line_running_time(spark: SparkSession, tables_dir: str, max_age_s: float = 300.0) -> DataFrame:
    """Terminal-to-terminal running time per line and hour, from complete observed trips.

    Reports older than ``max_age_s`` when collected are left out: a parked vehicle that keeps
    sending its last position would stretch the trip.
    """
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_vehicle)
    fresh = kept.where(exact_seconds(F.col("collected_at"), F.col("ts")) <= max_age_s)
    trips = analytics.trips(analytics.line_transitions(fresh))
    return analytics.running_times(analytics.complete_trips(trips))


def fleet_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's position at each full five minutes, for playback on a map."""
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_position)
    return analytics.positions_at_instants(analytics.one_position_per_instant(kept))


def stationary_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of at least ten minutes in which a vehicle stays within 30 m of where it stopped."""
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_position)
    return analytics.stationary_runs(analytics.one_position_per_instant(kept))


def accessibility_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accessible share and distinct vehicles of each line direction citywide."""
    return analytics.accessibility_by_line(pings.valid_kept_pings(_snapshots(spark, tables_dir)))


def _timed_raw_pings(spark, tables_dir):
    return pings.with_event_time(pings.explode_pings(_snapshots(spark, tables_dir)))


def hourly_active_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vehicles and lines per hour across the city.

    Distinct counts ignore repeated records, so the raw pings are used without
    deduplication.
    """
    return analytics.hourly_active_fleet(_timed_raw_pings(spark, tables_dir))


def approx_hourly_active_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per hour (within a few percent), for dashboards at scale."""
    return analytics.approx_hourly_active_fleet(_timed_raw_pings(spark, tables_dir))


def grid_hourly_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly heat map of the region: pings and distinct vehicles per grid cell."""
    return analytics.grid_hourly_density(_region(spark, tables_dir))


def busiest_cells_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest grid cells of the region over the whole period."""
    return analytics.busiest_cells(_region(spark, tables_dir), k=20)


def nearest_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region position with the nearest catalogued stop within 50 m."""
    stops = _table(spark, tables_dir, "stop_catalog")
    return analytics.nearest_stop(_region(spark, tables_dir), stops, radius_m=50.0)


def service_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than 15 minutes in which a line had no report inside the region."""
    return analytics.service_gaps(_region(spark, tables_dir), min_gap_s=900.0)


def stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's visits to catalogued stops: arrival, departure, pings and dwell time."""
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_position)
    stops = _table(spark, tables_dir, "stop_catalog")
    return analytics.stop_visits(analytics.one_position_per_instant(kept), stops, radius_m=50.0)


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passage-based headways: gaps between consecutive visits of a line's vehicles at each stop."""
    return analytics.stop_headways(stop_visits(spark, tables_dir))


def stop_headway_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularity of service as riders see it: spread of passage headways per stop, line and hour."""
    return analytics.stop_headway_regularity(stop_headways(spark, tables_dir))


def excess_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Riders' expected wait per stop, line and hour, against the wait the timetable promises.

    Observed passages are those inside the region.
    """
    region = _region(spark, tables_dir).where("vehicle_id is not null")
    stops = _table(spark, tables_dir, "stop_catalog")
    visits = analytics.stop_visits(region, stops, radius_m=50.0, order=["ts", "lat", "lon", *marts.LINE])
    return analytics.excess_wait(analytics.stop_headways(visits), _table(spark, tables_dir, "timetable"))


def stop_dwell_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vehicles dwell at each stop, per hour: visits, mean and 90th percentile."""
    return analytics.dwell_profile(stop_visits(spark, tables_dir))


def multi_region_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions inside several named regions in one pass, once per containing region."""
    def in_any(v):
        inside = [box.contains(v["py"], v["px"]) for box in REGIONS.values()]
        cond = inside[0]
        for c in inside[1:]:
            cond = cond | c
        return cond

    valid = pings.kept_pings(_snapshots(spark, tables_dir), in_any)
    return analytics.in_regions(valid, REGIONS).select(
        "region", "ts", "vehicle_id", "lat", "lon", "line_id"
    )


def _watched(spark, tables_dir):
    keys = watchlist_keys(_table(spark, tables_dir, "watch_list"), "line_ids.txt")
    return analytics.watched_ids(keys)


def watchlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet records of the lines listed in the watch list of line ids."""
    snaps = _snapshots(spark, tables_dir)
    return snaps.join(_watched(spark, tables_dir), "cl", "left_semi").select(
        "msg_offset", "cl", "collected_at"
    )


def watched_line_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle speed mart computed only from the watched lines' records."""
    snaps = _snapshots(spark, tables_dir).join(_watched(spark, tables_dir), "cl", "left_semi")
    return marts.vehicle_speed(marts.segments(pings.region_pings(snaps, REGION)))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids of the position feed against the line catalogue, both ways."""
    return analytics.catalog_coverage(
        _snapshots(spark, tables_dir), _table(spark, tables_dir, "line_catalog")
    )


def replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate deliveries per collection hour: rows, distinct snapshots and surplus."""
    return analytics.replay_audit(_snapshots(spark, tables_dir))


def fleet_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept line snapshots whose reported vehicle count differs from the listed vehicles."""
    snaps = _snapshots(spark, tables_dir).select(
        "cl", "collected_at", "ingested_at", "msg_offset", "qv", F.array_size("vs").alias("_n")
    )
    kept = keep_latest(snaps)
    return kept.select(
        "cl",
        "collected_at",
        "qv",
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("listed"),
    ).where(F.col("qv").isNull() | (F.col("qv") != F.col("listed")))


def report_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old vehicle reports are when collected, per line id and hour."""
    return analytics.report_lag(pings.valid_kept_pings(_snapshots(spark, tables_dir)))


def ping_quarantine(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every raw ping with the first reason it is unusable (null when good).

    All pings are judged and written once under ``out_root``: good ones in
    ``outcome=good``, with their parsed time ``ts``, and the others in
    ``outcome=quarantine``, with their reason.  The result is that table read back.
    """
    raw = pings.explode_pings(_snapshots(spark, tables_dir)).withColumn("reason", analytics.quarantine_reason())
    good = F.col("reason").isNull()
    judged = raw.withColumn("ts", F.when(good, parse_event_time(F.col("reported")))).withColumn(
        "outcome", F.when(good, "good").otherwise("quarantine")
    )
    path = out_root or fresh_dir(spark, "ping-quarantine")
    judged.write.mode("append").partitionBy("outcome").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select(
        "msg_offset", "vehicle_id", F.col("reported").alias("ta"), "collected_at", "reason"
    )


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region segments faster than 120 km/h."""
    return analytics.speed_outliers(marts.segments(_region(spark, tables_dir)), 120.0)


def ingestion_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from collection to storage per ingestion run."""
    return analytics.ingestion_lag(_snapshots(spark, tables_dir))


def approx_line_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of segment speed per line direction."""
    return analytics.speed_quantiles(marts.segments(_region(spark, tables_dir)))


def stop_arrival_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stop, the vehicles predicted by each line's latest prediction response."""
    return predictions.arrival_board(
        _table(spark, tables_dir, "prediction_snapshots"), _table(spark, tables_dir, "stop_catalog")
    )


def prediction_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ahead arrival predictions reach, per line and hour."""
    responses = keep_latest(
        _table(spark, tables_dir, "prediction_snapshots"), keys=["request_key", "collected_at"]
    )
    return predictions.prediction_horizon(responses)


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted arrivals against the vehicle's first observed visit to the stop after the prediction."""
    return predictions.prediction_accuracy(
        _table(spark, tables_dir, "prediction_snapshots"), stop_visits(spark, tables_dir)
    )


def line_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line and hour, the share of stop visits within five minutes of their latest prediction."""
    responses = keep_latest(
        _table(spark, tables_dir, "prediction_snapshots"), keys=["request_key", "collected_at"]
    )
    preds = predictions.predicted_instants(responses)
    matched = predictions.latest_prediction_before(stop_visits(spark, tables_dir), preds)
    return predictions.punctuality(matched)


def watchlist_scan(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Clean keys of the watch-list files (all files, or only ``file``)."""
    return watchlist_keys(_table(spark, tables_dir, "watch_list"), file)


# Reporting query over the lake's views: snapshot rows and latest collection per catalogued line.
LINE_ACTIVITY_SQL = """
SELECT l.cl, l.lt, l.sl, count(s.cl) AS snapshot_rows, max(s.collected_at) AS last_collected_at
FROM lines l LEFT JOIN snapshots s ON s.cl = l.cl
GROUP BY l.cl, l.lt, l.sl
"""


def lake_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the lake tables as SQL views and answer a reporting query over them."""
    _snapshots(spark, tables_dir).createOrReplaceTempView("snapshots")
    _table(spark, tables_dir, "line_catalog").createOrReplaceTempView("lines")
    return spark.sql(LINE_ACTIVITY_SQL)


def zone_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, accessible vehicles and lines serving each city zone in each hour."""
    kept = pings.kept_pings(_snapshots(spark, tables_dir), analytics.has_position)
    return zones.zone_supply(kept, _table(spark, tables_dir, "service_zones"))
