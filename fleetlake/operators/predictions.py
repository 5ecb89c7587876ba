"""Arrival predictions: boards, horizons and accuracy against observed passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_of
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.snapshots import latest_per_key

PREDICTION_KEY = ("request_key", "collected_at")
CLOCK = r"^\d{2}:\d{2}$"
# The feed's clocks (hr and t) are local time at this fixed offset from UTC.
LOCAL_OFFSET_HOURS = -3


def predicted_vehicles(responses: DataFrame) -> DataFrame:
    """One row per predicted vehicle of each stop of each response."""
    stops = responses.select(
        F.col("request_key").alias("line_id"),
        F.col("hr").alias("feed_clock"),
        "collected_at",
        F.explode("ps").alias("s"),
    )
    return stops.select(
        "line_id",
        "feed_clock",
        "collected_at",
        F.col("s.cp").alias("stop_id"),
        F.col("s.np").alias("stop_name"),
        F.col("s.py").alias("stop_lat"),
        F.col("s.px").alias("stop_lon"),
        F.explode("s.vs").alias("v"),
    ).select(
        "line_id",
        "feed_clock",
        "collected_at",
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        F.col("v.p").alias("vehicle_id"),
        F.col("v.t").alias("predicted"),
        F.col("v.a").alias("accessible"),
        F.col("v.ta").alias("reported"),
        F.col("v.py").alias("lat"),
        F.col("v.px").alias("lon"),
    )


def arrival_board(responses: DataFrame, stop_catalog: DataFrame) -> DataFrame:
    """Vehicles predicted at each stop by the latest response of each line.

    Per line the latest collection wins (its replays carry the same content);
    a vehicle listed twice for a stop keeps its earliest predicted clock.
    Stop names come from the catalogue.
    """
    latest = latest_per_key(
        responses, keys=["request_key"], order=["collected_at", "ingested_at", "msg_offset"]
    )
    board = (
        predicted_vehicles(latest)
        .where(F.col("vehicle_id").isNotNull())
        .groupBy("line_id", "stop_id", "vehicle_id")
        .agg(F.min("predicted").alias("predicted"), F.max("collected_at").alias("collected_at"))
    )
    names = broadcast_if_small(
        stop_catalog.select(F.col("cp").alias("stop_id"), F.col("np").alias("stop_name"))
    )
    return board.join(names, "stop_id", "left").select(
        "line_id", "stop_id", "vehicle_id", "predicted", "collected_at", "stop_name"
    )


def _clock_minutes(clock):
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def prediction_horizon(responses: DataFrame) -> DataFrame:
    """How far ahead predictions reach, in minutes, per line and UTC hour of collection."""
    preds = predicted_vehicles(responses).where(
        F.col("predicted").rlike(CLOCK) & F.col("feed_clock").rlike(CLOCK)
    )
    ahead = F.pmod(_clock_minutes(F.col("predicted")) - _clock_minutes(F.col("feed_clock")), F.lit(1440))
    return (
        preds.withColumn("minutes_ahead", ahead)
        .groupBy("line_id", hour_of(F.col("collected_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.avg("minutes_ahead").alias("mean_minutes"),
            F.max("minutes_ahead").cast("int").alias("max_minutes"),
        )
    )


def predicted_instants(responses: DataFrame) -> DataFrame:
    """Predictions with the predicted arrival as a UTC instant.

    The local clock ``t`` is placed on or after the response's local clock
    ``hr`` (so a prediction past midnight falls on the next day).
    """
    preds = predicted_vehicles(responses).where(
        F.col("predicted").rlike(CLOCK) & F.col("feed_clock").rlike(CLOCK) & F.col("vehicle_id").isNotNull()
    )
    ahead_min = F.pmod(
        _clock_minutes(F.col("predicted")) - _clock_minutes(F.col("feed_clock")), F.lit(1440)
    )
    local_collected = F.unix_seconds(F.col("collected_at")) + LOCAL_OFFSET_HOURS * 3600
    local_clock_s = F.floor(local_collected / 86400) * 86400 + _clock_minutes(F.col("feed_clock")) * 60
    # The response clock is the collection minute; if the local day rolled over
    # between them, step back one day.
    local_clock_s = F.when(local_clock_s > local_collected + 3600, local_clock_s - 86400).otherwise(local_clock_s)
    predicted_s = local_clock_s + ahead_min * 60 - LOCAL_OFFSET_HOURS * 3600
    return preds.withColumn("predicted_at", F.timestamp_seconds(predicted_s)).withColumn(
        "minutes_ahead", ahead_min
    )


def earliest_visit_after(
    predictions: DataFrame,
    visits: DataFrame,
    horizon_s: int | None = None,
    bucket_s: int = 3600,
) -> DataFrame:
    """Each prediction with the first visit of its vehicle to its stop at or after collection.

    A forward as-of join: predictions and visits of one (vehicle, stop) are
    merged and walked backwards in time, carrying the nearest later visit to
    each prediction with skew-safe sequence windows, so no pairs are formed.
    With ``horizon_s``, visits later than that after the prediction do not count.
    """
    from fleetlake.operators.sequence import with_last_marked

    def backwards(ts):
        # Time read backwards, so "the latest earlier row" becomes "the earliest later row".
        return F.timestamp_micros(-F.unix_micros(ts))

    preds = predictions.withColumn("_at", backwards(F.col("collected_at"))).withColumn(
        "_rank", F.lit(1)
    ).withColumn("_is_visit", F.lit(False))
    seen = visits.select(
        "vehicle_id",
        "stop_id",
        backwards(F.col("arrived_at")).alias("_at"),
        F.lit(0).alias("_rank"),
        F.lit(True).alias("_is_visit"),
        F.struct(backwards(F.col("arrived_at")).alias("_at"), F.col("arrived_at")).alias("_visit"),
    )
    merged = preds.unionByName(seen, allowMissingColumns=True)
    carried = with_last_marked(
        merged,
        keys=["vehicle_id", "stop_id"],
        order=["_at", "_rank"],
        mark="_is_visit",
        value_col="_visit",
        out="_next",
        bucket_s=bucket_s,
    )
    within = F.lit(True)
    if horizon_s is not None:
        within = F.unix_seconds(F.col("_next.arrived_at")) - F.unix_seconds(F.col("collected_at")) <= horizon_s
    return (
        carried.where(~F.col("_is_visit"))
        .withColumn("observed_at", F.when(within, F.col("_next.arrived_at")))
        .drop("_at", "_rank", "_is_visit", "_visit", "_next")
    )


def prediction_accuracy(responses: DataFrame, visits: DataFrame) -> DataFrame:
    """Predicted arrival against the observed arrival of the same vehicle at the stop.

    The observed arrival is the first visit of the vehicle to the stop at or
    after the prediction was collected, however late; predictions without one keep
    a null ``observed_at``.
    """
    preds = predicted_instants(
        latest_per_key(responses, keys=list(PREDICTION_KEY), order=["ingested_at", "msg_offset"])
    ).select("line_id", "stop_id", "vehicle_id", "collected_at", "predicted", "predicted_at")
    matched = earliest_visit_after(preds, visits.select("vehicle_id", "stop_id", "arrived_at"))
    return matched.select(
        "line_id",
        "stop_id",
        "vehicle_id",
        "collected_at",
        "predicted",
        "predicted_at",
        "observed_at",
        (F.unix_seconds(F.col("observed_at")) - F.unix_seconds(F.col("predicted_at")))
        .cast("double")
        .alias("error_s"),
    )


def latest_prediction_before(
    visits: DataFrame,
    predictions: DataFrame,
    max_age_s: int | None = None,
    bucket_s: int = 3600,
) -> DataFrame:
    """Each stop visit with the latest prediction made for its vehicle and stop before arrival.

    An as-of join: visits and predictions of one (vehicle, stop) are merged in
    time order and the latest prediction is carried forward to each visit with
    skew-safe sequence windows, so no pairs are formed.  A prediction collected
    at the arrival instant counts as earlier; with ``max_age_s``, one older than that
    does not count.
    """
    from fleetlake.operators.sequence import with_last_marked

    preds = predictions.select(
        "vehicle_id",
        "stop_id",
        F.col("collected_at").alias("_at"),
        F.lit(0).alias("_rank"),
        F.lit(True).alias("_is_prediction"),
        F.struct(
            F.col("collected_at").alias("predicted_from"),
            "predicted_at",
            "line_id",
        ).alias("_prediction"),
    )
    seen = visits.select(
        "vehicle_id",
        "stop_id",
        F.col("arrived_at").alias("_at"),
        F.lit(1).alias("_rank"),
        F.lit(False).alias("_is_prediction"),
        "arrived_at",
        "departed_at",
    )
    merged = preds.unionByName(seen, allowMissingColumns=True)
    carried = with_last_marked(
        merged,
        keys=["vehicle_id", "stop_id"],
        order=["_at", "_rank"],
        mark="_is_prediction",
        value_col="_prediction",
        out="_latest",
        bucket_s=bucket_s,
    )
    fresh = F.lit(True)
    if max_age_s is not None:
        fresh = F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("_latest.predicted_from")) <= max_age_s
    return carried.where(~F.col("_is_prediction")).select(
        "vehicle_id",
        "stop_id",
        "arrived_at",
        "departed_at",
        F.when(fresh, F.col("_latest.line_id")).alias("line_id"),
        F.when(fresh, F.col("_latest.predicted_from")).alias("predicted_from"),
        F.when(fresh, F.col("_latest.predicted_at")).alias("predicted_at"),
    )


def punctuality(matched: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Share of stop visits within ``tolerance_s`` of their latest prediction, per line and hour."""
    error = (F.unix_seconds(F.col("arrived_at")) - F.unix_seconds(F.col("predicted_at"))).cast("double")
    return (
        matched.where(F.col("predicted_at").isNotNull())
        .withColumn("_error", error)
        .groupBy("line_id", hour_of(F.col("arrived_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.abs(F.col("_error")) <= tolerance_s).alias("on_time"),
            F.avg(F.abs(F.col("_error"))).alias("mean_abs_error_s"),
            F.avg(F.unix_seconds("arrived_at") - F.unix_seconds("predicted_from")).alias("mean_prediction_age_s"),
        )
        .withColumn("on_time_share", F.col("on_time") / F.col("visits"))
    )
