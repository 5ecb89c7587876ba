"""Wire schemas of the feeds and the specs that route them.

Field names are the ones the feed sends; readable names are given where records
become tables.  Integral fields are declared as longs; the JSON decoder reads
them leniently (``4.0`` is 4).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One vehicle of a fleet snapshot: id, accessible, report time as text, lat, lon.
VEHICLE = _struct(
    ("p", StringType()),
    ("a", BooleanType()),
    ("ta", StringType()),
    ("py", DoubleType()),
    ("px", DoubleType()),
)

# One line of a fleet snapshot, vehicles nested.
LINE_SNAPSHOT = _struct(
    ("c", StringType()),
    ("cl", LongType()),
    ("sl", LongType()),
    ("lt0", StringType()),
    ("lt1", StringType()),
    ("qv", LongType()),
    ("vs", ArrayType(VEHICLE)),
)

# One predicted vehicle at a stop: as VEHICLE plus the predicted local arrival t.
PREDICTED_VEHICLE = _struct(
    ("p", StringType()),
    ("t", StringType()),
    ("a", BooleanType()),
    ("ta", StringType()),
    ("py", DoubleType()),
    ("px", DoubleType()),
)

# One stop of a prediction response.
PREDICTION_STOP = _struct(
    ("cp", LongType()),
    ("np", StringType()),
    ("py", DoubleType()),
    ("px", DoubleType()),
    ("vs", ArrayType(PREDICTED_VEHICLE)),
)

# One line catalogue entry.
LINE_ENTRY = _struct(
    ("cl", LongType()),
    ("lc", BooleanType()),
    ("lt", StringType()),
    ("sl", LongType()),
    ("tl", LongType()),
    ("tp", StringType()),
    ("ts", StringType()),
)

# One stop catalogue entry.
STOP_ENTRY = _struct(
    ("cp", LongType()),
    ("np", StringType()),
    ("ed", StringType()),
    ("py", DoubleType()),
    ("px", DoubleType()),
)

# One corridor catalogue entry.
CORRIDOR_ENTRY = _struct(("cc", LongType()), ("nc", StringType()))

# One garage vehicle and one garage area (company c, area a, vehicles v).
GARAGE_VEHICLE = _struct(("p", StringType()), ("py", DoubleType()), ("px", DoubleType()))
GARAGE_AREA = _struct(("c", LongType()), ("a", LongType()), ("v", ArrayType(GARAGE_VEHICLE)))

# Response envelopes: the clock hr plus the record array under its key.
FLEET_RESPONSE = _struct(("hr", StringType()), ("l", ArrayType(LINE_SNAPSHOT)))
LINE_POSITIONS_RESPONSE = _struct(("hr", StringType()), ("vs", ArrayType(VEHICLE)))
PREDICTIONS_RESPONSE = _struct(("hr", StringType()), ("ps", ArrayType(PREDICTION_STOP)))
GARAGE_RESPONSE = _struct(("hr", StringType()), ("e", ArrayType(GARAGE_AREA)))

# Messages on the topics carry one flattened record plus its naive local collection time.
COLLECTED_AT_FIELD = "data_coleta"


@dataclass(frozen=True)
class FeedSpec:
    """How one feed travels: its topic, record schema, record path and key field.

    ``record_key`` is None for a feed whose body is a root array; otherwise it
    names the array under the response object that holds the records.
    """

    feed: str
    topic: str
    record: StructType
    record_key: str | None
    key_field: str | None
    envelope: StructType | None = None


FEEDS: dict[str, FeedSpec] = {
    "positions": FeedSpec(
        "positions", "transit.positions", LINE_SNAPSHOT, "l", "cl", FLEET_RESPONSE
    ),
    "line_positions": FeedSpec(
        "line_positions",
        "transit.line_positions",
        VEHICLE,
        "vs",
        "p",
        LINE_POSITIONS_RESPONSE,
    ),
    "predictions": FeedSpec(
        "predictions",
        "transit.predictions",
        PREDICTION_STOP,
        "ps",
        "cp",
        PREDICTIONS_RESPONSE,
    ),
    "lines": FeedSpec("lines", "transit.lines", LINE_ENTRY, None, "cl"),
    "stops": FeedSpec("stops", "transit.stops", STOP_ENTRY, None, "cp"),
    "corridors": FeedSpec("corridors", "transit.corridors", CORRIDOR_ENTRY, None, "cc"),
    "garage": FeedSpec("garage", "transit.garage", GARAGE_AREA, "e", None, GARAGE_RESPONSE),
}

# The topics the raw layer consumes, each routed to its feed.
TOPIC_FEEDS: dict[str, str] = {
    "transit.positions": "positions",
    "transit.line_positions": "line_positions",
    "transit.predictions": "predictions",
    "transit.lines": "lines",
}
