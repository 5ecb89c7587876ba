"""Column expressions shared by the operators: geography, time and JSON."""

from fleetlake.functions.geo import (
    EARTH_RADIUS_M,
    REGION,
    BoundingBox,
    grid_cell,
    haversine_m,
)
from fleetlake.functions.json import (
    decode_json,
    flatten_struct,
    infer_schema,
    is_json_object,
    json_text,
    parse_variant,
)
from fleetlake.functions.time import (
    elapsed_seconds,
    exact_seconds,
    hour_of,
    local_naive_to_utc,
    parse_event_time,
    partition_date,
    partition_hour,
)

__all__ = [
    "EARTH_RADIUS_M",
    "REGION",
    "BoundingBox",
    "grid_cell",
    "haversine_m",
    "decode_json",
    "flatten_struct",
    "infer_schema",
    "is_json_object",
    "json_text",
    "parse_variant",
    "elapsed_seconds",
    "exact_seconds",
    "hour_of",
    "local_naive_to_utc",
    "parse_event_time",
    "partition_date",
    "partition_hour",
]
