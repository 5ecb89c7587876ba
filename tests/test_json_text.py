"""Bare NaN values in JSON, and reports without a whole position; all messages are made up."""

import json
import random

from pyspark.sql import functions as F

from fleetlake.functions.json import decode_json, parse_variant, without_nan
from fleetlake.operators.live import vehicle_reports


def _replaced(spark, texts):
    return [r.t for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(without_nan(F.col("t")).alias("t")).collect()]


def test_nan_inside_strings_stays(spark):
    texts = {
        '{"a": "x: NaN, y", "b": NaN}': '{"a": "x: NaN, y", "b": null}',
        '[NaN,-NaN, +NaN,NaN]': "[null,null, null,null]",
        r'{"a": "\"NaN, NaN\\", "b": -NaN}': r'{"a": "\"NaN, NaN\\", "b": null}',
        '{"NaN": -1, "N": NaN}': '{"NaN": -1, "N": null}',
        '{"a": NaNa}': '{"a": NaNa}',
        '{"a": "NaN': '{"a": "NaN',
        "NaN": "null",
    }
    assert _replaced(spark, texts) == list(texts.values())


def test_values_equal_a_json_parser(spark):
    rng = random.Random(6)
    parts = ["NaN", ", NaN", ": ", '"', "\\", "N", "-", "é", "[", "a,"]

    def value(depth):
        kind = rng.randint(0, 5 if depth else 3)
        if kind == 0:
            return float("nan")
        if kind == 1:
            return rng.randint(-9, 9)
        if kind < 4:
            return "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))
        return [value(depth - 1) for _ in range(rng.randint(0, 4))]

    texts = [json.dumps({"v": value(3), "s": "x: NaN, " * rng.randint(0, 3)}, ensure_ascii=False) for _ in range(500)]
    texts.append(json.dumps({"v": ["NaN, " * 50_000, float("nan")] * 3}))  # long strings must not exhaust the stack
    for before, after in zip(texts, _replaced(spark, texts)):
        assert json.loads(after) == json.loads(before, parse_constant=lambda name: None)
    df = spark.createDataFrame([('{"a": "x: NaN, y", "q": NaN}',)], "t string")
    decoded = df.select(decode_json(F.col("t"), spark.createDataFrame([], "a string, q bigint").schema).alias("r"), parse_variant(F.col("t")).isNotNull().alias("ok")).first()
    assert (decoded.r.a, decoded.r.q, decoded.ok) == ("x: NaN, y", None, True)


def test_report_with_one_coordinate_does_not_count(spark):
    def message(offset, py, px):
        body = {"p": f"V{offset}", "a": True, "ta": "2026-03-02T10:00:00Z", "py": py, "px": px}
        return ("transit.line_positions", 0, offset, bytearray(json.dumps(body).encode()))

    rows = [message(1, -23.5, -46.6), message(2, None, -46.6), message(3, -23.5, None), message(4, 0.0, 0.0), message(5, 0.0, -46.6)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    messages = messages.withColumn("timestamp", F.current_timestamp())
    assert sorted(r.vehicle_id for r in vehicle_reports(messages).collect()) == ["V1", "V5"]
