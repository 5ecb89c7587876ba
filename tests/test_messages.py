"""Topic and response queries against brute-force Python decoding of the same rows."""

import json
import math
import os
from datetime import datetime, timedelta, timezone

import duckdb

from fleetlake.plans import feeds


def _rows(tables, table, where=""):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(tables, f"{table}.parquet")
    return con.execute(f"SELECT * FROM read_parquet('{path}') {where}").fetchall()


def _load(value):
    """A message or body as a Python object, or None when it is not one JSON value."""
    if value is None:
        return None
    text = value.decode("utf-8") if isinstance(value, (bytes, bytearray)) else value
    try:
        return json.loads(text)
    except ValueError:
        return None


def _long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        return int(v)
    if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
        return int(v)
    return None


def _double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return None if (isinstance(v, float) and math.isnan(v)) else float(v)
    return None


def test_json_decode_matches_python(spark, tables):
    got = {r.offset: r for r in feeds.json_decode(spark, tables).collect()}
    rows = _rows(tables, "feed_messages", "WHERE topic = 'transit.positions'")
    assert len(got) == len(rows)
    for row in rows:
        offset, value = row[2], row[6]
        obj = _load(value)
        r = got[offset]
        assert r.ok == isinstance(obj, dict), offset
        if not isinstance(obj, dict):
            assert r.cl is None and r.vs is None
            continue
        assert r.cl == _long(obj.get("cl")) and r.qv == _long(obj.get("qv")) and r.sl == _long(obj.get("sl"))
        assert r.c == obj.get("c") and r.lt0 == obj.get("lt0") and r.data_coleta == obj.get("data_coleta")
        vs = obj.get("vs")
        if vs is None:
            assert r.vs is None
        else:
            assert [(v.p, v.a, v.ta, v.py, v.px) for v in r.vs] == [
                (x.get("p"), x.get("a"), x.get("ta"), _double(x.get("py")), _double(x.get("px"))) for x in vs
            ]


def test_topic_routing_matches_python(spark, tables):
    got = sorted((r.feed, r.offset, r.record_key) for r in feeds.topic_routing(spark, tables).collect())
    keys = {"transit.positions": ("positions", "cl"), "transit.line_positions": ("line_positions", "p"),
            "transit.predictions": ("predictions", "cp"), "transit.lines": ("lines", "cl")}
    want = []
    for row in _rows(tables, "feed_messages"):
        topic, offset, value = row[0], row[2], row[6]
        if topic not in keys:
            continue
        feed, field = keys[topic]
        obj = _load(value)
        key = obj.get(field) if isinstance(obj, dict) else None
        if isinstance(key, float) and key.is_integer():
            key = int(key)
        want.append((feed, offset, None if key is None else str(key)))
    assert got == sorted(want)


def test_message_encode_keeps_nulls(spark, tables):
    got = [json.loads(r.value.decode("utf-8")) for r in feeds.message_encode(spark, tables).collect()]
    cols = ["cl", "lc", "lt", "sl", "tl", "tp", "ts"]
    want = [dict(zip(cols, r)) for r in _rows(tables, "line_catalog")]
    assert all(set(g) == set(cols) for g in got)
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(key, got)) == sorted(map(key, want))


RECORD_KEYS = {"positions": "l", "line_positions": "vs", "predictions": "ps", "garage": "e"}


def _accepted(tables, feed=None):
    for rid, f, request_key, collected_at, status, body in _rows(tables, "api_responses"):
        if feed is not None and f != feed:
            continue
        obj = _load(body)
        if status != 200 or obj is None:
            continue
        arr = obj.get(RECORD_KEYS[f]) if f in RECORD_KEYS and isinstance(obj, dict) else (obj if f not in RECORD_KEYS else None)
        if not isinstance(arr, list) or not arr:
            continue
        yield rid, f, request_key, collected_at, obj, arr


def test_normalize_root_matches_python(spark, tables):
    got = sorted((r.response_id, r.element_index, json.dumps(json.loads(r.record), sort_keys=True))
                 for r in feeds.normalize_root(spark, tables).collect())
    want = sorted((rid, i, json.dumps(e, sort_keys=True))
                  for rid, f, _, _, _, arr in _accepted(tables) if f in ("lines", "stops", "corridors")
                  for i, e in enumerate(arr))
    assert got == want


def test_collector_publish_matches_python(spark, tables):
    got = sorted((r.topic, json.dumps(json.loads(r.value), sort_keys=True)) for r in feeds.collector_publish(spark, tables).collect())
    fields = {
        "positions": ["c", "cl", "sl", "lt0", "lt1", "qv", "vs"],
        "line_positions": ["p", "a", "ta", "py", "px"],
        "predictions": ["cp", "np", "py", "px", "vs"],
        "lines": ["cl", "lc", "lt", "sl", "tl", "tp", "ts"],
        "stops": ["cp", "np", "ed", "py", "px"],
        "corridors": ["cc", "nc"],
        "garage": ["c", "a", "v"],
    }
    want = []
    for rid, f, request_key, collected_at, obj, arr in _accepted(tables):
        stamp = collected_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        for e in arr:
            rec = {k: e.get(k) for k in fields[f]}
            if f in ("line_positions", "predictions"):
                rec["line_id"] = int(request_key) if request_key and request_key.isdigit() else None
            rec["collected_at"] = stamp
            want.append(("transit." + f, json.dumps(rec, sort_keys=True)))
    # Whole-valued numbers may be written without their fraction; compare parsed values.
    norm = lambda s: json.dumps(json.loads(s, parse_float=float, parse_int=float), sort_keys=True)
    assert [(t, norm(v)) for t, v in got] == sorted((t, norm(v)) for t, v in want)


def test_fleet_positions_vehicles_in_order(spark, tables):
    got = sorted((r.response_id, r.line_id, json.dumps([list(v) for v in (r.vehicles or [])]))
                 for r in feeds.feed_fleet_positions(spark, tables).collect())
    want = sorted((rid, _long(l.get("cl")), json.dumps([[v.get("p"), v.get("a"), v.get("ta"), _double(v.get("py")), _double(v.get("px"))] for v in (l.get("vs") or [])]))
                  for rid, _, _, _, _, arr in _accepted(tables, "positions") for l in arr)
    assert got == want


def test_predictions_feed_matches_python(spark, tables):
    got = sorted((r.response_id, r.stop_id, len(r.vehicles or [])) for r in feeds.feed_predictions(spark, tables).collect())
    want = sorted((rid, _long(s.get("cp")), len(s.get("vs") or []))
                  for rid, _, _, _, _, arr in _accepted(tables, "predictions") for s in arr)
    assert got == want


def test_silver_lines_keeps_latest_entry(spark, tables):
    got = sorted(tuple(r) for r in feeds.silver_lines_refresh(spark, tables).select("cl", "lt", "sl", "collected_at").collect())
    best = {}
    for row in _rows(tables, "feed_messages", "WHERE topic = 'transit.lines'"):
        offset, value = row[2], row[6]
        obj = _load(value)
        if not isinstance(obj, dict) or _long(obj.get("cl")) is None:
            continue
        from datetime import datetime
        local = datetime.fromisoformat(obj["data_coleta"])
        at = (local + timedelta(hours=3)).replace(tzinfo=None)
        cl = _long(obj["cl"])
        if cl not in best or (at, offset) > best[cl][0]:
            best[cl] = ((at, offset), (cl, obj.get("lt"), _long(obj.get("sl")), at))
    assert got == sorted(v for _, v in best.values())


def test_flatten_struct_uses_dotted_names(spark):
    from fleetlake.functions.json import flatten_struct

    df = spark.createDataFrame([(1, ((2, "x"), [1, 2]))], "id int, r struct<a:struct<b:int,c:string>,d:array<int>>")
    flat = flatten_struct(df, "r")
    assert flat.columns == ["id", "r.a.b", "r.a.c", "r.d"]
    assert tuple(flat.first()) == (1, 2, "x", [1, 2])


def test_watchlist_text_files(spark, tmp_path):
    from fleetlake.sources.watchlist import read_watchlist_text, watchlist_keys

    (tmp_path / "line_ids.txt").write_bytes(b"# watched lines\r\n28953\r\n  28953  \r\n\r\n22739\r\n<line>")
    (tmp_path / "line_codes.txt").write_bytes(b"6849-10\r\n6849-10\r\n")
    keys = watchlist_keys(read_watchlist_text(spark, str(tmp_path)))
    assert sorted(tuple(r) for r in keys.collect()) == [
        ("line_codes.txt", "6849-10"),
        ("line_ids.txt", "22739"),
        ("line_ids.txt", "28953"),
        ("line_ids.txt", "<line>"),
    ]
