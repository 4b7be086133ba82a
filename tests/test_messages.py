"""Stream messages: encode/decode round trip, reasons, validation."""

import json

from meterframe.functions.labels import labels_json
from meterframe.operators.messages import decode_messages, validate_points


def test_decode_reasons_and_validation(spark):
    ok = {"name": "m", "description": "", "unit": "1", "type": "gauge", "timestamp_nano": 1640995200000000000,
          "attributes": {"a": "b"}, "value": 1.5}
    rows = [
        ("1-0", json.dumps(ok)),
        ("1-1", None),
        ("1-2", ""),
        ("1-3", '["not", "an", "object"]'),
        ("1-4", json.dumps(ok)[:20]),
        ("1-5", json.dumps({**ok, "type": "summary"})),
        ("1-6", json.dumps({k: v for k, v in ok.items() if k != "unit"})),
        ("1-7", json.dumps({**ok, "value": None})),
        ("1-8", json.dumps({**ok, "type": "histogram", "value": None, "sum": 1.0, "bucket_counts": []})),
        ("1-9", json.dumps({**ok, "value": "NaN"}).replace('"NaN"', "NaN")),
    ]
    df = spark.createDataFrame(rows, "message_id string, data string")
    v = {r.message_id: r for r in validate_points(decode_messages(df)).collect()}
    assert v["1-0"].valid and v["1-0"].time.microsecond == 0
    for mid in ("1-1", "1-2", "1-3", "1-4", "1-5", "1-6", "1-7", "1-8"):
        assert not v[mid].valid and v[mid].reason, mid
    assert v["1-9"].valid and v["1-9"].value != v["1-9"].value  # NaN is a value


def test_mistyped_and_damaged_messages_get_a_reason(spark):
    # Messages made up for this test.
    ok = {"name": "m", "description": "", "unit": "1", "type": "gauge", "timestamp_nano": 1640995200000000000,
          "attributes": {"a": "b"}, "value": 1.5}
    text = json.dumps(ok)
    bad = [{**ok, k: v} for k, v in [
        ("name", 5), ("unit", True), ("description", {}), ("type", 1), ("timestamp_nano", "7"), ("timestamp_nano", 1.5),
        ("timestamp_nano", 10 ** 30), ("attributes", {"a": 1}), ("attributes", {"a": None}), ("attributes", []),
        ("value", "x"), ("value", True), ("sum", []), ("count", 2.5), ("bucket_counts", ["x"]),
        ("bucket_counts", [1, None]), ("explicit_bounds", "text"), ("explicit_bounds", [None])]]
    bad = [json.dumps(b) for b in bad] + [text + " more", text + text, text + "," + text, text + "]", text[:-1],
                                          text + "]} anything at all", text + '],"x":[1', text + "} more", text + ',"x":{}',
                                          text.replace('"', "'"), " \n\t", "7", "{}"]
    good = [text, "\n\t " + text + " \n", text.replace('"a": "b"', '"a": "first", "a": "b"'),
            text.replace('"value"', '"unknown": {"x": [1, "y"]}, "value"'), json.dumps({**ok, "sum": None})]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(good + bad)], "message_id int, data string")
    rows = decode_messages(df).withColumn("labels_json", labels_json("labels")).collect()
    for r in rows:
        if r.message_id < len(good):
            assert (r.reason, r.name, r.labels_json, r.value) == (None, "m", '{"a":"b"}', 1.5), r
        else:
            assert r.reason and r.name is None and r.labels is None, r


def _plain_decode(data):
    """Whether a message decodes and holds a storable point, read in plain Python."""
    if not data or not data.strip():
        return False, False
    try:
        o = json.loads(data)
    except ValueError:
        return False, False
    if not isinstance(o, dict):
        return False, False
    if any(o.get(f) is None for f in ("name", "description", "unit", "type", "timestamp_nano", "attributes")):
        return False, False
    if o["type"] not in ("counter", "gauge", "histogram") or not isinstance(o["timestamp_nano"], int):
        return False, False
    if o["type"] == "histogram":
        return True, all(o.get(f) is not None for f in ("sum", "count", "bucket_counts"))
    return True, o.get("value") is not None


def test_point_log_decodes_like_plain_python(spark):
    import os

    import duckdb

    for sub in ("sf0.01", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], sub)
        rows = duckdb.connect().execute(
            f"SELECT message_id, data FROM '{root}/point_messages.parquet'").fetchall()
        want = sorted((mid,) + _plain_decode(d) for mid, d in rows)
        df = spark.read.parquet(f"{root}/point_messages.parquet")
        got = sorted((r.message_id, r.name is not None, r.valid)
                     for r in validate_points(decode_messages(df)).collect())
        assert got == want
