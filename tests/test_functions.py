"""Column functions: float text, label maps, attribute text, time buckets."""

import struct
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterframe.functions.floats import integral_or_float_text, python_float_text
from meterframe.functions.labels import (
    attribute_text,
    attributes_to_labels,
    labels_json,
    merge_resource_labels,
    parse_labels,
    public_labels,
    with_name_label,
)
from meterframe.functions.timeutil import nanos_text_to_timestamp, time_bucket

FIXED = [1e7, 5e-4, 1.0, 0.1, 2e23, 1e-5, 123456789.125, -0.0, 0.0, 1e16, 1e22, 0.005, 10.0, -2.5, 1e-4,
         9.999e15, 1.5e300, 0.30000000000000004, 1 / 3, 2.0, 1234567890123456.0, 0.25, -1e-7,
         float("nan"), float("inf"), float("-inf")]


def _texts(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return df.select("x", python_float_text("x").alias("p"), integral_or_float_text("x").alias("i")).collect()


def test_float_text_matches_python(spark):
    for r in _texts(spark, FIXED):
        assert r.p == repr(r.x), r


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300)
                .filter(lambda v: v == 0 or abs(v) > 1e-300), min_size=50, max_size=200))
def test_float_text_matches_python_on_random_doubles(spark, values):
    for r in _texts(spark, values):
        assert r.p == repr(r.x), r


def test_integral_text(spark):
    rows = _texts(spark, [42.0, 42.5, 2.0, -3.0, 0.25, 1e-05, 1e15])
    assert [r.i for r in rows] == ["42", "42.5", "2", "-3", "0.25", "1e-05", "1000000000000000"]


def test_attribute_text_cases(spark):
    # (string, bool, int, double) fields; the first one set wins
    rows = [("hello", None, None, None), (None, True, None, None), (None, False, None, None),
            (None, None, "42", None), (None, None, "0042", None), (None, None, None, 42.0),
            (None, None, None, 42.5), (None, None, None, None)]
    df = spark.createDataFrame(rows, "s string, b boolean, i string, d double")
    v = F.struct(F.col("s").alias("string_value"), F.col("b").alias("bool_value"),
                 F.col("i").alias("int_value"), F.col("d").alias("double_value"))
    got = [r.t for r in df.select(attribute_text(v).alias("t")).collect()]
    assert got == ["hello", "true", "false", "42", "42", "42", "42.5", ""]


def _kv(key, s=None, b=None, i=None, d=None):
    return (key, (s, b, i, d))


KV_SCHEMA = ("a array<struct<key:string,value:struct<string_value:string,bool_value:boolean,"
             "int_value:string,double_value:double>>>")


def test_attributes_to_labels_rules(spark):
    attrs = [
        _kv("telemetry.sdk.name", s="x"), _kv("otel.scope.name", s="x"), _kv("otel.library.name", s="x"),
        _kv("custom.telemetry.sdk.name", s="kept"), _kv("service.name", s="svc"), _kv("empty"),
        _kv("valid", s="value"), _kv("dup", s="first"), _kv("dup", s="second"), _kv("dup"),
        _kv("a.b", s="dotted"), _kv("a_b", s="underscore"),
    ]
    df = spark.createDataFrame([(attrs,)], KV_SCHEMA)
    m = df.select(attributes_to_labels(F.col("a")).alias("m")).first().m
    assert m == {"custom_telemetry_sdk_name": "kept", "service_name": "svc", "valid": "value",
                 "dup": "second", "a_b": "underscore"}


def test_resource_labels_win(spark):
    df = spark.createDataFrame([({"method": "GET", "k": "point"}, {"service_name": "test-service", "k": "res"})],
                               "p map<string,string>, r map<string,string>")
    m = df.select(merge_resource_labels(F.col("p"), F.col("r")).alias("m")).first().m
    assert m == {"method": "GET", "service_name": "test-service", "k": "res"}


def test_labels_json_canonical_and_round_trip(spark):
    # Made-up label values with quotes, control characters and non-ASCII text.
    m = {"b": 'x"é\n東', "a": "1", "A": "q\\z", "z ": "trailing "}
    df = spark.createDataFrame([(m,), ({},)], "m map<string,string>")
    rows = df.select(labels_json("m").alias("j")).collect()
    assert rows[0].j == '{"A":"q\\\\z","a":"1","b":"x\\"é\\n東","z ":"trailing "}'
    assert rows[1].j == "{}"
    back = df.select(parse_labels(labels_json("m")).alias("m")).collect()
    assert back[0].m == m and back[1].m == {}
    bad = spark.createDataFrame([('["not", "an", "object"]',), ("not json",)], "t string")
    assert [r.m for r in bad.select(parse_labels("t").alias("m")).collect()] == [None, None]


def test_name_label_and_public_labels(spark):
    df = spark.createDataFrame([({"__name__": "stored", "_agent": "x", "agent_": "y"},)], "m map<string,string>")
    r = df.select(with_name_label("m", F.lit("metric")).alias("keep"),
                  with_name_label("m", F.lit("metric"), override=True).alias("over"),
                  public_labels("m").alias("pub")).first()
    assert r.keep["__name__"] == "stored" and r.over["__name__"] == "metric"
    assert r.pub == {"__name__": "stored", "agent_": "y"}


def test_time_bucket_origin_is_monday_2000_01_03(spark):
    df = spark.createDataFrame([(datetime(2026, 2, 4, 13, 30, tzinfo=timezone.utc),)], "t timestamp")
    r = df.select(time_bucket("t", 3600).alias("h"), time_bucket("t", 7 * 86400).alias("w")).first()
    assert r.h.replace(tzinfo=None) == datetime(2026, 2, 4, 13, 0)
    assert r.w.replace(tzinfo=None) == datetime(2026, 2, 2)  # a Monday


def test_nanos_round_half_up(spark):
    df = spark.createDataFrame([("1640995200000000499",), ("1640995200000000500",)], "n string")
    got = [r.t for r in df.select(nanos_text_to_timestamp("n").alias("t")).collect()]
    assert [g.microsecond for g in got] == [0, 1]
