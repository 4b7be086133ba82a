"""Small made-up tables whose results were worked out by hand: ties, NaN, missing labels and equal times."""

import math
from datetime import datetime, timezone

import pytest

from meterframe.operators import catalog
from meterframe.operators.sampling import downsample_last, latest_at
from meterframe.operators.selection import in_time_range, restrict_to, select_series

NAN = float("nan")


def at(minute, second=0, day=2):
    return datetime(2026, 2, day, 10, minute, second, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        (1, "requests_total", "counter", {"service": "cart", "zone": "a"}),
        (2, "requests_total", "counter", {"service": "cart "}),
        (3, "requests_total", "gauge", {"zone": "a", "service": "cart", "_tmp": "x"}),
        (4, "latency", "histogram", {"service": "Cart"}),
        (5, "latency_count", "counter", {}),
        (6, "latency_sum_sum", "counter", {"9th": "x", "a-b": "y"}),
        (7, "queue.size", "gauge", {"__name__": "stored", "service": "cart"}),
        (8, "requests_total\n", "gauge", {"zone": "é"}),
    ]
    return spark.createDataFrame(rows, "series_id long, name string, type string, labels map<string,string>")


def ids(df):
    return sorted(r.series_id for r in df.collect())


def test_selection(series):
    assert ids(select_series(series, name="requests_total")) == [1, 2, 3]
    assert ids(select_series(series, labels={"service": "cart"})) == [1, 3, 7]
    assert ids(select_series(series, name="requests_total", labels={"service": "cart", "zone": "a"}, kind="counter")) == [1]
    assert ids(select_series(series, labels={"zone": ""})) == []
    assert ids(select_series(series, kind=["gauge", "histogram"])) == [3, 4, 7, 8]
    with pytest.raises(ValueError):
        select_series(series, kind="summary")


def test_label_discovery(series):
    assert [r.label for r in catalog.label_names(series).collect()] == ["9th", "__name__", "_tmp", "a-b", "service", "zone"]
    assert [r.value for r in catalog.label_values(series, "service").collect()] == ["Cart", "cart", "cart "]
    assert [r.value for r in catalog.label_values(series, "zone").collect()] == ["a", "é"]
    assert catalog.label_values(series, "host").count() == 0
    assert [r.value for r in catalog.label_values(series, "__name__").collect()] == [
        "latency", "latency_count", "latency_sum_sum", "queue.size", "requests_total", "requests_total\n"]


def test_series_list_keeps_a_stored_name(series):
    assert {r.labels_json for r in catalog.series_list(series, ["queue.size", "latency_count", "absent"]).collect()} == {
        '{"__name__":"stored","service":"cart"}', '{"__name__":"latency_count"}'}


def test_kinds_and_name_resolution(series):
    kinds = {r.name: (r.kinds, r.has_histogram, r.series_count) for r in catalog.metric_kinds(series).collect()}
    assert kinds["requests_total"] == (["counter", "gauge"], False, 3) and kinds["latency"] == (["histogram"], True, 1)
    found = {r.name: (r.base_name, r.component, r.resolved) for r in catalog.resolve_names(series).collect()}
    assert found["latency"] == ("latency", None, "histogram")
    assert found["latency_count"] == ("latency", "count", "component")
    # The stem, latency_sum, is no histogram itself.
    assert found["latency_sum_sum"] == ("latency_sum_sum", None, "samples")


def test_names_that_need_quotes(series):
    assert {r.series_id: (r.name_ok, r.bad_label_keys) for r in catalog.names_audit(series).collect()} == {
        6: (True, ["9th", "a-b"]), 7: (False, []), 8: (False, [])}


SAMPLES = [
    ("m", {"service": "a", "host": "1"}, 0, 1.0), ("m", {"service": "a", "host": "2"}, 0, 4.0), ("m", {"service": "a"}, 1, -2.0),
    ("m", {"host": "1"}, 0, 3.0), ("k", {"service": ""}, 0, 5.0), ("m", {"service": "b"}, 0, NAN), ("m", {"service": "b"}, 0, 7.0),
]


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (1, at(0), 10.0), (1, at(4, 59), 12.0), (1, at(4, 59), 11.0), (1, at(5), 3.0), (1, at(14, 30), 4.0), (1, at(14, 30), 4.0),
        (2, at(1), 1.0), (2, at(1), NAN), (2, at(0, day=3), 9.0), (3, at(30), -1.0),
    ]
    return spark.createDataFrame([(s, t, v, t.date()) for s, t, v in rows], "series_id long, time timestamp, value double, date date")


def rows_of(df, time):
    found = df.selectExpr("series_id", f"unix_seconds({time}) AS s", "value").collect()
    return {(r.series_id, r.s): str(r.value) for r in found}


def test_last_value_of_each_bucket(values):
    """Equal times: the larger value, and NaN is larger than any number.  A counter's drop stays."""
    def s(*when, **day):
        return int(at(*when, **day).timestamp())
    assert rows_of(downsample_last(values, 300), "bucket_time") == {
        (1, s(0)): "12.0", (1, s(5)): "3.0", (1, s(10)): "4.0", (2, s(0)): "nan", (2, s(0, day=3)): "9.0", (3, s(30)): "-1.0"}
    assert rows_of(latest_at(values, at(14, 29)), "time") == {(1, s(5)): "3.0", (2, s(1)): "nan"}
    assert rows_of(latest_at(values, at(30)), "time") == {(1, s(14, 30)): "4.0", (2, s(1)): "nan", (3, s(30)): "-1.0"}


def test_ranges_hold_both_ends(values, series):
    assert in_time_range(values, at(4, 59), at(14, 30)).count() == 5
    assert in_time_range(values, None, at(0)).count() == 1 and in_time_range(values, at(30), None).count() == 2
    assert ids(restrict_to(values, select_series(series, labels={"zone": "a"}))) == [1] * 6 + [3]
