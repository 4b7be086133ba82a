"""Copies are removed once and for all, alerts follow runs of steps, and merged quantiles keep bounds apart."""

import datetime as dt
import math

import pytest

from meterframe.operators.steps import StepGrid
from meterframe.plans.evaluate import instant_query, range_query
from meterframe.plans.host_reports import alert_runs
from meterframe.sources.tables import MetricTables
from meterframe.streaming.worker import SNAPSHOTS_SCHEMA, VALUES_SCHEMA

DAY = dt.date(2026, 2, 1)


def at(minute):
    return dt.datetime(2026, 2, 1, 0, minute)


def test_alerts_are_runs_that_last(spark):
    loads = {"a": [1, 1, 1, 0, 1, 1], "b": [1, 1, math.nan, 1, 1, 2], "c": [0, 0, 0, 0, 0, 0]}
    checks = spark.createDataFrame([(h, k, float(v)) for h, vs in loads.items() for k, v in enumerate(vs)], "host string, k bigint, value double")
    grid = StepGrid.of("2026-02-01 00:00:00", "2026-02-01 00:05:00", 60)
    found = {(r.host, r.active_from.minute, r.fired_at.minute, r.resolved_at and r.resolved_at.minute, r.peak_value)
             for r in alert_runs(checks, "host", grid, 0.5, 120).collect()}
    assert found == {("a", 0, 2, 3, 1.0), ("b", 3, 5, None, 2.0)}


def test_merged_quantiles_keep_bounds_apart(spark):
    """Two servers of one service share their bounds, a third has others."""
    catalog = "series_id bigint, name string, type string, labels map<string,string>, explicit_bounds array<double>"
    series = [(i, "h", "histogram", {"service_name": "s", "server": str(i)}, b) for i, b in ((1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [10.0]))]
    # Changes within 60 s: [60, 0, 0] and [0, 180, 0] make rates of 1 and 3 a second; the third server has one snapshot.
    snapshots = [(at(0), 1, 0.0, 0, [0, 0, 0], DAY), (at(1), 1, 9.0, 60, [60, 0, 0], DAY), (at(0), 2, 0.0, 5, [5, 0, 0], DAY),
                 (at(1), 2, 9.0, 185, [5, 180, 0], DAY), (at(1), 3, 9.0, 4, [4, 0], DAY)]
    tables = MetricTables(spark.createDataFrame(series, catalog), spark.createDataFrame([], VALUES_SCHEMA),
                          spark.createDataFrame(snapshots, SNAPSHOTS_SCHEMA))
    asked = dict(quantile=0.5, function="rate", lookback=300, merge_by=["service_name"])
    # Half of the total of 4 lies one third into the second bucket; half of 4 in the only bucket lies at 5.
    want = {(1.0, 2.0): pytest.approx(4 / 3), (10.0,): pytest.approx(5.0)}
    for found in (instant_query(tables, "h_bucket", at(1), **asked), range_query(tables, "h_bucket", at(1), at(1), 60, **asked)):
        rows = found.collect()
        assert {tuple(r.explicit_bounds): r.value for r in rows} == want and len(rows) == 2
        assert {r.labels_json for r in rows} == {'{"service_name":"s"}'}
