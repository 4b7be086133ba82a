"""Plan shape: filters reach the Parquet scan, only needed columns are read,
no Python runs outside payload decoding, and trailing windows need no
non-equi join."""

import re

import pytest

from meterframe.operators.selection import select_series
from meterframe.plans import histogram_reports as hr
from meterframe.plans import sample_reports as sr
from meterframe.sources.tables import read_series


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_time_and_date_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(sr.rate_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), IsNotNull(date), GreaterThanOrEqual(time" in plan
    assert "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan
    assert re.search(r"PushedFilters: \[[^]]*In\(series_id, \[", plan) or re.search(r"PushedFilters: \[[^]]*series_id", plan)
    catalog = select_series(read_series(spark, sf001), name="http_server_requests_total")
    assert "EqualTo(name,http_server_requests_total)" in _plan(catalog)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(sr.gauge_downsample(spark, sf001))
    for line in plan.splitlines():
        if "metric_values.parquet" in line and "ReadSchema" in line:
            assert "ReadSchema: struct<time:timestamp,series_id:bigint,value:double" in line


@pytest.mark.parametrize("job", [sr.rate_range, sr.request_rate_by_status, sr.counter_raw_increase,
                                 hr.latency_quantile_steps, hr.latency_quantile_merged_by_service,
                                 hr.latency_bucket_rates])
def test_no_python_and_no_nested_loop_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonMapInArrow" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [hr.latency_changes, hr.latency_quantile_steps, hr.latency_quantile_merged_by_service, hr.latency_change_quantile_at])
def test_changes_between_snapshots_read_them_once(spark, sf001, job):
    found = job(spark, sf001)
    found.collect()
    # In the final plan, a reused shuffle stands for all that lies below it.
    plan = _plan(found).split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    assert len(re.findall(r"FileScan parquet .*metric_histograms\.parquet", plan)) == 1
