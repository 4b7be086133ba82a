"""Service reports agree with the plain queries they combine."""

import pytest
from pyspark.sql import functions as F

from meterframe.plans import service_reports as sr
from meterframe.plans.evaluate import range_query
from meterframe.plans.histogram_reports import LATENCY, MONTH_END, MONTH_START, latency_quantile_merged_by_service
from meterframe.plans.sample_reports import REQUESTS
from meterframe.sources.tables import MetricTables
from tests.oracle import diff, duck, rows_of, sql_rows


def _by_group(rows, value="value"):
    return {(r.labels_json, r.time): r[value] for r in rows}


def test_health_combines_rates_and_latencies(spark, sf001):
    t = MetricTables.load(spark, sf001)
    rows = sr.service_health(spark, sf001).collect()
    key = {r: ('{"service_name":"%s"}' % r.service_name if r.service_name else "{}", r.time) for r in rows}
    rates = _by_group(range_query(t, REQUESTS, MONTH_START, MONTH_END, 21600, function="rate", lookback=21600, agg="sum",
                                  by=["service_name"]).collect())
    latencies = {}
    for r in latency_quantile_merged_by_service(spark, sf001, q=0.95, step=21600, lookback=21600).collect():
        latencies[r.labels_json, r.time] = max(r.value, latencies.get((r.labels_json, r.time), r.value))
    assert {key[r]: r.request_rate for r in rows if r.request_rate is not None} == pytest.approx(rates)
    assert {key[r] for r in rows if r.latency_p95 is not None} == set(latencies)
    for r in rows:
        if r.request_rate:
            assert 0 <= r.error_rate <= r.request_rate * (1 + 1e-9) and r.error_share == r.error_rate / r.request_rate


def test_merged_quantile_is_a_range_query_too(spark, sf001):
    t = MetricTables.load(spark, sf001)
    want = _by_group(latency_quantile_merged_by_service(spark, sf001).collect())
    got = _by_group(range_query(t, f"{LATENCY}_bucket", MONTH_START, MONTH_END, 3600, quantile=0.99, function="rate",
                                lookback=3600, merge_by=["service_name"]).collect())
    assert got == pytest.approx(want)


def test_daily_requests_match_checking_sql(spark, sf001, odd):
    for root in (sf001, odd):
        got, want = rows_of(sr.daily_requests_from_latency(spark, root)), sql_rows(duck(root), sr.DAILY_REQUESTS_SQL)
        assert got and diff(got, want) == ([], [])


def test_peaks_are_those_of_the_minute_by_minute_rates(spark, sf001):
    t = MetricTables.load(spark, sf001)
    peaks = sr.peak_traffic(spark, sf001).collect()
    assert len(peaks) == 28 * len({r.service_name for r in peaks})
    busiest = max(peaks, key=lambda r: r.peak_rate)
    day = range_query(t, REQUESTS, f"{busiest.date} 00:00:00", f"{busiest.date} 23:59:00", 60, function="rate", lookback=3600, agg="sum",
                      by=["service_name"]).where(F.coalesce(F.col("labels")["service_name"], F.lit("")) == busiest.service_name).collect()
    assert len(day) == 1440 and max(r.value for r in day) == pytest.approx(busiest.peak_rate)
    assert sum(r.value for r in day) / 1440 == pytest.approx(busiest.average_rate)
    assert min(r.time for r in day if r.value >= busiest.peak_rate * (1 - 1e-9)) == busiest.peak_time


def test_peak_traffic_matches_checking_sql(spark, odd):
    got, want = rows_of(sr.peak_traffic(spark, odd)), sql_rows(duck(odd), sr.PEAK_TRAFFIC_SQL)
    assert got and diff(got, want) == ([], [])
