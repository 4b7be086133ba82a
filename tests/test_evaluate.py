"""Whole instant and range queries: each accepted query shape, checked
against the lower-level operators or against a brute-force computation."""

import json
import math
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from meterframe.plans import histogram_reports as hr
from meterframe.plans import sample_reports as sr
from meterframe.plans.evaluate import instant_query, range_query
from meterframe.sources.tables import MetricTables

T = "2026-02-20 12:00:00"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return MetricTables.load(spark, sf001)


def _key(r):
    return (r.labels_json, r.time.replace(tzinfo=None))


def test_range_rate_by_label_equals_summed_operator_rows(spark, sf001, tables):
    got = {_key(r): r.value for r in range_query(tables, "http_server_requests_total", "2026-02-10", "2026-02-11",
                                                  3600, function="rate", lookback=3600, agg="sum",
                                                  by=["service_name"]).collect()}
    per = sr.counter_window(spark, sf001, "rate", labels={})
    cat = tables.series.select("series_id", F.col("labels")["service_name"].alias("svc"))
    want = {}
    for r in per.join(cat, "series_id").collect():
        k = ('{}' if not r.svc else json.dumps({"service_name": r.svc}, ensure_ascii=False, separators=(",", ":")),
             r.time.replace(tzinfo=None))
        want[k] = want.get(k, 0.0) + r.value
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12) for k in got)


def test_instant_plain_latest_and_names(tables):
    rows = instant_query(tables, "process_resident_memory_bytes", T).collect()
    assert rows and all(r.name == "process_resident_memory_bytes" for r in rows)
    summed = instant_query(tables, "process_resident_memory_bytes", T, agg="sum").collect()
    assert len(summed) == 1 and summed[0].name == "sum(process_resident_memory_bytes)"
    assert math.isclose(summed[0].value, sum(r.value for r in rows), rel_tol=1e-12)


def test_histogram_component_shapes(tables):
    whole = instant_query(tables, "http_server_duration_seconds", T, window=3600).collect()
    assert {r.name for r in whole} == {f"http_server_duration_seconds_{c}" for c in ("bucket", "sum", "count")}
    counts = instant_query(tables, "http_server_duration_seconds_count", T, window=3600).collect()
    assert 0 < len(counts) < len(whole)
    # latest_only keeps one snapshot per series, so timestamps do not repeat
    assert len({r.labels_json for r in counts}) == len(counts)
    rng = range_query(tables, "http_server_duration_seconds_sum", "2026-02-02", "2026-02-03", 3600).collect()
    assert len({(r.labels_json, r.time) for r in rng}) == len(rng)


def test_rate_of_histogram_component_uses_expanded_series(tables):
    rows = range_query(tables, "http_server_duration_seconds_count", "2026-02-10", "2026-02-11", 3600,
                       function="rate", lookback=3600).collect()
    assert rows and all(r.value >= 0 or math.isnan(r.value) for r in rows)


def test_quantile_shapes(spark, sf001, tables):
    inst = instant_query(tables, "http_server_duration_seconds", T, quantile=0.9, lookback=3600).collect()
    base = hr.latency_quantile_at(spark, sf001).collect()
    assert sorted(round(r.value, 12) for r in inst) == sorted(round(r.value, 12) for r in base)
    steps = range_query(tables, "http_server_duration_seconds", "2026-02-02", "2026-03-02", 3600,
                        labels={"service_name": "gateway"}, function="rate", lookback=3600, quantile=0.9).collect()
    per = hr.latency_quantile_steps(spark, sf001).collect()
    assert sorted(round(r.value, 12) for r in steps) == sorted(round(r.value, 12) for r in per)


def test_up_and_literals(tables):
    up = range_query(tables, "up", "2026-02-10", "2026-02-10 03:00:00", 3600, labels={"job": "api"}).collect()
    assert [r.value for r in up] == [1.0] * 4 and all(r.labels == {"job": "api"} for r in up)
    lit = instant_query(tables, "42", datetime(2022, 1, 1, tzinfo=timezone.utc)).collect()
    assert len(lit) == 1 and lit[0].name == "42" and lit[0].value == 42.0
    with pytest.raises(ValueError):
        range_query(tables, "42", "2026-02-10", "2026-02-11", 3600)
    with pytest.raises(ValueError):
        range_query(tables, "m", "2026-02-10", "2026-02-11", 0)


# ------------------------------------------------------------------ brute force for the step quantiles

def _quantile(q, counts, bounds, total):
    if total == 0 or q < 0 or q > 1:
        return 0.0
    target, cum = q * total, 0.0
    for i, c in enumerate(counts):
        below, cum = cum, cum + c
        if cum >= target:
            if i >= len(bounds):
                return bounds[-1]
            lower = 0.0 if i == 0 else bounds[i - 1]
            return lower if c <= 0 else lower + (bounds[i] - lower) * (target - below) / c
    return bounds[-1]


def _brute_steps(root, merged, q):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"""
        SELECT h.series_id, epoch_us(h.time), h.sum, h.count, h.bucket_counts, s.explicit_bounds, s.labels
        FROM '{root}/metric_histograms.parquet' h JOIN '{root}/metric_series.parquet' s USING (series_id)
        WHERE s.name = 'http_server_duration_seconds'""").fetchall()
    start = int(datetime(2026, 2, 2, tzinfo=timezone.utc).timestamp()) * 10**6
    step, L = 3600 * 10**6, 3600 * 10**6
    end = start + 28 * 24 * step
    snaps = {}
    for sid, t, sm, cnt, bc, eb, lab in rows:
        bc, eb = json.loads(bc), json.loads(eb) if eb else []
        if not bc or not eb or not (start - L <= t <= end):
            continue
        snaps.setdefault(sid, []).append((t, cnt, sm, bc, eb, json.loads(lab).get("service_name", "")))
    out = {}
    for sid, ss in snaps.items():
        for k in range(0, 28 * 24 + 1):
            g = start + k * step
            # Ties beyond time, count and sum go to the smaller bucket list,
            # as the operators break them.
            cands = [s for s in ss if abs(s[0] - g) <= 1.5 * step]
            if not cands:
                continue
            cur = min(cands, key=lambda s: (abs(s[0] - g), s[0], -s[1], -s[2], s[3]))
            earlier = [s for s in ss if s[0] < cur[0]]
            prev = max(earlier, key=lambda s: (s[0], s[1], s[2], s[3])) if earlier else None
            if prev is None:
                counts, total = [float(c) for c in cur[3]], float(cur[1])
            else:
                dt = (cur[0] - prev[0]) / 1e6 if merged else 1.0
                n = min(len(cur[3]), len(prev[3]))
                counts = [max(0.0, float(cur[3][i] - prev[3][i])) / dt for i in range(n)]
                total = max(0.0, float(cur[1] - prev[1])) / dt
            out.setdefault((cur[5], tuple(cur[4]), g), []).append((sid, counts, total))
    return out


def test_quantile_sum_by_matches_brute_force(spark, sf001):
    brute = _brute_steps(sf001, False, 0.9)
    want = {}
    for (svc, bounds, g), items in brute.items():
        for _, counts, total in items:
            want[(svc, g)] = want.get((svc, g), 0.0) + _quantile(0.9, counts, list(bounds), total)
    got = {(json.loads(r.labels_json).get("service_name", ""), int(r.time.timestamp()) * 10**6): r.value
           for r in hr.latency_quantile_sum_by_service(spark, sf001).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in got if not math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)]
    assert not bad, bad[:3]


def test_quantile_merged_by_matches_brute_force(spark, sf001):
    brute = _brute_steps(sf001, True, 0.99)
    want = {}
    for (svc, bounds, g), items in brute.items():
        n = min(len(c) for _, c, _ in items)
        counts = [sum(c[i] for _, c, _ in items) for i in range(n)]
        total = sum(t for _, _, t in items)
        want[(svc, bounds, g)] = _quantile(0.99, counts, list(bounds), total)
    got = {(json.loads(r.labels_json).get("service_name", ""), tuple(r.explicit_bounds),
            int(r.time.timestamp()) * 10**6): r.value
           for r in hr.latency_quantile_merged_by_service(spark, sf001).collect()}
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k], brute[k]) for k in got
           if not math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)]
    assert not bad, bad[:2]


def test_histogram_component_hides_counter_of_the_full_name(tables):
    hist_labels = {r.labels_json for r in tables.series.where("name = 'rpc_latency' AND type = 'histogram'")
                   .select(F.to_json(F.map_from_entries(F.array_sort(F.map_entries("labels")))).alias("labels_json"))
                   .collect()}
    counters = tables.series.where("name = 'rpc_latency_count' AND type = 'counter'").count()
    assert hist_labels and counters  # both kinds are in the catalog
    rows = range_query(tables, "rpc_latency_count", "2026-02-02", "2026-03-02", 3600).collect()
    assert rows and {r.labels_json for r in rows} <= hist_labels


def test_rates_of_a_whole_histogram_keep_its_components_apart(tables):
    grid = dict(start="2026-02-10", end="2026-02-10 03:00", step=3600, function="rate", lookback=3600)
    whole = {(r.name, r.labels_json, r.time): r.value for r in range_query(tables, "http_server_duration_seconds", **grid).collect()}
    for part in ("sum", "count"):
        rows = range_query(tables, f"http_server_duration_seconds_{part}", **grid).collect()
        assert rows and all(r.name == f"rate(http_server_duration_seconds_{part})" for r in rows)
        assert all(math.isclose(whole[r.name, r.labels_json, r.time], r.value, rel_tol=1e-12) for r in rows)


def test_quantile_by_the_name_of_the_buckets(tables):
    base = instant_query(tables, "http_server_duration_seconds", T, quantile=0.9, lookback=3600).collect()
    named = instant_query(tables, "http_server_duration_seconds_bucket", T, quantile=0.9, lookback=3600).collect()
    assert base and sorted(r.value for r in base) == sorted(r.value for r in named)


def test_group_by_metric_name(tables):
    rows = instant_query(tables, "http_server_duration_seconds", T, window=3600, agg="count", by=["__name__"]).collect()
    assert {r.labels["__name__"] for r in rows} == {f"http_server_duration_seconds_{c}" for c in ("bucket", "sum", "count")}


def test_quantile_without_steps_is_empty(tables):
    assert range_query(tables, "http_server_duration_seconds", "2026-02-11", "2026-02-10", 3600, quantile=0.9).count() == 0
