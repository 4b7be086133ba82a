"""Instant vectors and range matrices: labels with the metric name, times in
epoch seconds, values as Python prints them."""

import json

from tests.oracle import duck
from meterframe.plans import sample_reports as sr


def _canon(labels, name, override):
    m = json.loads(labels)
    if override or "__name__" not in m:
        m["__name__"] = name
    return json.dumps(dict(sorted(m.items())), ensure_ascii=False, separators=(",", ":"))


def test_vector_matches_latest_values(spark, sf001):
    rows = duck(sf001).execute(sr.INSTANT_LATEST_SQL.replace("AS labels_json", "AS labels_json, s.labels AS raw")) \
        .fetchall()
    want = sorted((_canon(r[2], "process_resident_memory_bytes", False), 1771588800.0, repr(r[4])) for r in rows)
    got = sorted((r.metric_json, r.time, r.value) for r in sr.latest_vector(spark, sf001).collect())
    assert got == want


def test_matrix_matches_downsampled_values(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"""
        SELECT s.labels, epoch_us(d.bucket_time), d.value
        FROM ({sr.GAUGE_DOWNSAMPLE_SQL}) d JOIN metric_series s USING (series_id)""").fetchall()
    want = {}
    for labels, us, v in rows:
        want.setdefault(_canon(labels, "process_resident_memory_bytes", True), []).append((us / 1e6, repr(v)))
    got = {r.metric_json: [(p.time, p.value) for p in r["values"]] for r in sr.downsampled_matrix(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == sorted(want[k]), k
