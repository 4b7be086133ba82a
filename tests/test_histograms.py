"""Histogram operators: quantiles, bucket expansion, changes, nearest snapshot."""

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from meterframe.operators.histograms import (
    bucket_quantile,
    component_rows,
    delta_rates,
    nearest_per_step,
    with_le_text,
)
from meterframe.operators.ordering import with_previous
from meterframe.operators.steps import StepGrid

T0 = datetime(2022, 1, 1, tzinfo=timezone.utc)
BOUNDS = [0.1, 0.5, 1.0]


def brute_quantile(q, counts, bounds, total):
    if total == 0 or q < 0 or q > 1:
        return 0.0
    target, cum = q * total, 0.0
    for i, c in enumerate(counts):
        below = cum
        cum += c
        if cum >= target:
            if i >= len(bounds):
                return bounds[-1]
            lower = 0.0 if i == 0 else bounds[i - 1]
            if c <= 0:
                return lower
            return lower + (bounds[i] - lower) * (target - below) / c
    return bounds[-1]


def test_hand_worked_quantiles(spark):
    cases = [([2, 4, 2, 2], 10, 0.0, 0.0), ([2, 4, 2, 2], 10, 0.1, 0.05), ([2, 4, 2, 2], 10, 0.5, 0.4),
             ([2, 4, 2, 2], 10, 0.8, 1.0), ([2, 4, 2, 2], 10, 0.95, 1.0), ([2, 4, 2, 2], 10, 1.5, 0.0),
             ([0, 0, 0, 0], 0, 0.5, 0.0), ([1, 2, 3], 10, 0.95, 1.0)]
    df = spark.createDataFrame([(c, t, q) for c, t, q, _ in cases], "c array<bigint>, t bigint, q double")
    got = [r.v for r in df.select(bucket_quantile(F.col("q"), F.col("c"), F.lit(BOUNDS), F.col("t")).alias("v"))
           .collect()]
    for (c, t, q, want), g in zip(cases, got):
        assert math.isclose(g, want, abs_tol=1e-12), (c, t, q, g)
        assert math.isclose(g, brute_quantile(q, c, BOUNDS, t), abs_tol=1e-12)


def test_quantile_is_monotone_in_q(spark):
    qs = [i / 20 for i in range(21)]
    df = spark.createDataFrame([(q,) for q in qs], "q double")
    vals = [r.v for r in df.orderBy("q").select(
        bucket_quantile(F.col("q"), F.lit([3, 0, 5, 1]).cast("array<bigint>"), F.lit(BOUNDS), F.lit(9)).alias("v"))
        .collect()]
    assert all(a <= b for a, b in zip(vals, vals[1:])) and max(vals) <= BOUNDS[-1]


def _snapshots(spark, rows):
    data = [(1, T0 + timedelta(seconds=s), float(sm), n, c) for s, sm, n, c in rows]
    df = spark.createDataFrame(data, "series_id bigint, time timestamp, sum double, count bigint, "
                                     "bucket_counts array<bigint>")
    return df.withColumn("name", F.lit("lat")).withColumn("labels", F.create_map(F.lit("le"), F.lit("old"))) \
        .withColumn("explicit_bounds", F.lit(BOUNDS))


def test_bucket_expansion(spark):
    snaps = with_le_text(_snapshots(spark, [(0, 3.5, 10, [2, 4, 2, 2])]))
    rows = component_rows(snaps, ("bucket",)).collect()
    got = sorted((r.labels["le"], r.value) for r in rows)
    assert got == [("+Inf", 10.0), ("0.1", 2.0), ("0.5", 6.0), ("1.0", 8.0)]
    assert all(r.name == "lat_bucket" for r in rows)


def test_delta_rates_clip_and_cut(spark):
    snaps = _snapshots(spark, [(0, 1.0, 10, [2, 4, 2, 2]), (10, 2.0, 20, [4, 10, 4]), (10, 2.0, 20, [4, 10, 4]),
                               (20, 3.0, 15, [1, 1, 1, 1])])
    rows = sorted(delta_rates(snaps).collect(), key=lambda r: (r.time, r.count_rate))
    assert [r.bucket_rates for r in rows[:2]] == [[0.2, 0.6, 0.2]] * 2
    assert rows[0].count_rate == 1.0
    assert rows[2].bucket_rates == [0.0, 0.0, 0.0] and rows[2].count_rate == 0.0


def test_nearest_snapshot_window(spark):
    snaps = _snapshots(spark, [(70, 1, 1, [1]), (130, 1, 2, [1]), (190, 1, 3, [1]), (191, 1, 4, [1])])
    start = int(T0.timestamp() * 1e6)
    grid = StepGrid(start, start + 400_000_000, 60, 60)
    got = {int(r.step_time.timestamp() - T0.timestamp()): int(r.time.timestamp() - T0.timestamp())
           for r in nearest_per_step(snaps, grid).collect()}
    assert got[0] == 70 and got[120] == 130 and got[60] == 70  # a tie goes to the earlier
    assert 300 not in got or got[300] == 191


def test_previous_snapshot_by_brute_force(spark):
    """Gaps longer than a slice, equal times, a slice of one row, and a row without a series."""
    minutes = [0, 1, 1, 4, 5, 5, 31, 90, 90, 91]
    rows = [(s, 1_700_000_100 + 60 * m, m + i, float(i), [i]) for s in (1, 2) for i, m in enumerate(minutes) if s == 1 or i % 3]
    snaps = spark.createDataFrame([*rows, (None, 1_700_000_100, 1, 1.0, [1])],
                                  "series_id long, s long, count long, sum double, bucket_counts array<long>")
    snaps = snaps.withColumn("time", F.timestamp_seconds("s"))
    found = {(r.series_id, r["count"], r["sum"]): r.prev for r in with_previous(snaps).collect()}
    assert len(found) == len(rows)
    for series, second, count, total, _ in rows:
        earlier = [r[1:] for r in rows if r[0] == series and r[1] < second]
        prev = found[series, count, total]
        assert (prev and (prev.us // 10**6, prev["count"], prev["sum"], prev.bucket_counts)) == (max(earlier) if earlier else None)
