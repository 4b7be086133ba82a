"""Counter increase and rate: hand-worked windows, brute force, skew."""

import math
import random
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from meterframe.operators.counters import raw_increase, segment_summaries, step_window_samples, window_increase, window_parts
from meterframe.operators.steps import StepGrid

T0 = datetime(2022, 1, 1, tzinfo=timezone.utc)


def _frame(spark, rows):
    data = [(sid, T0 + timedelta(seconds=s), float(v)) for sid, s, v in rows]
    return spark.createDataFrame(data, "series_id bigint, time timestamp, value double")


def brute_increase(samples, g, L):
    """Increase over [g - L, g] straight from the definition."""
    pts = sorted((t, v) for t, v in samples if g - L <= t <= g)
    n = len(pts)
    if n < 2:
        return 0.0
    raw = pts[-1][1] - pts[0][1]
    for (_, a), (_, b) in zip(pts, pts[1:]):
        if not (math.isnan(a) or math.isnan(b)) and b < a:
            raw += a
    span = pts[-1][0] - pts[0][0]
    if raw == 0 or span <= 0:
        return raw
    gap = span / (n - 1)
    head, tail = pts[0][0] - (g - L), g - pts[-1][0]
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    if raw > 0 and pts[0][1] >= 0:
        head = min(head, span * pts[0][1] / raw)
    return raw * (span + head + tail) / span


HAND = [
    ("steady", [(10, 10), (20, 20), (30, 30), (40, 40), (50, 50)], 60.0),
    ("reset on both edges", [(0, 100), (20, 120), (40, 10), (60, 30)], 50.0),
    ("far from both edges", [(25, 100), (35, 110)], 20.0),
    ("limited by zero", [(10, 1), (30, 21), (50, 41)], 51.0),
    ("reset across the start", [(-10, 500), (0, 5), (60, 35)], 30.0),
    ("flat", [(10, 7), (50, 7)], 0.0),
    ("one sample", [(30, 5)], 0.0),
    ("equal timestamps", [(30, 5), (30, 8)], 3.0),
]


def test_hand_worked_increases(spark):
    rows = [(i, s, v) for i, (_, pts, _) in enumerate(HAND) for s, v in pts]
    grid = StepGrid(int(T0.timestamp() * 1e6) + 60_000_000, int(T0.timestamp() * 1e6) + 60_000_000, 60, 60)
    got = {r.series_id: r.value for r in window_increase(_frame(spark, rows), grid).collect()}
    for i, (name, _, want) in enumerate(HAND):
        assert math.isclose(got[i], want, rel_tol=1e-12, abs_tol=1e-12), (name, got[i], want)
    rates = {r.series_id: r.value for r in window_increase(_frame(spark, rows), grid, rate=True).collect()}
    for i in got:
        assert math.isclose(rates[i] * 60, got[i], rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-3600, 4 * 3600),
                          st.integers(0, 50).map(float)), min_size=1, max_size=120),
       st.sampled_from([(600, 900), (900, 600), (3600, 3600), (300, 1800), (60, 3600), (700, 5000), (1800, 20000)]))
def test_window_increase_matches_brute_force(spark, rows, step_lookback):
    step, L = step_lookback
    df = _frame(spark, rows)
    start_us = int(T0.timestamp() * 1e6)
    grid = StepGrid(start_us, start_us + 3 * 3600_000_000, step, L)
    got = {(r.series_id, int(r.time.timestamp()) - int(T0.timestamp())): r.value
           for r in window_increase(df, grid, slice_seconds=1800).collect()}
    by = {}
    for sid, s, v in rows:
        by.setdefault(sid, []).append((s, v))
    want = {}
    for sid, pts in by.items():
        if not any(-L <= s <= 3 * 3600 for s, _ in pts):
            continue
        for k in range(0, 3 * 3600 // step + 1):
            want[(sid, k * step)] = brute_increase(pts, k * step, L)
    assert set(got) == set(want)
    for key in want:
        assert math.isclose(got[key], want[key], rel_tol=1e-9, abs_tol=1e-9), (key, got[key], want[key])


def test_raw_increase_with_resets_nan_and_many_slices(spark):
    rng = random.Random(7)
    rows, vals = [], []
    v = 0.0
    for i in range(3000):  # one long series spread over many slices
        v = 0.0 if rng.random() < 0.01 else v + rng.random()
        rows.append((1, i * 7, v))
        vals.append(v)
    rows += [(2, 0, 5.0), (2, 10, float("nan")), (2, 20, 3.0)]
    df = _frame(spark, rows)
    got = {r.series_id: (r.samples, r.raw_increase) for r in raw_increase(df, slice_seconds=600).collect()}
    want = vals[-1] - vals[0] + sum(a for a, b in zip(vals, vals[1:]) if b < a)
    assert got[1][0] == 3000 and math.isclose(got[1][1], want, rel_tol=1e-9)
    assert got[2] == (3, -2.0)  # comparisons with NaN are false: no reset counted


def test_step_window_samples_shares_edges(spark):
    df = _frame(spark, [(1, 0, 1.0), (1, 60, 2.0), (1, 61, 3.0), (1, 61, 3.0)])
    start = int(T0.timestamp() * 1e6)
    out = step_window_samples(df, StepGrid(start, start + 120_000_000, 60, 60)).collect()
    pairs = sorted((int(r.step_time.timestamp() - T0.timestamp()), int(r.time.timestamp() - T0.timestamp()))
                   for r in out)
    assert pairs == [(0, 0), (60, 0), (60, 60), (120, 60), (120, 61), (120, 61)]


def test_results_do_not_depend_on_row_order_or_partitioning(spark):
    rng = random.Random(3)
    rows = []
    for sid in range(3):
        v = 0.0
        for i in range(400):
            v = 0.0 if rng.random() < 0.02 else v + rng.random()
            rows.append((sid, rng.randint(0, 4 * 3600), v))
    rng.shuffle(rows)
    a = _frame(spark, rows)
    b = _frame(spark, list(reversed(rows))).repartition(7)
    start = int(T0.timestamp() * 1e6)
    grid = StepGrid(start, start + 4 * 3600_000_000, 900, 1800)
    ra = sorted((r.series_id, r.time, r.value) for r in window_increase(a, grid).collect())
    rb = sorted((r.series_id, r.time, r.value) for r in window_increase(b, grid, slice_seconds=120).collect())
    assert [x[:2] for x in ra] == [x[:2] for x in rb]
    assert all(math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(ra, rb))


def test_short_steps_do_not_copy_samples(spark):
    day = 24 * 3600
    df = _frame(spark, [(1, s, s % 5000) for s in range(-day, 0, 5)])
    start = int(T0.timestamp() * 1e6)
    grid = StepGrid(start - day * 1_000_000, start, 60, day)
    after_start = (F.unix_micros("time") - F.lit(grid.start_us)) / grid.step_us
    steps = df.withColumn("k_lo", F.ceil(after_start)).withColumn("k_hi", F.floor(after_start + 1440))
    parts = window_parts(segment_summaries(steps, ["series_id"], ["k_lo", "k_hi"]), grid, ["series_id"])
    # The day has 17,280 samples, and each of its windows nearly all of the samples before.
    assert parts.select("k").distinct().count() == 1441 and parts.count() <= 3 * 1441


def test_steps_are_made_last(spark):
    start = int(T0.timestamp() * 1e6)
    df = _frame(spark, [(1, 0, 1.0), (1, 60, 7.0), (2, 30, 1.0), (2, 90, 4.0)])
    names = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "series_id bigint, service string")
    grid = StepGrid(start, start + 120_000_000, 60, 120)
    plain, named = window_increase(df, grid), window_increase(df, grid, series=names)
    for rates in (plain, named):
        above, steps, _ = rates._jdf.queryExecution().executedPlan().toString().partition("Generate explode(sequence(")
        assert steps and "Exchange" not in above and "Sort" not in above and "Join" not in above
    key = {1: "a", 2: "b"}
    want = sorted((r.series_id, key[r.series_id], r.time, r.value) for r in plain.collect() for _ in range(r.series_id))
    assert sorted((r.series_id, r.service, r.time, r.value) for r in named.collect()) == want and len(want) == 9
