"""Histogram operators.

A histogram snapshot holds a running ``count``, a running ``sum`` and
per-bucket running counts (not cumulative across buckets); the upper bounds
live in the series catalog.  Operators here expand snapshots into the
Prometheus-style ``_bucket`` (cumulative, labelled ``le``), ``_sum`` and
``_count`` series, compute per-second changes between consecutive snapshots,
pick the snapshot nearest to each evaluation step and estimate quantiles by
linear interpolation inside a bucket.

Everything is a column expression over arrays (bucket lists are short) or an
ordinary aggregate; the only ordering work goes through
:func:`meterframe.operators.ordering.with_previous`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.floats import let, python_float_text
from meterframe.functions.timeutil import MICROS, micros, time_bucket
from meterframe.operators.ordering import with_previous
from meterframe.operators.selection import in_time_range, select_series
from meterframe.operators.steps import StepGrid, ceil_div, floor_div

# ------------------------------------------------------------------ scans

def usable_series(series: DataFrame, name: str | None = None, labels=None) -> DataFrame:
    """The selected series that have bucket bounds; without them snapshots cannot be interpreted."""
    return select_series(series, name=name, labels=labels).where(
        F.col("explicit_bounds").isNotNull() & (F.size("explicit_bounds") > 0)
    )


def usable_snapshots(series: DataFrame, histograms: DataFrame, name: str | None = None, labels=None,
                     start=None, end=None, series_cols: Sequence[str] = ("name", "labels", "explicit_bounds")) -> DataFrame:
    """Snapshots of the selected histogram series in ``[start, end]`` with
    their catalog columns, skipping snapshots with no bucket counts and series
    with no bounds (neither can be interpreted)."""
    snaps = in_time_range(histograms, start, end).where(F.size("bucket_counts") > 0)
    return snaps.join(usable_series(series, name, labels).select("series_id", *series_cols), "series_id")


# ------------------------------------------------------------------ array helpers

def prefix_sums(arr: Column, zero: Column | None = None) -> Column:
    """Running totals of an array: ``[a0, a0+a1, ...]``."""
    zero = F.lit(0).cast("bigint") if zero is None else zero
    # An empty array of the element type: the first zero elements of [zero].
    init = F.struct(F.slice(F.array(zero), 1, 0).alias("acc"), zero.alias("s"))
    return F.aggregate(
        arr, init,
        lambda st, x: F.struct(F.concat(st["acc"], F.array(st["s"] + x)).alias("acc"), (st["s"] + x).alias("s")),
        lambda st: st["acc"],
    )


def bucket_quantile(q: float | Column, counts: Column, bounds: Column, total: Column,
                    slack: float = 0.0) -> Column:
    """Quantile estimate from per-bucket counts and ascending upper bounds.

    0.0 when the total is 0 or ``q`` is outside [0, 1].  Otherwise the first
    bucket whose cumulative count reaches ``q × total``; the value is
    interpolated linearly between its lower bound (0 for the first bucket) and
    its upper bound, or is the lower bound when the bucket's count is not
    positive.  When no bucket reaches the target, or the target falls in the
    overflow bucket past the last bound, the result is the last bound.  A cumulative count that
    misses the target by no more than the fraction ``slack`` has reached it.
    """
    q = F.lit(float(q)) if not isinstance(q, Column) else q
    c = F.transform(counts, lambda x: x.cast("double"))
    inputs = F.struct(c.alias("c"), prefix_sums(c, F.lit(0.0)).alias("cum"), (q * total.cast("double")).alias("t"),
                      (q * total.cast("double") * F.lit(1.0 - slack)).alias("reached"),
                      bounds.alias("b"), total.cast("double").alias("total"), q.alias("q"))

    def at_bucket(s: Column) -> Column:
        # 1-based position of the first bucket reaching the target; 0 if none.
        i0 = F.array_position(F.transform(s["cum"], lambda x: x >= s["reached"]), True)
        return F.struct(s.alias("s"), (i0 - F.lit(1)).cast("int").alias("i"), i0.alias("i0"))

    def value(a: Column) -> Column:
        s, i = a["s"], a["i"]
        lower = F.when(i == 0, F.lit(0.0)).otherwise(F.get(s["b"], i - 1))
        ci = F.get(s["c"], i)
        below = F.when(i == 0, F.lit(0.0)).otherwise(F.get(s["cum"], i - 1))
        interp = F.when(ci <= 0, lower).otherwise(lower + (F.get(s["b"], i) - lower) * (s["t"] - below) / ci)
        return (
            F.when((s["total"] == 0) | (s["q"] < 0) | (s["q"] > 1), F.lit(0.0))
            .when((a["i0"] == 0) | (i >= F.size(s["b"])), F.element_at(s["b"], -1))
            .otherwise(interp)
        )

    return let(let(inputs, at_bucket), value)


def clipped_delta(cur: Column, prev: Column, dt_seconds: Column | None = None) -> Column:
    """``max(0, cur_i - prev_i)`` (divided by ``dt`` when given) over both
    lists cut to the shorter length.

    The lambda reads only its own elements: ``dt`` comes in as an array
    zipped with the counts, since a lambda that reads an outer expression
    also used elsewhere in the same projection can see another row's value.
    """
    n = F.least(F.size(cur), F.size(prev))
    a = F.slice(cur, 1, n)
    b = F.slice(prev, 1, n)
    if dt_seconds is None:
        return F.zip_with(a, b, lambda x, y: F.greatest(F.lit(0.0), (x - y).cast("double")))
    z = F.arrays_zip(a.alias("x"), b.alias("y"), F.array_repeat(dt_seconds.cast("double"), n).alias("dt"))
    return F.transform(z, lambda e: F.greatest(F.lit(0.0), (e["x"] - e["y"]).cast("double")) / e["dt"])


# ------------------------------------------------------------------ component expansion

def _bucket_entries(name: Column, labels: Column, le_text: Column, counts: Column, count: Column) -> Column:
    """Array of (name, labels, value) for the cumulative ``_bucket`` series:
    one per bound that has a count, plus ``+Inf`` holding the count.  Every
    input is bound into one struct first, so the lambdas read only it."""
    inputs = F.struct(prefix_sums(counts).alias("cum"), F.map_filter(labels, lambda k, v: k != F.lit("le")).alias("base"),
                      le_text.alias("le"), F.concat(name, F.lit("_bucket")).alias("bname"),
                      count.cast("double").alias("count"))

    def entries(s: Column) -> Column:
        n = F.least(F.size(s["le"]), F.size(s["cum"]))
        per_bound = F.transform(
            F.slice(s["le"], 1, n),
            lambda le, idx: F.struct(
                s["bname"].alias("name"),
                F.map_concat(s["base"], F.create_map(F.lit("le"), le)).alias("labels"),
                F.get(s["cum"], idx).cast("double").alias("value"),
            ),
        )
        inf = F.struct(s["bname"].alias("name"),
                       F.map_concat(s["base"], F.create_map(F.lit("le"), F.lit("+Inf"))).alias("labels"),
                       s["count"].alias("value"))
        return F.concat(per_bound, F.array(inf))

    return let(inputs, entries)


def with_le_text(series: DataFrame) -> DataFrame:
    """Catalog rows with ``le_text``: each bound as Python prints a float.
    Computed once per series, not once per snapshot."""
    return series.withColumn("le_text", F.transform("explicit_bounds", lambda b: python_float_text(b)))


def component_rows(snapshots: DataFrame, components: Sequence[str] = ("bucket", "sum", "count"),
                   time_expr: Column | None = None) -> DataFrame:
    """Expand snapshots (with ``name``, ``labels``, ``le_text``) into the
    component series in one pass.

    Returns ``series_id``, ``name``, ``labels`` (with ``le`` for buckets;
    ``le`` replaces a stored one), ``time`` (``time_expr`` or the snapshot
    time) and ``value``.
    """
    parts = []
    if "bucket" in components:
        parts.append(_bucket_entries(F.col("name"), F.col("labels"), F.col("le_text"), F.col("bucket_counts"),
                                     F.col("count")))
    if "sum" in components:
        parts.append(F.array(F.struct(F.concat("name", F.lit("_sum")).alias("name"), F.col("labels").alias("labels"),
                                      F.col("sum").cast("double").alias("value"))))
    if "count" in components:
        parts.append(F.array(F.struct(F.concat("name", F.lit("_count")).alias("name"),
                                      F.col("labels").alias("labels"), F.col("count").cast("double").alias("value"))))
    arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    t = F.col("time") if time_expr is None else time_expr
    return snapshots.select("series_id", t.alias("time"), F.inline(arr))


def newest_per_bucket(snapshots: DataFrame, step_seconds: int, extra: Sequence[str] = ()) -> DataFrame:
    """Newest snapshot of each series per step bucket (equal times: larger
    count, then larger sum), stamped with the bucket start.  A partial
    aggregate, so a hot series is combined on the map side."""
    b = snapshots.withColumn("bucket_time", time_bucket("time", step_seconds))
    top = b.groupBy("series_id", "bucket_time", *extra).agg(
        F.max(F.struct("time", "count", "sum", "bucket_counts")).alias("top"))
    return top.select("series_id", *extra, F.col("bucket_time").alias("time"),
                      F.col("top")["count"].alias("count"), F.col("top")["sum"].alias("sum"),
                      F.col("top")["bucket_counts"].alias("bucket_counts"))


def newest_in_window(snapshots: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Newest snapshot per series (equal times: larger count, then sum)."""
    top = snapshots.groupBy("series_id", *extra).agg(F.max(F.struct("time", "count", "sum", "bucket_counts")).alias("top"))
    return top.select("series_id", *extra, F.col("top")["time"].alias("time"), F.col("top")["count"].alias("count"),
                      F.col("top")["sum"].alias("sum"), F.col("top")["bucket_counts"].alias("bucket_counts"))


# ------------------------------------------------------------------ changes between snapshots

def delta_rates(snapshots: DataFrame) -> DataFrame:
    """Per-second change of every bucket and of the count since the previous
    snapshot, negative changes clipped to 0; snapshots without a previous one
    give no row.  Returns ``series_id``, ``time``, ``bucket_rates``,
    ``count_rate``."""
    s = with_previous(snapshots).where(F.col("prev").isNotNull())
    dt = (micros("time") - F.col("prev")["us"]) / F.lit(float(MICROS))
    return s.select(
        "series_id", "time",
        clipped_delta(F.col("bucket_counts"), F.col("prev")["bucket_counts"], dt).alias("bucket_rates"),
        (F.greatest(F.lit(0.0), (F.col("count") - F.col("prev")["count"]).cast("double")) / dt).alias("count_rate"),
    )


def change_counts(cur_counts: Column, cur_count: Column, prev: Column) -> tuple[Column, Column]:
    """Bucket counts and total of the change since ``prev``, or the raw
    counts and count when there is no previous snapshot."""
    counts = F.when(prev.isNull(), F.transform(cur_counts, lambda x: x.cast("double"))).otherwise(
        clipped_delta(cur_counts, prev["bucket_counts"]))
    total = F.when(prev.isNull(), cur_count.cast("double")).otherwise(
        F.greatest(F.lit(0.0), (cur_count - prev["count"]).cast("double")))
    return counts, total


# ------------------------------------------------------------------ nearest snapshot per step

def nearest_per_step(snapshots: DataFrame, grid: StepGrid, carry: Sequence[str] = ()) -> DataFrame:
    """As-of join of snapshots to evaluation steps: for each series and step
    ``g``, the snapshot nearest ``g`` within ``1.5 × step`` (inclusive), ties
    to the earlier, equal times to larger count then larger sum.  Steps with
    no candidate give no row.

    Each snapshot is expanded to its at most four candidate steps computed
    from its time, then a partial aggregate keeps the best per step.  Returns
    ``series_id``, ``step_time``, the snapshot columns and ``carry``.
    """
    if grid.k_max < 0:
        return snapshots.where(F.lit(False)).select(
            "series_id", F.col("time").alias("step_time"), "time", "count", "sum", "bucket_counts", *carry)
    us = micros("time")
    reach = 3 * grid.step_us // 2
    rel = us - F.lit(grid.start_us)
    k_lo = F.greatest(ceil_div(rel - F.lit(reach), grid.step_us), F.lit(0))
    k_hi = F.least(floor_div(rel + F.lit(reach), grid.step_us), F.lit(grid.k_max))
    cand = snapshots.where(k_lo <= k_hi).select("*", F.explode(F.sequence(k_lo, k_hi)).alias("k"))
    g = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    # Smallest distance, then earlier, then larger count, then larger sum;
    # the bucket counts make the choice among exact ties deterministic.
    key = F.struct(
        F.abs(micros("time") - g).alias("dist"), micros("time").alias("us"),
        (-F.col("count")).alias("neg_count"), (-F.col("sum")).alias("neg_sum"), F.col("bucket_counts"),
    )
    snap = F.struct("time", "count", "sum", "bucket_counts", *carry)
    best = cand.groupBy("series_id", "k").agg(F.min_by(snap, key).alias("best"))
    return best.select("series_id", grid.step_time(F.col("k")).alias("step_time"), "best.*")

