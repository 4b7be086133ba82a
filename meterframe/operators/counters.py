"""Counter operators: raw increase, trailing-window increase and rate.

A counter is a running total that drops back towards zero when the process
restarts (a reset).  Over samples ``v_1..v_n`` ordered by time, then value,
the raw increase is ``v_n - v_1`` plus ``v_(i-1)`` for every drop
``v_i < v_(i-1)``; comparisons with NaN are false.

Every operator here needs samples in order, yet one series may hold a large
share of all rows.  So no operator sorts a whole series in one task.  Rows
are first cut into *segments*: time-contiguous pieces keyed by series, the
range of evaluation steps that sees them and a fixed time slice.  Each segment
is sorted on its own and summarized as (count, first, last, resets inside).
Segment summaries are few (bounded by time span / slice width per series),
so a window over them finds each segment's predecessor cheaply, and the
reset between two neighbouring segments is added wherever both are seen.

A trailing window may be many steps long, so a segment is not copied to every
step that sees it.  Steps are cut into blocks as long as the window.  Each window
then is the end of one block and the beginning of the next, and running
aggregates over each block, from both ends, give both parts of every window.
Both parts stay the same over runs of steps, so only runs are sorted; the steps
are made last, from one run each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.timeutil import MICROS, micros
from meterframe.operators.steps import StepGrid, ceil_div, floor_div

# Width of the time slices that bound a segment, in seconds.  It trades the
# size of one sort task (a series holding a third of all rows puts a
# third of each slice's data in one task) against the number of segment
# summaries (at most one per series and slice).  Five minutes keeps hot-series
# tasks small while series scraped every 10 s to 5 min still fold 1 to 30
# samples into each summary.
DEFAULT_SLICE_SECONDS = 300


def _drop(prev: Column, cur: Column) -> Column:
    """``prev`` when the counter dropped from ``prev`` to ``cur`` (a reset),
    else 0; false when either side is NaN or null."""
    return F.when(
        prev.isNotNull() & ~F.isnan(prev) & ~F.isnan(cur) & (cur < prev), prev
    ).otherwise(F.lit(0.0))


def segment_summaries(
    samples: DataFrame,
    keys: Sequence[str],
    class_cols: Sequence[str] = (),
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Summarize time-contiguous segments of each series.

    ``samples`` has the ``keys`` columns, ``time``, ``value`` and any
    ``class_cols`` (columns that are non-decreasing in time within a series,
    such as a step range).  Returns one row per segment with ``n``, ``first``
    and ``last`` as ``struct(us, v)`` (ordered by time, then value),
    ``resets`` (the value lost at drops inside the segment) and, from the
    series' previous segment, ``boundary`` (the value lost at the drop between
    the two, else 0) plus that segment's class columns as ``prev_<col>``.
    """
    keys = list(keys)
    class_cols = list(class_cols)
    us = micros("time")
    seg_cols = keys + class_cols + ["slice"]
    rows = samples.select(
        *keys, *class_cols, us.alias("us"), F.col("value").cast("double").alias("v"),
        floor_div(us, int(slice_seconds) * MICROS).alias("slice"),
    )
    in_segment = Window.partitionBy(*seg_cols).orderBy("us", "v")
    rows = rows.withColumn("drop", _drop(F.lag("v").over(in_segment), F.col("v")))
    seg = rows.groupBy(*seg_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("us", "v")).alias("first"),
        F.max(F.struct("us", "v")).alias("last"),
        F.sum("drop").alias("resets"),
    )
    if class_cols:
        # A summary is small but turns into many steps.  Merged by their size, partitions would be few and heavy, so all
        # of them are kept.
        seg = seg.repartition(int(seg.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    by_series = Window.partitionBy(*keys).orderBy(F.col("first"))
    seg = seg.withColumn("boundary", _drop(F.lag(F.col("last")["v"]).over(by_series), F.col("first")["v"]))
    for c in class_cols:
        seg = seg.withColumn(f"prev_{c}", F.lag(c).over(by_series))
    return seg


def raw_increase(samples: DataFrame, keys: Sequence[str] = ("series_id",),
                 slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Total raw increase of each series over all its samples.

    Returns ``keys``, ``samples`` (n) and ``raw_increase`` (0 when n < 2).
    Repeated rows count as separate samples.
    """
    seg = segment_summaries(samples, keys, (), slice_seconds)
    agg = seg.groupBy(*keys).agg(
        F.sum("n").alias("samples"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum(F.col("resets") + F.col("boundary")).alias("drops"),
    )
    raw = F.col("last")["v"] - F.col("first")["v"] + F.col("drops")
    return agg.select(
        *keys, "samples",
        F.when(F.col("samples") < 2, F.lit(0.0)).otherwise(raw).alias("raw_increase"),
    )


def extrapolated_increase(n: Column, raw: Column, t1_us: Column, v1: Column, tn_us: Column,
                          window_start_us: Column, window_end_us: Column) -> Column:
    """Increase over ``[window_start, window_end]`` extrapolated from the
    samples towards both edges, never back past the counter's zero.

    ``n`` samples, raw increase ``raw``, first sample ``(t1, v1)``, last at
    ``tn``.  Fewer than two samples give 0; a zero raw increase or a zero
    span give the raw increase.  Otherwise each edge gap counts fully when it
    is under 1.1 average sample gaps, else as half a gap; the start gap is
    capped where the counter would reach zero.
    """
    span = (tn_us - t1_us) / F.lit(float(MICROS))
    gap = span / (n - F.lit(1))
    head0 = (t1_us - window_start_us) / F.lit(float(MICROS))
    tail0 = (window_end_us - tn_us) / F.lit(float(MICROS))
    head1 = F.when(head0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(head0)
    tail = F.when(tail0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(tail0)
    head = F.when((raw > 0) & (v1 >= 0), F.least(head1, span * v1 / raw)).otherwise(head1)
    return (
        F.when(n < 2, F.lit(0.0))
        .when((raw == 0) | (span <= 0), raw)
        .otherwise(raw * (span + head + tail) / span)
    )


def window_runs(segments: DataFrame, grid: StepGrid, keys: Sequence[str]) -> DataFrame:
    """Runs of steps ``low..high`` with the parts that make up the windows of those steps: ``head`` and ``tail``.

    Blocks have as many steps as fit into the lookback.  So step ``k`` sees, of its own block's segments, all that begin
    by then (``k_lo <= k``), and of the block before those that have not left (``k_hi >= k``).  The first holds from one
    segment's beginning to the next (``head``), the second from one segment's end to the next (``tail``, up to its
    ``until``).  The first segment of a series also begins a run at every block, so each series seen in
    ``[start - L, end]`` gets every step once, though a run takes one row, however many steps it has.
    """
    steps = max(1, grid.lookback_us // grid.step_us)
    seg = segments.withColumn("block", floor_div(F.col("k_lo"), steps))
    # Segments that fall between two windows only make the series present.
    seg = seg.withColumn("in_block", F.when(F.col("k_lo") <= F.col("k_hi"), F.col("block")))
    inner = F.when(floor_div(F.col("prev_k_lo"), steps) == F.col("block"), F.col("boundary")).otherwise(F.lit(0.0))
    seg = seg.withColumn("inner", inner)
    onwards = Window.partitionBy(*keys, "in_block").orderBy(F.col("first"))
    backwards = Window.partitionBy(*keys, "in_block").orderBy(F.col("first").desc())
    so_far, before = (Window.unboundedPreceding, Window.currentRow), (Window.unboundedPreceding, -1)
    seg = seg.select(
        *keys, "first", "last", "k_hi", "k_lo", "block", "in_block", F.col("prev_k_hi").isNull().alias("opens"),
        F.sum("n").over(onwards.rowsBetween(*so_far)).alias("head_n"),
        F.first("first").over(onwards.rowsBetween(*so_far)).alias("head_first"),
        F.sum(F.col("resets") + F.col("inner")).over(onwards.rowsBetween(*so_far)).alias("head_drops"),
        F.first(F.struct("boundary", "prev_k_hi")).over(onwards.rowsBetween(*so_far)).alias("link"),
        F.lead("k_lo").over(onwards).alias("next_k_lo"),
        F.sum("n").over(backwards.rowsBetween(*so_far)).alias("tail_n"),
        F.first("last").over(backwards.rowsBetween(*so_far)).alias("tail_last"),
        F.sum("resets").over(backwards.rowsBetween(*so_far)).alias("tail_resets"),
        F.coalesce(F.sum("inner").over(backwards.rowsBetween(*before)), F.lit(0.0)).alias("tail_inner"),
        F.lag("k_hi").over(onwards).alias("last_k_hi"),
    )
    head = F.struct(F.col("head_n").alias("n"), F.col("head_first").alias("first"), "last", F.col("head_drops").alias("drops"), "link")
    tail = F.struct(F.col("tail_n").alias("n"), "first", F.col("tail_last").alias("last"),
                    (F.col("tail_resets") + F.col("tail_inner")).alias("drops"), F.col("k_hi").alias("until"))

    def begins(part: str, low: Column, high: Column) -> Column:
        """The step at which a part begins to hold, if any step of the grid sees it."""
        low = F.greatest(low, F.lit(0))
        seen = F.col("in_block").isNotNull() & (low <= F.least(high, F.lit(grid.k_max)))
        return F.when(seen, F.array(F.struct(low.alias("low"), F.lit(part).alias("part"))))

    own, following = F.col("block") * steps, (F.col("block") + 1) * steps
    every_block = F.transform(F.sequence(F.lit(0), F.lit(grid.k_max // steps)),
                              lambda b: F.struct((b * steps).cast("long").alias("low"), F.lit("none").alias("part")))
    changes = F.flatten(F.array_compact(F.array(
        begins("head", F.col("k_lo"), F.coalesce(F.col("next_k_lo"), own + steps) - 1),
        begins("tail", F.greatest(F.coalesce(F.col("last_k_hi") + 1, following), following), F.col("k_hi")),
        F.when(F.col("opens"), every_block))))
    rows = seg.withColumn("at", F.explode(changes)).select(
        *keys, F.col("at")["low"].alias("low"), floor_div(F.col("at")["low"], steps).alias("of"),
        F.when(F.col("at")["part"] == "head", head).alias("head"), F.when(F.col("at")["part"] == "tail", tail).alias("tail"))
    # Of changes at one step, the last one has seen the others, and theirs are runs without steps.
    along = Window.partitionBy(*keys, "of").orderBy("low")
    end = F.least(F.coalesce(F.lead("low").over(along), (F.col("of") + 1) * steps) - 1, F.lit(grid.k_max))
    return rows.select(*keys, "low", end.alias("high"), *[
        F.last(part, ignorenulls=True).over(along.rowsBetween(*so_far)).alias(part) for part in ("head", "tail")]) \
        .where(F.col("low") <= F.col("high"))


def steps_of_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n``, ``first``, ``last`` and ``drops`` of the window of each step ``k``, from :func:`window_runs`."""
    head, tail, link = F.col("head"), F.col("tail"), F.col("head")["link"]
    has_tail = F.coalesce(F.col("k") <= tail["until"], F.lit(False))
    # The drop between the two parts counts if the segment before the block is still in the window.
    linked = F.when(F.col("k") <= link["prev_k_hi"], link["boundary"]).otherwise(F.lit(0.0))
    return runs.withColumn("k", F.explode(F.sequence("low", "high"))).select(
        *keys, "k",
        (F.coalesce(head["n"], F.lit(0)) + F.when(has_tail, tail["n"]).otherwise(F.lit(0))).alias("n"),
        F.when(has_tail, tail["first"]).otherwise(head["first"]).alias("first"),
        F.coalesce(head["last"], F.when(has_tail, tail["last"])).alias("last"),
        (F.coalesce(head["drops"] + linked, F.lit(0.0)) + F.when(has_tail, tail["drops"]).otherwise(F.lit(0.0))).alias("drops"))


def window_parts(segments: DataFrame, grid: StepGrid, keys: Sequence[str]) -> DataFrame:
    """``n``, ``first``, ``last`` and ``drops`` of the window of each step ``k``, one row a step."""
    return steps_of_runs(window_runs(segments, grid, keys), keys)


def window_increase(
    samples: DataFrame,
    grid: StepGrid,
    keys: Sequence[str] = ("series_id",),
    rate: bool = False,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    series: DataFrame | None = None,
) -> DataFrame:
    """Increase (or per-second rate) of each series over ``[g - L, g]`` at
    every step ``g`` of the grid.

    ``samples`` holds ``keys``, ``time`` and ``value`` of counter series; it
    may hold more rows than the grid reads (they are filtered here).  A series
    with no sample in ``[start - L, end]`` gives no rows; any other series
    gets a row at every step, 0.0 where its window has fewer than two samples.
    Returns ``keys``, ``time`` (the step) and ``value``.

    ``series`` has the ``keys`` and more columns to return.  They are joined before there is a row for each step, so
    that a sum by such a column takes the steps as they are made, and they are never sorted or shuffled one by one.
    """
    keys = list(keys)
    known = [] if series is None else [c for c in series.columns if c not in keys]
    if grid.k_max < 0:
        none = samples.select(*keys, F.col("time"), F.lit(0.0).alias("value")).limit(0)
        return none if series is None else none.join(series, keys).select(*keys, *known, "time", "value")
    # Read [start - L, end]: samples after the last step still make the
    # series present, though no window holds them.
    s = samples.where(
        (F.col("time") >= F.timestamp_micros(F.lit(grid.read_start_us)))
        & (F.col("time") <= F.timestamp_micros(F.lit(grid.end_us)))
    )
    after_start = micros("time") - F.lit(grid.start_us)
    # The steps that see a sample, those outside the grid included.
    s = s.withColumn("k_lo", ceil_div(after_start, grid.step_us)) \
        .withColumn("k_hi", floor_div(after_start + F.lit(grid.lookback_us), grid.step_us))
    runs = window_runs(segment_summaries(s, keys, ("k_lo", "k_hi"), slice_seconds), grid, keys)
    if series is not None:
        runs = runs.join(series, keys)
    win = steps_of_runs(runs, keys + known)
    g_us = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    raw = F.col("last")["v"] - F.col("first")["v"] + F.col("drops")
    inc = extrapolated_increase(
        F.col("n"), raw, F.col("first")["us"], F.col("first")["v"], F.col("last")["us"],
        g_us - F.lit(grid.lookback_us), g_us,
    )
    if rate:
        inc = inc / F.lit(float(grid.lookback_s))
    return win.select(*keys, *known, grid.step_time(F.col("k")).alias("time"),
                      F.coalesce(inc, F.lit(0.0)).alias("value"))


def step_window_samples(samples: DataFrame, grid: StepGrid, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Range join of samples to evaluation steps.

    One row per step ``g`` and sample with ``g - L <= time <= g`` (a sample
    on a shared edge belongs to both steps; repeated rows stay repeated).
    Each sample is expanded to exactly its own steps, computed from its time,
    so there is no theta join and no step-by-sample product.
    """
    keys = list(keys)
    us = micros("time")
    s = samples.where(
        (F.col("time") >= F.timestamp_micros(F.lit(grid.read_start_us)))
        & (F.col("time") <= F.timestamp_micros(F.lit(grid.read_end_us)))
    )
    k = F.explode(F.sequence(grid.first_step(us), grid.last_step(us)))
    s = s.where(grid.first_step(us) <= grid.last_step(us))
    return s.select(*keys, k.alias("k"), "time", "value").select(
        *keys, grid.step_time(F.col("k")).alias("step_time"), "time", "value"
    )
