"""Latest-value lookups and downsampling of counter and gauge series.

Both are top-1-per-group: the newest sample wins, equal times go to the
larger value (NaN ranks above every number, as Spark orders doubles).  Both
are expressed as ``max(struct(time, value))`` aggregates, so Spark combines
partially on the map side and a hot series never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.timeutil import micros, time_bucket, to_micros, ts_lit, utc_date
from meterframe.operators.steps import StepGrid


def latest_at(values: DataFrame, at) -> DataFrame:
    """Newest sample of each series at or before ``at``, with no age limit.

    Returns ``series_id``, ``time`` (the sample's own time) and ``value``.
    """
    t = to_micros(at)
    rows = values.where((F.col("time") <= ts_lit(t)) & (F.col("date") <= F.lit(utc_date(t)))) \
        if "date" in values.columns else values.where(F.col("time") <= ts_lit(t))
    top = rows.groupBy("series_id").agg(F.max(F.struct("time", "value")).alias("top"))
    return top.select("series_id", F.col("top")["time"].alias("time"), F.col("top")["value"].alias("value"))


def latest_at_steps(values: DataFrame, grid: StepGrid) -> DataFrame:
    """What :func:`latest_at` gives for every step of the grid: ``series_id``, ``k`` (the step's number) and ``value``.

    Only the newest sample before each step matters.  These are found first, and each then fills the steps up to the next.
    """
    first = grid.first_step(micros("time"))
    newest = values.where(micros("time") <= grid.read_end_us).groupBy("series_id", first.alias("since")) \
        .agg(F.max(F.struct("time", "value")).alias("top"))
    until = F.lead("since", 1, grid.k_max + 1).over(Window.partitionBy("series_id").orderBy("since"))
    return newest.withColumn("until", until - 1).select(
        "series_id", F.explode(F.sequence("since", "until")).alias("k"), F.col("top")["value"].alias("value"))


def downsample_last(values: DataFrame, step_seconds: int) -> DataFrame:
    """Last value of each series in each fixed bucket of ``step_seconds``,
    floored from 2000-01-03 UTC.  Empty buckets give no row.

    Returns ``series_id``, ``bucket_time`` and ``value``.  No reset
    correction is made: for a counter a drop stays a drop.
    """
    if step_seconds < 1:
        raise ValueError("step must be at least one second")
    b = values.withColumn("bucket_time", time_bucket("time", step_seconds))
    top = b.groupBy("series_id", "bucket_time").agg(F.max(F.struct("time", "value")).alias("top"))
    return top.select("series_id", "bucket_time", F.col("top")["value"].alias("value"))
