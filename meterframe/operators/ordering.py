"""The snapshot before each snapshot, without sorting a whole series in one task.

Rows are dealt by series and fixed time slice, in one shuffle that serves two
purposes: a running maximum finds the predecessor inside the slice, and the last
row of every slice (one small row per series and slice) is carried into the next
slice that has rows.  The table is read once, and a series that holds a large
share of the data is spread over many sort tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.timeutil import MICROS, micros
from meterframe.operators.steps import floor_div

DEFAULT_SLICE_SECONDS = 300


def snapshot_order(time_col: str = "time") -> Column:
    """Ordering struct of a histogram snapshot: time, then count, then sum,
    carrying the bucket counts."""
    return F.struct(
        micros(time_col).alias("us"), F.col("count").alias("count"), F.col("sum").alias("sum"),
        F.col("bucket_counts").alias("bucket_counts"),
    )


def with_previous(snapshots: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """``series_id``, ``time``, ``count``, ``sum`` and ``bucket_counts`` of every snapshot, and ``prev``: the greatest
    (see :func:`snapshot_order`) of its series that is strictly earlier in time, or null.

    Rows without a series or a time are dropped.  What else is known of a series is best joined to the result, so that
    it need not travel along.
    """
    # Both uses below need the whole struct and nothing else, and a slice that can't be null gets no filter of its own
    # from the join; so the two are equal, and Spark runs the shuffle once.
    slice_number = F.coalesce(floor_div(micros("time"), int(slice_seconds) * MICROS), F.lit(0))
    dealt = snapshots.where(F.col("series_id").isNotNull() & F.col("time").isNotNull()).select(
        "series_id", slice_number.alias("slice"), snapshot_order().alias("row")
    ).repartition("series_id", "slice")
    earlier = Window.partitionBy("series_id", "slice").orderBy(F.col("row.us")).rangeBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("within", F.max("row").over(earlier))

    last = dealt.groupBy("series_id", "slice").agg(F.max("row").alias("last"))
    carried = last.select("series_id", "slice", F.lag("last").over(Window.partitionBy("series_id").orderBy("slice")).alias("carry"))
    return rows.join(carried, ["series_id", "slice"]).select(
        "series_id", F.timestamp_micros("row.us").alias("time"), "row.count", "row.sum", "row.bucket_counts",
        F.coalesce("within", "carry").alias("prev"))
