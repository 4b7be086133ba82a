"""Reports over the whole store: what fills it, which hosts went silent, its
hourly rollup and the latest state of every series.

Each report is a function of (spark, folder holding the tables); its checking
SQL (DuckDB over the stored tables) sits beside it where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.functions.labels import labels_json
from meterframe.functions.timeutil import MICROS, date_of, micros
from meterframe.operators.steps import floor_div
from meterframe.plans.sqlbits import label
from meterframe.session import new_workspace
from meterframe.sources.tables import MetricTables

SLICE_SECONDS = 300


def label_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per metric name and label key: the series that carry it, its distinct
    values, and the stored rows of those series."""
    t = MetricTables.load(spark, root)
    rows = t.values.select("series_id").unionByName(t.histograms.select("series_id")) \
        .groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    keyed = t.series.join(rows, "series_id", "left").select("name", "rows", F.explode("labels").alias("label", "value"))
    # Values first, so that a key with very many of them is counted by many tasks.
    by_value = keyed.groupBy("name", "label", "value").agg(F.count(F.lit(1)).alias("series"), F.sum("rows").alias("rows"))
    return by_value.groupBy("name", "label").agg(
        F.sum("series").alias("series"), F.count(F.lit(1)).alias("distinct_values"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("stored_rows"))


LABEL_CARDINALITY_SQL = """
WITH stored AS (
  SELECT series_id, count(*) AS n
  FROM (SELECT series_id FROM metric_values UNION ALL SELECT series_id FROM metric_histograms) GROUP BY series_id
), entries AS (
  SELECT name, series_id, unnest(map_entries(json_transform(labels, '"MAP(VARCHAR, VARCHAR)"'))) AS e FROM metric_series
)
SELECT name, e.key AS label, count(*) AS series, count(DISTINCT e.value) AS distinct_values,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS stored_rows
FROM entries LEFT JOIN stored USING (series_id) GROUP BY name, e.key
"""


def host_outages(spark: SparkSession, root: str, lookback: int = SLICE_SECONDS) -> DataFrame:
    """Times of more than ``lookback`` seconds in which none of a host's series
    reported; the last one of a host may still last."""
    t = MetricTables.load(spark, root)
    times = t.values.select("series_id", "time").unionByName(t.histograms.select("series_id", "time"))
    # Two reports of one slice are never further apart than the lookback, so
    # its first and last report are all that matters.
    slices = times.join(t.series.select("series_id", F.col("labels")["host_name"].alias("host_name")), "series_id") \
        .groupBy("host_name", floor_div(micros("time"), lookback * MICROS).alias("slice")) \
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
    newest = slices.agg(F.max("last")).scalar()
    by_host = Window.partitionBy("host_name").orderBy("slice")
    gaps = slices.where("host_name is not null").select(
        "host_name", F.col("last").alias("silent_from"), F.lead("first").over(by_host).alias("silent_until"))
    silent_us = micros(F.coalesce("silent_until", newest)) - micros("silent_from")
    return gaps.where(silent_us > lookback * MICROS) \
        .withColumn("silent_seconds", silent_us / F.lit(float(MICROS)))


HOST_OUTAGES_SQL = f"""
WITH times AS (SELECT series_id, time FROM metric_values UNION ALL SELECT series_id, time FROM metric_histograms),
reports AS (
  SELECT DISTINCT {label('labels', 'host_name')} AS host_name, time FROM times JOIN metric_series USING (series_id)
), gaps AS (
  SELECT host_name, time AS silent_from, lead(time) OVER (PARTITION BY host_name ORDER BY time) AS silent_until
  FROM reports WHERE host_name IS NOT NULL
), measured AS (
  SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(time) FROM times))) - epoch_us(silent_from)) / 1e6 AS seconds
  FROM gaps
)
SELECT host_name, silent_from, silent_until, seconds AS silent_seconds FROM measured WHERE seconds > 300
"""


def hourly_rollup(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Samples of counters and gauges rolled up per series and hour.

    A counter's ``increase`` adds up each sample's change since the series'
    previous sample, also one of an earlier hour; after a reset the change is
    the new value.  Samples are ordered by time, then value.
    """
    def change(before):
        return F.when(before.isNull(), F.lit(0.0)).when(F.col("v") < before, F.col("v")).otherwise(F.col("v") - before)

    us = micros("time")
    rows = samples.select("series_id", us.alias("us"), F.col("value").alias("v"),
                          floor_div(us, SLICE_SECONDS * MICROS).alias("slice"))
    inside = Window.partitionBy("series_id", "slice").orderBy("us", "v")
    rows = rows.withColumn("change", change(F.lag("v").over(inside)))
    slices = rows.groupBy("series_id", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum("v").alias("total"),
        F.min(F.struct("us", "v")).alias("first"), F.max(F.struct("us", "v")).alias("last"),
        F.sum("change").alias("change"))
    along = Window.partitionBy("series_id").orderBy("slice")
    slices = slices.withColumn("before", F.lag("last").over(along)["v"]).withColumn("v", F.col("first")["v"]) \
        .withColumn("change", F.col("change") + change(F.col("before")))
    hours = slices.groupBy("series_id", floor_div(F.col("slice"), 3600 // SLICE_SECONDS).alias("h")).agg(
        F.sum("n").alias("samples"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        (F.sum("total") / F.sum("n")).alias("avg_value"), F.max("last")["v"].alias("last_value"),
        F.sum("change").alias("increase"))
    return hours.join(series.select("series_id", "type"), "series_id").select(
        "series_id", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "samples", "min_value", "max_value",
        "avg_value", "last_value", F.when(F.col("type") == "counter", F.col("increase")).alias("increase"))


def samples_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Write the hourly rollup of all samples, partitioned by date, and return it."""
    t = MetricTables.load(spark, root)
    path = f"{new_workspace(spark, 'hourly-rollup')}/metric_values_hourly"
    rolled = hourly_rollup(t.values, t.series).withColumn("date", date_of("hour"))
    rolled.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).drop("date")


SAMPLES_ROLLUP_SQL = """
WITH changes AS (
  SELECT series_id, time, value, lag(value) OVER (PARTITION BY series_id ORDER BY time, value) AS before
  FROM metric_values
)
SELECT series_id, make_timestamp(epoch_us(time) // 3600000000 * 3600000000) AS hour, count(*) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, arg_max(value, (time, value)) AS last_value,
       CASE WHEN any_value(type) = 'counter' THEN
         sum(CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END) END AS increase
FROM changes JOIN metric_series USING (series_id) GROUP BY series_id, hour
"""


def latest_series_state(t: MetricTables) -> DataFrame:
    """Every catalog series with its number of samples and snapshots and the
    newest of each (equal times: larger value; larger count, then sum)."""
    values = t.values.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("samples"), F.max(F.struct("time", "value")).alias("v"))
    snapshots = t.histograms.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max(F.struct("time", "count", "sum")).alias("s"))
    return t.series.join(values, "series_id", "left").join(snapshots, "series_id", "left").select(
        "name", labels_json("labels").alias("labels_json"),
        F.coalesce("explicit_bounds", F.array().cast("array<double>")).alias("explicit_bounds"),
        F.coalesce("samples", F.lit(0)).alias("samples"),
        F.col("v")["time"].alias("last_value_time"), F.col("v")["value"].alias("last_value"),
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"), F.col("s")["time"].alias("last_snapshot_time"),
        F.col("s")["count"].alias("last_count"), F.col("s")["sum"].alias("last_sum"))
