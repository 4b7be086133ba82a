"""Reports on hosts: when an alert rule would have fired, and when disks will be full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.functions.labels import labels_json
from meterframe.functions.timeutil import MICROS, micros, to_micros
from meterframe.operators.sampling import latest_at_steps
from meterframe.operators.selection import in_time_range, restrict_to, select_series
from meterframe.operators.steps import StepGrid
from meterframe.plans.histogram_reports import MONTH_END, MONTH_START
from meterframe.plans.sqlbits import canon, label
from meterframe.sources.tables import MetricTables


def alert_runs(checks: DataFrame, by: str, grid: StepGrid, above: float, seconds: int) -> DataFrame:
    """Alerts of the rule "``value`` above a limit for some time": the longest runs of steps ``k`` on end that are above it.

    ``resolved_at`` is null while an alert lasts.  NaN is not above anything."""
    busy = checks.where((F.col("value") > above) & ~F.isnan("value"))
    run = F.col("k") - F.row_number().over(Window.partitionBy(by).orderBy("k"))
    runs = busy.withColumn("run", run).groupBy(by, "run").agg(
        F.min("k").alias("first"), F.max("k").alias("last"), F.max("value").alias("peak_value"))
    return runs.where((F.col("last") - F.col("first")) * grid.step_s >= seconds).select(
        by, grid.step_time(F.col("first")).alias("active_from"),
        F.timestamp_micros(F.lit(grid.start_us + seconds * MICROS) + F.col("first") * grid.step_us).alias("fired_at"),
        F.when(F.col("last") < grid.k_max, grid.step_time(F.col("last") + 1)).alias("resolved_at"), "peak_value")


def busy_hosts(spark: SparkSession, root: str, above: float = 0.7, seconds: int = 3600) -> DataFrame:
    """When "processors busy above 70 % for an hour" would have fired on each host in the past month.

    A host's load is the mean of its series' latest values, checked every five minutes."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(MONTH_START, MONTH_END, 300)
    series = select_series(t.series, name="cpu_utilization_ratio")
    latest = latest_at_steps(restrict_to(in_time_range(t.values, end=grid.end_us), series), grid)
    hosts = series.select("series_id", F.coalesce(F.col("labels")["host_name"], F.lit("")).alias("host_name"))
    load = latest.join(hosts, "series_id").groupBy("host_name", "k").agg(F.avg("value").alias("value"))
    return alert_runs(load, "host_name", grid, above, seconds)


BUSY_HOSTS_SQL = f"""
WITH checks AS (
  SELECT k, TIMESTAMPTZ '{MONTH_START}+00' + to_seconds(k * 300) AS at FROM range(0, 28 * 288 + 1) t(k)
), series AS (
  SELECT series_id, coalesce({label('labels', 'host_name')}, '') AS host_name FROM metric_series WHERE name = 'cpu_utilization_ratio'
), samples AS (
  SELECT series_id, CAST(time AS TIMESTAMPTZ) AS time, max(value) AS value FROM metric_values GROUP BY ALL
), load AS (
  SELECT host_name, k, avg(value) AS value
  FROM (SELECT * FROM checks CROSS JOIN series) c ASOF JOIN samples s ON c.series_id = s.series_id AND c.at >= s.time GROUP BY ALL
), runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY host_name ORDER BY k) AS run FROM load WHERE value > 0.7 AND NOT isnan(value)
), alerts AS (SELECT host_name, min(k) AS first, max(k) AS last, max(value) AS peak FROM runs GROUP BY host_name, run HAVING max(k) - min(k) >= 12)
SELECT host_name, a.at AS active_from, a.at + INTERVAL 1 HOUR AS fired_at, z.at AS resolved_at, peak AS peak_value
FROM alerts JOIN checks a ON a.k = first LEFT JOIN checks z ON z.k = last + 1
"""


def disk_forecast(spark: SparkSession, root: str, at: str = MONTH_END, days: int = 7) -> DataFrame:
    """When each disk will be full, from the straight line through its free space over the past week.

    Samples that are not finite numbers are left out.  ``days_until_full`` is null for a disk that does not fill up."""
    t = MetricTables.load(spark, root)
    end = to_micros(at)
    disks = select_series(t.series, name="disk_free_bytes", kind="gauge")
    samples = restrict_to(in_time_range(t.values, end - days * 86400 * MICROS, end), disks) \
        .where(~F.isnan("value") & (F.abs("value") != float("inf"))) \
        .withColumn("day", (micros("time") - F.lit(end)) / F.lit(86400.0 * MICROS))
    lines = samples.groupBy("series_id").agg(
        F.max(F.struct("time", "value"))["value"].alias("free_now"), F.min("day").alias("first"), F.max("day").alias("last"),
        (F.min("value") == F.max("value")).alias("flat"), F.regr_slope("value", "day").alias("slope"),
        F.regr_intercept("value", "day").alias("level")).where("first < last")
    slope = F.when(F.col("flat"), 0.0).otherwise(F.col("slope"))
    level = F.when(F.col("flat"), F.col("free_now")).otherwise(F.col("level"))
    lines = lines.select("series_id", "free_now", slope.alias("slope"), level.alias("level"))
    return lines.join(disks.select("series_id", labels_json("labels").alias("labels_json")), "series_id").select(
        "series_id", "labels_json", "free_now", F.col("slope").alias("change_per_day"),
        (F.col("level") + 7 * F.col("slope")).alias("free_in_7_days"),
        F.when(F.col("level") <= 0, 0.0).when(F.col("slope") < 0, -F.col("level") / F.col("slope")).alias("days_until_full"))


DISK_FORECAST_SQL = f"""
WITH samples AS (
  SELECT series_id, labels, time, value, (epoch_us(time) - epoch_us(TIMESTAMPTZ '{MONTH_END}+00')) / 86400e6 AS day
  FROM metric_values JOIN metric_series USING (series_id)
  WHERE name = 'disk_free_bytes' AND type = 'gauge' AND isfinite(value)
), lines AS (
  SELECT series_id, {canon('labels')} AS labels_json, arg_max(value, (time, value)) AS free_now,
         CASE WHEN min(value) = max(value) THEN 0 ELSE regr_slope(value, day) END AS slope, avg(value) - slope * avg(day) AS level
  FROM samples WHERE day BETWEEN -7 AND 0 GROUP BY series_id, labels HAVING min(day) < max(day)
)
SELECT series_id, labels_json, free_now, slope AS change_per_day, level + 7 * slope AS free_in_7_days,
       CASE WHEN level <= 0 THEN 0 WHEN slope < 0 THEN -level / slope END AS days_until_full
FROM lines
"""
