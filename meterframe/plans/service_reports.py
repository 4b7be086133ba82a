"""Reports on the health of services, from counters and latency histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterframe.operators.counters import window_increase
from meterframe.operators.selection import in_time_range, restrict_to, select_series
from meterframe.operators.steps import StepGrid
from meterframe.operators.histograms import bucket_quantile
from meterframe.plans.evaluate import merged_quantile_per_step, merged_rates_at, range_query
from meterframe.plans.histogram_reports import _USABLE, LATENCY, MONTH_END, MONTH_START
from meterframe.plans.sample_reports import REQUESTS
from meterframe.plans.sqlbits import group_json, rate_cte
from meterframe.sources.tables import MetricTables

# Sums of rates reach a quantile's target also when they miss it by rounding.
ROUNDING = 1e-9


def service_health(spark: SparkSession, root: str, step: int = 21600) -> DataFrame:
    """Request rate, rate and share of server errors, and 95th-percentile
    latency of every service at every step of the month."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(MONTH_START, MONTH_END, step, step)
    counters = select_series(t.series, name=REQUESTS, kind="counter")
    rates = window_increase(restrict_to(in_time_range(t.values, grid.read_start_us, grid.end_us), counters), grid, rate=True)
    is_error = F.coalesce(F.col("labels")["status_code"].startswith("5"), F.lit(False))
    requests = rates.join(counters.select(
        "series_id", F.coalesce(F.col("labels")["service_name"], F.lit("")).alias("service_name"),
        is_error.alias("is_error")), "series_id") \
        .groupBy("service_name", "time").agg(
            F.sum("value").alias("request_rate"),
            F.sum(F.when(F.col("is_error"), F.col("value")).otherwise(0.0)).alias("error_rate"))
    latency = merged_quantile_per_step(t, grid, LATENCY, None, 0.95, ["service_name"], ROUNDING) \
        .groupBy(F.coalesce(F.from_json("labels_json", "map<string,string>")["service_name"], F.lit("")).alias("service_name"),
                 "time").agg(F.max("value").alias("latency_p95"))
    return requests.join(latency, ["service_name", "time"], "full").select(
        "service_name", "time", "request_rate", "error_rate",
        F.when(F.col("request_rate") != 0, F.col("error_rate") / F.col("request_rate")).alias("error_share"),
        "latency_p95")


def service_request_rates(t: MetricTables, grid: StepGrid) -> DataFrame:
    """Request rate of every service at every step: ``service_name`` ('' without one), ``time``, ``rate``."""
    counters = select_series(t.series, name=REQUESTS, kind="counter")
    names = counters.select("series_id", F.coalesce(F.col("labels")["service_name"], F.lit("")).alias("service_name"))
    samples = restrict_to(in_time_range(t.values, grid.read_start_us, grid.end_us), counters)
    return window_increase(samples, grid, rate=True, series=names).groupBy("service_name", "time").agg(F.sum("value").alias("rate"))


def peak_traffic(spark: SparkSession, root: str, end: str = "2026-03-01 23:59:00", step: int = 60, lookback: int = 3600) -> DataFrame:
    """Highest and mean request rate of every service on each day, looked for minute by minute.

    Rates are those of the trailing hour.  ``peak_time`` is the first step that reaches the peak but for rounding.
    """
    t = MetricTables.load(spark, root)
    sums = service_request_rates(t, StepGrid.of(MONTH_START, end, step, lookback)).withColumn("date", F.to_date("time"))
    day = Window.partitionBy("service_name", "date")
    reached = (F.col("rate") == F.col("peak")) | (F.abs(F.col("peak") - F.col("rate")) <= F.abs("peak") * ROUNDING) & ~F.isnan("peak")
    return sums.withColumn("peak", F.max("rate").over(day)).groupBy("service_name", "date").agg(
        F.max("peak").alias("peak_rate"), F.min(F.when(reached, F.col("time"))).alias("peak_time"), F.avg("rate").alias("average_rate"))


PEAK_TRAFFIC_SQL = f"""
WITH samples AS (
  SELECT v.series_id, epoch_us(v.time) AS us, v.value AS v FROM metric_values v JOIN metric_series s USING (series_id)
  WHERE s.name = '{REQUESTS}' AND s.type = 'counter'
),
{rate_cte('samples', MONTH_START, '2026-03-01 23:59:00', 60, 3600)},
sums AS (
  SELECT coalesce(json_extract_string(s.labels, '$.service_name'), '') AS service_name, make_timestamp(g) AS time, sum(value) AS rate
  FROM per_series JOIN metric_series s USING (series_id) GROUP BY ALL
),
days AS (SELECT service_name, CAST(time AS DATE) AS date, max(rate) AS peak_rate, avg(rate) AS average_rate FROM sums GROUP BY ALL)
SELECT days.service_name, date, peak_rate, min(time) FILTER (WHERE rate >= peak_rate - abs(peak_rate) * 1e-9) AS peak_time, average_rate
FROM days JOIN sums ON sums.service_name = days.service_name AND CAST(sums.time AS DATE) = days.date GROUP BY ALL
"""


def traffic_vs_usual(spark: SparkSession, root: str, start: str = "2026-02-02 01:00:00", end: str = MONTH_END,
                     lookback: int = 21600) -> DataFrame:
    """Request rate of every service at every hour beside its usual rate: the median of the rates one, two and three
    weeks earlier, as far as the report goes back."""
    rates = service_request_rates(MetricTables.load(spark, root), StepGrid.of(start, end, 3600, lookback))
    along = Window.partitionBy("service_name").orderBy("time")  # each service has a row for every hour
    earlier = F.array_sort(F.array_compact(F.array(*[F.lag("rate", 168 * week).over(along) for week in (1, 2, 3)])))
    n = F.size("earlier")
    usual = F.when(n > 0, (F.get("earlier", F.floor((n - 1) / 2).cast("int")) + F.get("earlier", F.floor(n / 2).cast("int"))) / 2)
    return rates.withColumn("earlier", earlier).withColumn("usual_rate", usual).select(
        "service_name", "time", F.col("rate").alias("request_rate"), "usual_rate",
        F.when(F.col("usual_rate") != 0, F.col("rate") / F.col("usual_rate")).alias("ratio"))


TRAFFIC_VS_USUAL_SQL = f"""
WITH samples AS (
  SELECT v.series_id, epoch_us(v.time) AS us, v.value AS v FROM metric_values v JOIN metric_series s USING (series_id)
  WHERE s.name = '{REQUESTS}' AND s.type = 'counter'
),
{rate_cte('samples', '2026-02-02 01:00:00', MONTH_END, 3600, 21600)},
sums AS (
  SELECT coalesce(json_extract_string(s.labels, '$.service_name'), '') AS service_name, make_timestamp(g) AS time, sum(value) AS rate
  FROM per_series JOIN metric_series s USING (series_id) GROUP BY ALL
),
usual AS (
  SELECT a.service_name, a.time, any_value(a.rate) AS rate, median(b.rate) AS usual_rate
  FROM sums a LEFT JOIN sums b ON a.service_name = b.service_name
    AND a.time - b.time IN (INTERVAL 7 DAY, INTERVAL 14 DAY, INTERVAL 21 DAY)
  GROUP BY ALL
)
SELECT service_name, time, rate AS request_rate, usual_rate, CASE WHEN usual_rate <> 0 THEN rate / usual_rate END AS ratio FROM usual
"""


def latency_now(spark: SparkSession, root: str, at: str = "2026-02-20 12:00:00", lookback: int = 21600) -> DataFrame:
    """Median, 95th and 99th percentile of the request latency of every service at one time, over all its servers.
    Servers whose buckets have other bounds make a row of their own."""
    merged = merged_rates_at(MetricTables.load(spark, root), LATENCY, None, at, lookback, ["service_name"])
    service = F.coalesce(F.from_json("labels_json", "map<string,string>")["service_name"], F.lit(""))
    return merged.select(service.alias("service_name"), "explicit_bounds", "series", *[
        bucket_quantile(q, F.col("rates"), F.col("explicit_bounds"), F.col("total"), ROUNDING).alias(name)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])


def statement_latency(spark: SparkSession, root: str, metric: str = "db_query_duration_ms", q: float = 0.95) -> DataFrame:
    """Hourly latency quantile of database statements over all instances of a
    service: ``histogram_quantile(q, sum(rate(<metric>_bucket[1h])) by (le,
    service_name, statement))``."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(MONTH_START, MONTH_END, 3600, 3600)
    merged = merged_quantile_per_step(t, grid, metric, None, q, ["service_name", "statement"], ROUNDING)
    return merged.select(F.lit(f"sum(rate({metric}_bucket))").alias("name"), "labels_json", "explicit_bounds", "time", "value")


def daily_requests_from_latency(spark: SparkSession, root: str) -> DataFrame:
    """Requests handled per service and day, from the counts of the latency
    histograms: ``sum(increase(<latency>_count[1d])) by (service_name)``."""
    t = MetricTables.load(spark, root)
    return range_query(t, f"{LATENCY}_count", "2026-02-03 00:00:00", MONTH_END, 86400, function="increase",
                       lookback=86400, agg="sum", by=["service_name"]).select("name", "labels_json", "time", "value")


DAILY_REQUESTS_SQL = f"""
WITH {_USABLE},
samples AS (
  SELECT series_id, {group_json('labels', 'service_name')} AS lj, epoch_us(time) AS us, CAST(count AS DOUBLE) AS v FROM usable
),
{rate_cte('samples', '2026-02-03 00:00:00', MONTH_END, 86400, 86400, keys='series_id, lj', rate=False)}
SELECT 'sum(increase(http_server_duration_seconds_count))' AS name, lj AS labels_json, make_timestamp(g) AS time,
       sum(value) AS value
FROM per_series GROUP BY lj, g
"""
