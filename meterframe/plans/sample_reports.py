"""Reports over counter and gauge samples.

Each report is a function of (spark, folder holding the tables) with keyword
parameters; the defaults are the report's standard settings.  Beside each
report is its checking SQL (DuckDB, over the stored tables registered as
views under their names), which restates the result in a different form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterframe.functions.labels import labels_json
from meterframe.operators.aggregation import aggregate_across
from meterframe.operators.counters import raw_increase, step_window_samples, window_increase
from meterframe.operators.results import to_matrix, to_vector
from meterframe.operators.sampling import downsample_last, latest_at
from meterframe.operators.selection import in_time_range, restrict_to, select_series
from meterframe.operators.steps import StepGrid
from meterframe.plans.sqlbits import canon, group_json, rate_cte, us
from meterframe.sources.tables import MetricTables

REQUESTS = "http_server_requests_total"
MEMORY = "process_resident_memory_bytes"
MONTH_START = "2026-02-02 00:00:00"
MONTH_END = "2026-03-02 00:00:00"
DAY_START = "2026-02-10 00:00:00"
DAY_END = "2026-02-11 00:00:00"
EVAL_TIME = "2026-02-20 12:00:00"


def _selected_samples(t: MetricTables, name: str, labels: Mapping[str, str] | None, kind, start, end):
    sel = select_series(t.series, name=name, labels=labels, kind=kind)
    return sel, restrict_to(in_time_range(t.values, start, end), sel)


# ------------------------------------------------------------------ scans

def values_scan(spark: SparkSession, root: str, name: str = REQUESTS,
                labels: Mapping[str, str] | None = None, start: str = DAY_START, end: str = DAY_END) -> DataFrame:
    """Raw samples of the selected series in a closed time range, ordered by
    series and time; repeated rows and NaN values are kept."""
    labels = {"service_name": "gateway"} if labels is None else labels
    t = MetricTables.load(spark, root)
    _, rows = _selected_samples(t, name, labels, None, start, end)
    return rows.select("series_id", "time", "value").orderBy("series_id", "time")


VALUES_SCAN_SQL = f"""
SELECT v.series_id, v.time, v.value
FROM metric_values v JOIN metric_series s USING (series_id)
WHERE s.name = 'http_server_requests_total'
  AND json_extract_string(s.labels, '$.service_name') = 'gateway'
  AND epoch_us(v.time) BETWEEN {us(DAY_START)} AND {us(DAY_END)}
ORDER BY v.series_id, v.time
"""


# ------------------------------------------------------------------ latest / downsample

def instant_latest(spark: SparkSession, root: str, name: str = MEMORY, at: str = EVAL_TIME) -> DataFrame:
    """Latest sample at or before ``at`` of each counter or gauge series of a
    metric, however old; equal times go to the larger value."""
    t = MetricTables.load(spark, root)
    sel = select_series(t.series, name=name, kind=("counter", "gauge"))
    latest = latest_at(restrict_to(t.values, sel), at)
    return latest.join(sel.select("series_id", labels_json("labels").alias("labels_json")), "series_id") \
        .select("series_id", "labels_json", "time", "value")


INSTANT_LATEST_SQL = f"""
SELECT v.series_id, {canon('s.labels')} AS labels_json,
       arg_max(v.time, (v.time, v.value)) AS time, arg_max(v.value, (v.time, v.value)) AS value
FROM metric_values v JOIN metric_series s USING (series_id)
WHERE s.name = 'process_resident_memory_bytes' AND s.type IN ('counter', 'gauge')
  AND epoch_us(v.time) <= {us(EVAL_TIME)}
GROUP BY v.series_id, s.labels
"""


def _downsampled(t: MetricTables, name: str, labels, kind: str, start, end, step: int) -> tuple[DataFrame, DataFrame]:
    sel, rows = _selected_samples(t, name, labels, kind, start, end)
    return sel, downsample_last(rows, step)


def gauge_downsample(spark: SparkSession, root: str, name: str = MEMORY, start: str = MONTH_START,
                     end: str = MONTH_END, step: int = 3600) -> DataFrame:
    """Last value of each gauge series per fixed bucket (not the mean)."""
    t = MetricTables.load(spark, root)
    sel, ds = _downsampled(t, name, None, "gauge", start, end, step)
    return ds.join(sel.select("series_id", labels_json("labels").alias("labels_json")), "series_id") \
        .select("series_id", "labels_json", "bucket_time", "value")


def _downsample_sql(where: str, start: str, end: str, step: int) -> str:
    return f"""
SELECT v.series_id, {canon('s.labels')} AS labels_json,
       make_timestamp(epoch_us(v.time) - ((epoch_us(v.time) - 946857600000000) % {step * 1_000_000} + {step * 1_000_000}) % {step * 1_000_000}) AS bucket_time,
       arg_max(v.value, (v.time, v.value)) AS value
FROM metric_values v JOIN metric_series s USING (series_id)
WHERE {where} AND epoch_us(v.time) BETWEEN {us(start)} AND {us(end)}
GROUP BY ALL
"""


GAUGE_DOWNSAMPLE_SQL = _downsample_sql(
    "s.name = 'process_resident_memory_bytes' AND s.type = 'gauge'", MONTH_START, MONTH_END, 3600)


def counter_downsample(spark: SparkSession, root: str, name: str = REQUESTS,
                       labels: Mapping[str, str] | None = None, start: str = DAY_START,
                       end: str = "2026-02-10 12:00:00", step: int = 900) -> DataFrame:
    """Last raw value of each counter series per fixed bucket, with no reset
    correction."""
    labels = {"service_name": "gateway"} if labels is None else labels
    t = MetricTables.load(spark, root)
    sel, ds = _downsampled(t, name, labels, "counter", start, end, step)
    return ds.join(sel.select("series_id", labels_json("labels").alias("labels_json")), "series_id") \
        .select("series_id", "labels_json", "bucket_time", "value")


COUNTER_DOWNSAMPLE_SQL = _downsample_sql(
    "s.name = 'http_server_requests_total' AND s.type = 'counter' "
    "AND json_extract_string(s.labels, '$.service_name') = 'gateway'",
    DAY_START, "2026-02-10 12:00:00", 900)


# ------------------------------------------------------------------ aggregation across series

def downsampled_aggregate(spark: SparkSession, root: str, op: str, by: Sequence[str] = ("service_name",),
                          name: str = MEMORY, start: str = MONTH_START, end: str = MONTH_END,
                          step: int = 3600) -> DataFrame:
    """``op(name) by (by)`` over the last value per series and bucket."""
    t = MetricTables.load(spark, root)
    sel, ds = _downsampled(t, name, None, "gauge", start, end, step)
    samples = ds.join(sel.select("series_id", "name", "labels"), "series_id")
    out = aggregate_across(samples, op, by, time_col="bucket_time")
    return out.select("name", "labels_json", "bucket_time", "value")


def memory_sum_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Sum of per-series last resident memory per service and hour."""
    return downsampled_aggregate(spark, root, "sum")


def memory_avg_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of per-series last resident memory per service and hour."""
    return downsampled_aggregate(spark, root, "avg")


def memory_min_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Smallest per-series last resident memory per service and hour."""
    return downsampled_aggregate(spark, root, "min")


def memory_max_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Largest per-series last resident memory per service and hour."""
    return downsampled_aggregate(spark, root, "max")


def memory_count_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Number of series reporting resident memory per service and hour."""
    return downsampled_aggregate(spark, root, "count")


def _agg_sql(fn: str) -> str:
    return f"""
WITH ds AS ({GAUGE_DOWNSAMPLE_SQL})
SELECT 'process_resident_memory_bytes' AS name, grp AS labels_json, bucket_time, {fn} AS value
FROM (SELECT ds.*, {group_json('s.labels', 'service_name')} AS grp
      FROM ds JOIN metric_series s USING (series_id))
GROUP BY grp, bucket_time
"""


# DuckDB orders NaN above every number too, so min/max agree with Spark.
MEMORY_SUM_SQL = _agg_sql("sum(value)")
MEMORY_AVG_SQL = _agg_sql("avg(value)")
MEMORY_MIN_SQL = _agg_sql("min(value)")
MEMORY_MAX_SQL = _agg_sql("max(value)")
MEMORY_COUNT_SQL = _agg_sql("CAST(count(*) AS DOUBLE)")


# ------------------------------------------------------------------ counters

def counter_raw_increase(spark: SparkSession, root: str) -> DataFrame:
    """Raw increase of every counter series over all its samples, adding back
    the value lost at each reset."""
    t = MetricTables.load(spark, root)
    counters = select_series(t.series, kind="counter")
    return raw_increase(restrict_to(t.values, counters)).select("series_id", "samples", "raw_increase")


COUNTER_RAW_INCREASE_SQL = """
WITH x AS (
  SELECT v.series_id, v.time, v.value,
         lag(v.value) OVER (PARTITION BY v.series_id ORDER BY v.time, v.value) AS pv
  FROM metric_values v JOIN metric_series s USING (series_id) WHERE s.type = 'counter'
)
SELECT series_id, count(*) AS samples,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE
         arg_max(value, (time, value)) - arg_min(value, (time, value))
         + sum(CASE WHEN NOT isnan(value) AND NOT isnan(pv) AND value < pv THEN pv ELSE 0 END) END AS raw_increase
FROM x GROUP BY series_id
"""


def _counter_samples(t: MetricTables, name: str, labels, grid: StepGrid) -> DataFrame:
    sel = select_series(t.series, name=name, labels=labels, kind="counter")
    return restrict_to(in_time_range(t.values, grid.read_start_us, grid.end_us), sel)


def step_window_samples_report(spark: SparkSession, root: str, name: str = REQUESTS,
                               labels: Mapping[str, str] | None = None, start: str = DAY_START,
                               end: str = DAY_END, step: int = 3600, lookback: int = 3600) -> DataFrame:
    """Every sample of the selected counter series attached to each step whose
    trailing window holds it."""
    labels = {"service_name": "checkout"} if labels is None else labels
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, lookback)
    return step_window_samples(_counter_samples(t, name, labels, grid), grid)


STEP_WINDOW_SAMPLES_SQL = f"""
WITH steps AS (
  SELECT {us(DAY_START)} + k * 3600000000 AS g FROM range(0, 25) t(k)
)
SELECT v.series_id, make_timestamp(s.g) AS step_time, v.time, v.value
FROM metric_values v JOIN metric_series c USING (series_id)
JOIN steps s ON epoch_us(v.time) BETWEEN s.g - 3600000000 AND s.g
WHERE c.name = 'http_server_requests_total' AND c.type = 'counter'
  AND json_extract_string(c.labels, '$.service_name') = 'checkout'
"""


def counter_window(spark: SparkSession, root: str, function: str, name: str = REQUESTS,
                   labels: Mapping[str, str] | None = None, start: str = DAY_START, end: str = DAY_END,
                   step: int = 3600, lookback: int = 3600) -> DataFrame:
    """Per-series ``rate`` or ``increase`` over a trailing window at every step."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, lookback)
    out = window_increase(_counter_samples(t, name, labels, grid), grid, rate=function == "rate")
    return out.select("series_id", "time", "value")


def increase_range(spark: SparkSession, root: str) -> DataFrame:
    """Extrapolated hourly increase of the checkout request counters, hourly
    through one day."""
    return counter_window(spark, root, "increase", labels={"service_name": "checkout"})


def rate_range(spark: SparkSession, root: str) -> DataFrame:
    """Per-second request rate of the gateway counters over the last hour,
    hourly through one day."""
    return counter_window(spark, root, "rate", labels={"service_name": "gateway"})


def rate_instant(spark: SparkSession, root: str, at: str = EVAL_TIME) -> DataFrame:
    """Per-second request rate of the gateway counters over the hour before
    one evaluation time."""
    return counter_window(spark, root, "rate", labels={"service_name": "gateway"}, start=at, end=at)


def _counter_samples_sql(where: str) -> str:
    return f"""samples AS (
  SELECT v.series_id, epoch_us(v.time) AS us, v.value AS v
  FROM metric_values v JOIN metric_series s USING (series_id)
  WHERE s.type = 'counter' AND {where}
)"""


def _window_sql(where: str, start: str, end: str, rate: bool) -> str:
    return f"""
WITH {_counter_samples_sql(where)},
{rate_cte('samples', start, end, 3600, 3600, rate=rate)}
SELECT series_id, make_timestamp(g) AS time, value FROM per_series
"""


_GATEWAY = "s.name = 'http_server_requests_total' AND json_extract_string(s.labels, '$.service_name') = 'gateway'"
_CHECKOUT = "s.name = 'http_server_requests_total' AND json_extract_string(s.labels, '$.service_name') = 'checkout'"
INCREASE_RANGE_SQL = _window_sql(_CHECKOUT, DAY_START, DAY_END, rate=False)
RATE_RANGE_SQL = _window_sql(_GATEWAY, DAY_START, DAY_END, rate=True)
RATE_INSTANT_SQL = _window_sql(_GATEWAY, EVAL_TIME, EVAL_TIME, rate=True)


# ------------------------------------------------------------------ shaped results

def latest_vector(spark: SparkSession, root: str, name: str = MEMORY, at: str = EVAL_TIME) -> DataFrame:
    """Latest resident memory per series shaped as an instant vector."""
    t = MetricTables.load(spark, root)
    sel = select_series(t.series, name=name, kind=("counter", "gauge"))
    latest = latest_at(restrict_to(t.values, sel), at).join(sel.select("series_id", "name", "labels"), "series_id")
    return to_vector(latest, at)


def downsampled_matrix(spark: SparkSession, root: str, name: str = MEMORY, start: str = MONTH_START,
                       end: str = MONTH_END, step: int = 3600) -> DataFrame:
    """Hourly last resident memory per label set shaped as a range matrix."""
    t = MetricTables.load(spark, root)
    sel, ds = _downsampled(t, name, None, "gauge", start, end, step)
    samples = ds.join(sel.select("series_id", "name", "labels"), "series_id")
    return to_matrix(samples, name=name, time_col="bucket_time")


def summed_request_rate_at(spark: SparkSession, root: str, at: str = EVAL_TIME, lookback: int = 3600) -> DataFrame:
    """``sum(rate(http_server_requests_total[1h])) by (service_name)`` at one time."""
    from meterframe.plans.evaluate import instant_query
    t = MetricTables.load(spark, root)
    return instant_query(t, REQUESTS, at, function="rate", lookback=lookback, agg="sum", by=["service_name"]) \
        .select("name", "labels_json", "time", "value")


def max_memory_by_host(spark: SparkSession, root: str) -> DataFrame:
    """``max(process_resident_memory_bytes) by (host_name)`` hourly over the month."""
    from meterframe.plans.evaluate import range_query
    t = MetricTables.load(spark, root)
    return range_query(t, MEMORY, MONTH_START, MONTH_END, 3600, agg="max", by=["host_name"]) \
        .select("name", "labels_json", "time", "value")


def request_rate_by_status(spark: SparkSession, root: str) -> DataFrame:
    """``sum(rate(http_server_requests_total[1h])) by (status_code)`` hourly over the month."""
    from meterframe.plans.evaluate import range_query
    t = MetricTables.load(spark, root)
    return range_query(t, REQUESTS, MONTH_START, MONTH_END, 3600, function="rate", lookback=3600,
                       agg="sum", by=["status_code"]).select("name", "labels_json", "time", "value")


SUMMED_REQUEST_RATE_AT_SQL = f"""
WITH {_counter_samples_sql("s.name = 'http_server_requests_total'")},
{rate_cte('samples', EVAL_TIME, EVAL_TIME, 3600, 3600)}
SELECT 'sum(rate(http_server_requests_total))' AS name, {group_json('s.labels', 'service_name')} AS labels_json,
       make_timestamp(g) AS time, sum(value) AS value
FROM per_series JOIN metric_series s USING (series_id)
GROUP BY ALL
"""

REQUEST_RATE_BY_STATUS_SQL = f"""
WITH {_counter_samples_sql("s.name = 'http_server_requests_total'")},
{rate_cte('samples', MONTH_START, MONTH_END, 3600, 3600)}
SELECT 'sum(rate(http_server_requests_total))' AS name, {group_json('s.labels', 'status_code')} AS labels_json,
       make_timestamp(g) AS time, sum(value) AS value
FROM per_series JOIN metric_series s USING (series_id)
GROUP BY ALL
"""

MAX_MEMORY_BY_HOST_SQL = f"""
WITH ds AS ({GAUGE_DOWNSAMPLE_SQL})
SELECT 'max(process_resident_memory_bytes)' AS name, {group_json('s.labels', 'host_name')} AS labels_json,
       bucket_time AS time, max(value) AS value
FROM ds JOIN metric_series s USING (series_id)
GROUP BY ALL
"""


def request_increase_by_service(spark: SparkSession, root: str) -> DataFrame:
    """``sum(increase(http_server_requests_total[1h])) by (service_name)`` hourly
    over the month: requests handled per service in each trailing hour."""
    from meterframe.plans.evaluate import range_query
    t = MetricTables.load(spark, root)
    return range_query(t, REQUESTS, MONTH_START, MONTH_END, 3600, function="increase", lookback=3600,
                       agg="sum", by=["service_name"]).select("name", "labels_json", "time", "value")


REQUEST_INCREASE_BY_SERVICE_SQL = f"""
WITH {_counter_samples_sql("s.name = 'http_server_requests_total'")},
{rate_cte('samples', MONTH_START, MONTH_END, 3600, 3600, rate=False)}
SELECT 'sum(increase(http_server_requests_total))' AS name, {group_json('s.labels', 'service_name')} AS labels_json,
       make_timestamp(g) AS time, sum(value) AS value
FROM per_series JOIN metric_series s USING (series_id)
GROUP BY ALL
"""
