"""Reports over histogram snapshots: scans, component series, changes,
as-of lookups and latency quantiles.

Each report is a function of (spark, folder holding the tables); checking
SQL (DuckDB over the stored tables) sits beside the reports it can state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.functions.floats import let
from meterframe.functions.labels import group_labels_json, labels_json
from meterframe.functions.timeutil import MICROS, micros, time_bucket, to_micros, ts_lit
from meterframe.operators.counters import window_increase
from meterframe.operators.histograms import (
    bucket_quantile,
    change_counts,
    clipped_delta,
    component_rows,
    delta_rates,
    nearest_per_step,
    newest_in_window,
    newest_per_bucket,
    usable_series,
    usable_snapshots,
    with_le_text,
)
from meterframe.operators.selection import select_series
from meterframe.operators.steps import StepGrid
from meterframe.plans.evaluate import instant_query, merged_quantile_per_step, newest_with_previous, quantile_per_step, range_query
from meterframe.plans.sqlbits import canon, rate_cte, us
from meterframe.sources.tables import MetricTables

LATENCY = "http_server_duration_seconds"
GATEWAY = {"service_name": "gateway"}
MONTH_START = "2026-02-02 00:00:00"
MONTH_END = "2026-03-02 00:00:00"
EVAL_TIME = "2026-02-20 12:00:00"


def _snapshots(t: MetricTables, name: str, labels, start, end, cols=("name", "labels", "explicit_bounds")) -> DataFrame:
    series = t.series.where(F.col("type") == "histogram")
    return usable_snapshots(series, t.histograms, name=name, labels=labels, start=start, end=end, series_cols=cols)


# ------------------------------------------------------------------ scans

def latency_snapshots(spark: SparkSession, root: str, name: str = LATENCY, start: str = MONTH_START,
                      end: str = MONTH_END) -> DataFrame:
    """Usable snapshots of a histogram metric with labels and catalog bounds."""
    t = MetricTables.load(spark, root)
    s = usable_snapshots(t.series, t.histograms, name=name, start=start, end=end,
                         series_cols=("labels", "explicit_bounds"))
    return s.select("series_id", labels_json("labels").alias("labels_json"), "explicit_bounds", "time", "sum",
                    "count", "bucket_counts")


_USABLE = f"""
usable AS (
  SELECT h.series_id, s.name, s.labels, CAST(s.explicit_bounds AS DOUBLE[]) AS bounds, h.time, h.sum, h.count,
         CAST(h.bucket_counts AS BIGINT[]) AS counts
  FROM metric_histograms h JOIN metric_series s USING (series_id)
  WHERE s.name = 'http_server_duration_seconds'
    AND len(CAST(h.bucket_counts AS BIGINT[])) > 0
    AND s.explicit_bounds IS NOT NULL AND len(CAST(s.explicit_bounds AS DOUBLE[])) > 0
)"""

LATENCY_SNAPSHOTS_SQL = f"""
WITH {_USABLE}
SELECT series_id, {canon('labels')} AS labels_json, bounds AS explicit_bounds, time, sum, count, counts AS bucket_counts
FROM usable WHERE epoch_us(time) BETWEEN {us(MONTH_START)} AND {us(MONTH_END)}
"""


# ------------------------------------------------------------------ component series

def latency_components(spark: SparkSession, root: str, components: Sequence[str] = ("bucket", "sum", "count"),
                       name: str = LATENCY, labels: Mapping[str, str] | None = None, start: str = MONTH_START,
                       end: str = MONTH_END, step: int = 3600, latest_only: bool = False) -> DataFrame:
    """Bucket, sum and count series of a histogram, stamped with the step
    bucket of each snapshot (every snapshot, or the newest per bucket with
    ``latest_only``)."""
    labels = GATEWAY if labels is None else labels
    t = MetricTables.load(spark, root)
    sel = with_le_text(select_series(t.series, name=name, labels=labels, kind="histogram"))
    snaps = usable_snapshots(sel, t.histograms, start=start, end=end, series_cols=("name", "labels", "le_text"))
    if latest_only:
        rows = component_rows(newest_per_bucket(snaps, step, extra=("name", "labels", "le_text")), components)
    else:
        rows = component_rows(snaps, components, time_expr=time_bucket("time", step))
    return rows.select("name", labels_json("labels").alias("labels_json"), "time", "value")


def latency_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative ``_bucket`` series (``le`` per bound, ``+Inf`` = count) of
    the gateway latency histogram, hourly buckets."""
    return latency_components(spark, root, ("bucket",))


def latency_sums(spark: SparkSession, root: str) -> DataFrame:
    """``_sum`` series of the gateway latency histogram, hourly buckets."""
    return latency_components(spark, root, ("sum",))


def latency_counts(spark: SparkSession, root: str) -> DataFrame:
    """``_count`` series of the gateway latency histogram, hourly buckets."""
    return latency_components(spark, root, ("count",))


def latency_all_components(spark: SparkSession, root: str) -> DataFrame:
    """All three component series of the gateway latency histogram."""
    return latency_components(spark, root)


def latency_latest_components(spark: SparkSession, root: str) -> DataFrame:
    """Component series from the newest snapshot per series and hour."""
    return latency_components(spark, root, latest_only=True)


def latency_components_at(spark: SparkSession, root: str, at: str = EVAL_TIME, window: int = 3600,
                          name: str = LATENCY, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Component series of every snapshot in ``[at - window, at]``, stamped
    ``at``."""
    labels = GATEWAY if labels is None else labels
    t_us = to_micros(at)
    t = MetricTables.load(spark, root)
    sel = with_le_text(select_series(t.series, name=name, labels=labels, kind="histogram"))
    snaps = usable_snapshots(sel, t.histograms, start=t_us - window * MICROS, end=t_us,
                             series_cols=("name", "labels", "le_text"))
    rows = component_rows(snaps, time_expr=ts_lit(t_us))
    return rows.select("name", labels_json("labels").alias("labels_json"), "time", "value")


def _components_sql(where_time: str, time_expr: str, parts: Sequence[str] = ("bucket", "sum", "count"),
                    latest: bool = False) -> str:
    src = "g"
    pre = f"""
WITH {_USABLE},
g AS (
  SELECT series_id, name, labels, bounds, time, sum, count, counts, {time_expr} AS t
  FROM usable WHERE json_extract_string(labels, '$.service_name') = 'gateway' AND {where_time}
)"""
    if latest:
        pre += """,
gl AS (
  SELECT series_id, any_value(name) AS name, any_value(labels) AS labels, any_value(bounds) AS bounds, t,
         arg_max(count, (time, count, sum)) AS count, arg_max(sum, (time, count, sum)) AS sum,
         arg_max(counts, (time, count, sum)) AS counts
  FROM g GROUP BY series_id, t
)"""
        src = "gl"
    base = ("to_json(map_from_entries(list_sort(list_filter(map_entries(json_transform(labels, "
            "'\"MAP(VARCHAR, VARCHAR)\"')), lambda e: e.key <> 'le') || [struct_pack(key := 'le', value := LE)])))")
    sel = []
    if "bucket" in parts:
        sel.append(f"""
SELECT name || '_bucket' AS name, {base.replace('LE', 'CAST(bounds[i] AS VARCHAR)')} AS labels_json, t AS time,
       CAST(list_sum(counts[1:i]) AS DOUBLE) AS value
FROM {src}, range(1, least(len(bounds), len(counts)) + 1) r(i)
UNION ALL
SELECT name || '_bucket', {base.replace('LE', "'+Inf'")}, t, CAST(count AS DOUBLE) FROM {src}""")
    if "sum" in parts:
        sel.append(f"SELECT name || '_sum', {canon('labels')}, t, sum FROM {src}")
    if "count" in parts:
        sel.append(f"SELECT name || '_count', {canon('labels')}, t, CAST(count AS DOUBLE) FROM {src}")
    return pre + "\n" + "\nUNION ALL\n".join(sel)


_MONTH = f"epoch_us(time) BETWEEN {us(MONTH_START)} AND {us(MONTH_END)}"
_HOUR_BUCKET = ("make_timestamp(epoch_us(time) - ((epoch_us(time) - 946857600000000) % 3600000000 "
                "+ 3600000000) % 3600000000)")
LATENCY_BUCKETS_SQL = _components_sql(_MONTH, _HOUR_BUCKET, ("bucket",))
LATENCY_SUMS_SQL = _components_sql(_MONTH, _HOUR_BUCKET, ("sum",))
LATENCY_COUNTS_SQL = _components_sql(_MONTH, _HOUR_BUCKET, ("count",))
LATENCY_ALL_COMPONENTS_SQL = _components_sql(_MONTH, _HOUR_BUCKET)
LATENCY_LATEST_COMPONENTS_SQL = _components_sql(_MONTH, _HOUR_BUCKET, latest=True)
LATENCY_COMPONENTS_AT_SQL = _components_sql(
    f"epoch_us(time) BETWEEN {us(EVAL_TIME)} - 3600000000 AND {us(EVAL_TIME)}", f"TIMESTAMPTZ '{EVAL_TIME}+00'")


# ------------------------------------------------------------------ quantiles of snapshots

def snapshot_quantiles(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Quantile estimate of every usable snapshot of every histogram series."""
    t = MetricTables.load(spark, root)
    s = _snapshots(t, None, None, None, None, cols=("explicit_bounds",))
    counts = F.transform("bucket_counts", lambda x: x.cast("double"))
    return s.select("series_id", "time", bucket_quantile(q, counts, F.col("explicit_bounds"), F.col("count")).alias("value"))


def _quantile_sql(q: float, counts: str = "counts", bounds: str = "bounds", total: str = "count") -> str:
    """DuckDB expression for the bucket quantile rule.  The target ``q × total``
    is a double product, as in the operator (a bare ``0.9`` is a DECIMAL in
    DuckDB and would make it exact)."""
    target = f"(CAST({q} AS DOUBLE) * CAST({total} AS DOUBLE))"
    cum = f"list_transform(range(1, len({counts}) + 1), lambda j: list_sum({counts}[1:j]))"
    idx = f"list_position(list_transform({cum}, lambda c: c >= {target}), true)"
    return f"""(CASE WHEN {total} = 0 OR {q} < 0 OR {q} > 1 THEN 0.0
  WHEN {idx} IS NULL OR {idx} > len({bounds}) THEN {bounds}[len({bounds})]
  ELSE (CASE WHEN {counts}[{idx}] <= 0 THEN (CASE WHEN {idx} = 1 THEN 0.0 ELSE {bounds}[{idx} - 1] END)
        ELSE (CASE WHEN {idx} = 1 THEN 0.0 ELSE {bounds}[{idx} - 1] END)
             + ({bounds}[{idx}] - (CASE WHEN {idx} = 1 THEN 0.0 ELSE {bounds}[{idx} - 1] END))
               * ({target} - (CASE WHEN {idx} = 1 THEN 0 ELSE list_sum({counts}[1:{idx} - 1]) END))
               / {counts}[{idx}] END) END)"""


SNAPSHOT_QUANTILES_SQL = f"""
WITH u AS (
  SELECT h.series_id, h.time, h.count, CAST(h.bucket_counts AS BIGINT[]) AS counts,
         CAST(s.explicit_bounds AS DOUBLE[]) AS bounds
  FROM metric_histograms h JOIN metric_series s USING (series_id)
  WHERE s.type = 'histogram' AND len(CAST(h.bucket_counts AS BIGINT[])) > 0
    AND s.explicit_bounds IS NOT NULL AND len(CAST(s.explicit_bounds AS DOUBLE[])) > 0
)
SELECT series_id, time, {_quantile_sql(0.9)} AS value FROM u
"""


def latency_quantile_at(spark: SparkSession, root: str, q: float = 0.9, at: str = EVAL_TIME,
                        lookback: int = 3600, name: str = LATENCY) -> DataFrame:
    """Quantile of each series' newest snapshot within the lookback."""
    t_us = to_micros(at)
    t = MetricTables.load(spark, root)
    s = _snapshots(t, name, None, t_us - lookback * MICROS, t_us, cols=("labels", "explicit_bounds"))
    cur = newest_in_window(s, extra=("labels", "explicit_bounds"))
    counts = F.transform("bucket_counts", lambda x: x.cast("double"))
    return cur.select("series_id", labels_json("labels").alias("labels_json"), ts_lit(t_us).alias("time"),
                      bucket_quantile(q, counts, F.col("explicit_bounds"), F.col("count")).alias("value"))


LATENCY_QUANTILE_AT_SQL = f"""
WITH {_USABLE},
cur AS (
  SELECT series_id, any_value(labels) AS labels, any_value(bounds) AS bounds,
         arg_max(count, (time, count, sum)) AS count, arg_max(counts, (time, count, sum)) AS counts
  FROM usable WHERE epoch_us(time) BETWEEN {us(EVAL_TIME)} - 3600000000 AND {us(EVAL_TIME)}
  GROUP BY series_id
)
SELECT series_id, {canon('labels')} AS labels_json, TIMESTAMPTZ '{EVAL_TIME}+00' AS time, {_quantile_sql(0.9)} AS value
FROM cur
"""


def latency_change_quantile_at(spark: SparkSession, root: str, q: float = 0.9, at: str = EVAL_TIME,
                               lookback: int = 3600, name: str = LATENCY) -> DataFrame:
    """Quantile of each series' latest bucket change within the lookback."""
    t_us = to_micros(at)
    t = MetricTables.load(spark, root)
    cur = newest_with_previous(_snapshots(t, name, None, t_us - lookback * MICROS, t_us, cols=()))
    bounds = usable_series(t.series, name).select("series_id", "explicit_bounds")
    counts, total = change_counts(F.col("bucket_counts"), F.col("count"), F.col("prev"))
    return cur.join(bounds, "series_id").select("series_id", ts_lit(t_us).alias("time"),
                      bucket_quantile(q, counts, F.col("explicit_bounds"), total).alias("value"))


_CHANGE_AT = f"""
WITH {_USABLE},
r AS (SELECT * FROM usable WHERE epoch_us(time) BETWEEN {us(EVAL_TIME)} - 3600000000 AND {us(EVAL_TIME)}),
cur AS (
  SELECT series_id, any_value(labels) AS labels, any_value(bounds) AS bounds, max(time) AS time,
         arg_max(count, (time, count, sum)) AS count, arg_max(counts, (time, count, sum)) AS counts
  FROM r GROUP BY series_id
),
prev AS (
  SELECT c.series_id, arg_max(r.count, (r.time, r.count, r.sum)) AS pcount,
         arg_max(r.counts, (r.time, r.count, r.sum)) AS pcounts
  FROM cur c JOIN r ON r.series_id = c.series_id AND r.time < c.time GROUP BY c.series_id
),
d AS (
  SELECT c.series_id, c.labels, c.bounds,
    CASE WHEN p.series_id IS NULL THEN CAST(c.counts AS DOUBLE[])
         ELSE list_transform(range(1, least(len(c.counts), len(p.pcounts)) + 1),
                             lambda j: greatest(0.0, CAST(c.counts[j] - p.pcounts[j] AS DOUBLE))) END AS dc,
    CASE WHEN p.series_id IS NULL THEN CAST(c.count AS DOUBLE)
         ELSE greatest(0.0, CAST(c.count - p.pcount AS DOUBLE)) END AS dt
  FROM cur c LEFT JOIN prev p USING (series_id)
)"""

LATENCY_CHANGE_QUANTILE_AT_SQL = f"""{_CHANGE_AT}
SELECT series_id, TIMESTAMPTZ '{EVAL_TIME}+00' AS time, {_quantile_sql(0.9, 'dc', 'bounds', 'dt')} AS value FROM d
"""

P99_BY_SERVICE_AT_SQL = f"""{_CHANGE_AT}
SELECT 'sum(rate(http_server_duration_seconds))' AS name,
  CASE WHEN coalesce(json_extract_string(labels, '$.service_name'), '') = '' THEN '{{}}'
       ELSE to_json(map {{'service_name': json_extract_string(labels, '$.service_name')}}) END AS labels_json,
  TIMESTAMPTZ '{EVAL_TIME}+00' AS time, sum({_quantile_sql(0.99, 'dc', 'bounds', 'dt')}) AS value
FROM d GROUP BY ALL
"""


def p99_latency_by_service_at(spark: SparkSession, root: str, at: str = EVAL_TIME) -> DataFrame:
    """``histogram_quantile(0.99, sum(rate(http_server_duration_seconds[1h])) by (service_name))``
    at one time, summing per-series quantiles."""
    t = MetricTables.load(spark, root)
    return instant_query(t, LATENCY, at, function="rate", lookback=3600, agg="sum", by=["service_name"],
                         quantile=0.99).select("name", "labels_json", "time", "value")


# ------------------------------------------------------------------ changes, as-of

def latency_changes(spark: SparkSession, root: str, name: str = LATENCY, labels: Mapping[str, str] | None = None,
                    start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Per-second change of every bucket and of the count between
    consecutive snapshots of the gateway latency histogram."""
    labels = GATEWAY if labels is None else labels
    t = MetricTables.load(spark, root)
    return delta_rates(_snapshots(t, name, labels, start, end, cols=())).select(
        "series_id", "time", "bucket_rates", "count_rate")


LATENCY_CHANGES_SQL = f"""
WITH {_USABLE},
r AS (SELECT * FROM usable WHERE json_extract_string(labels, '$.service_name') = 'gateway' AND {_MONTH}),
p AS (
  SELECT a.series_id, a.time, a.count, a.counts, a.sum, a.rid,
         (SELECT arg_max(struct_pack(t := b.time, c := b.count, cs := b.counts), (b.time, b.count, b.sum))
          FROM r b WHERE b.series_id = a.series_id AND b.time < a.time) AS pv
  FROM (SELECT *, row_number() OVER () AS rid FROM r) a
)
SELECT series_id, time,
  list_transform(range(1, least(len(counts), len(pv.cs)) + 1),
    lambda j: greatest(0.0, CAST(counts[j] - pv.cs[j] AS DOUBLE)) / ((epoch_us(time) - epoch_us(pv.t)) / 1e6)) AS bucket_rates,
  greatest(0.0, CAST(count - pv.c AS DOUBLE)) / ((epoch_us(time) - epoch_us(pv.t)) / 1e6) AS count_rate
FROM p WHERE pv IS NOT NULL
"""


def nearest_snapshots(spark: SparkSession, root: str, name: str = LATENCY, start: str = MONTH_START,
                      end: str = MONTH_END, step: int = 3600) -> DataFrame:
    """For each series and step, the snapshot nearest in time within 1.5 steps."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, 1)
    s = _snapshots(t, name, None, start, end, cols=())
    return nearest_per_step(s, grid).select("series_id", "step_time", "time", "sum", "count", "bucket_counts")


NEAREST_SNAPSHOTS_SQL = f"""
WITH {_USABLE},
steps AS (SELECT {us(MONTH_START)} + k * 3600000000 AS g FROM range(0, 673) t(k)),
c AS (
  SELECT u.series_id, s.g, u.time, u.sum, u.count, u.counts, abs(epoch_us(u.time) - s.g) AS dist
  FROM usable u JOIN steps s ON abs(epoch_us(u.time) - s.g) <= 5400000000
  WHERE {_MONTH.replace('time', 'u.time')}
)
SELECT series_id, make_timestamp(g) AS step_time,
  arg_min(time, (dist, time, -count, -sum)) AS time, arg_min(sum, (dist, time, -count, -sum)) AS sum,
  arg_min(count, (dist, time, -count, -sum)) AS count, arg_min(counts, (dist, time, -count, -sum)) AS bucket_counts
FROM c GROUP BY series_id, g
"""


# ------------------------------------------------------------------ quantiles over steps

def latency_quantile_steps(spark: SparkSession, root: str, q: float = 0.9, labels: Mapping[str, str] | None = None,
                           start: str = MONTH_START, end: str = MONTH_END, step: int = 3600,
                           lookback: int = 3600, name: str = LATENCY) -> DataFrame:
    """Per series and step, the quantile of the nearest snapshot's change
    since its previous snapshot."""
    labels = GATEWAY if labels is None else labels
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, lookback)
    return quantile_per_step(t, grid, name, labels, q, of_change=True).select("series_id", "time", "value")


def latency_quantile_sum_by_service(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Per-series change quantiles at each step, summed per service (the
    buckets are not merged)."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(MONTH_START, MONTH_END, 3600, 3600)
    per = quantile_per_step(t, grid, LATENCY, None, q, of_change=True)
    return per.groupBy(group_labels_json("labels", ["service_name"]).alias("labels_json"), "time") \
        .agg(F.sum("value").alias("value")).select("labels_json", "time", "value")


def latency_quantile_merged_by_service(spark: SparkSession, root: str, q: float = 0.99,
                                       start: str = MONTH_START, end: str = MONTH_END, step: int = 3600,
                                       lookback: int = 3600, name: str = LATENCY) -> DataFrame:
    """Service-level quantile per step: bucket rates of series with equal
    bounds are added element-wise (over the shortest list), then
    interpolated."""
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, lookback)
    return merged_quantile_per_step(t, grid, name, None, q, ["service_name"]) \
        .select("labels_json", "explicit_bounds", "time", "value")


def latency_bucket_rates(spark: SparkSession, root: str, name: str = LATENCY, labels: Mapping[str, str] | None = None,
                         start: str = MONTH_START, end: str = MONTH_END, step: int = 3600,
                         lookback: int = 3600) -> DataFrame:
    """``rate(<name>_bucket[L])`` at every step: each cumulative bucket series
    (per ``le``) is a counter sampled at its snapshot times."""
    labels = GATEWAY if labels is None else labels
    t = MetricTables.load(spark, root)
    grid = StepGrid.of(start, end, step, lookback)
    sel = with_le_text(select_series(t.series, name=name, labels=labels, kind="histogram"))
    snaps = usable_snapshots(sel, t.histograms, start=grid.read_start_us, end=grid.end_us,
                             series_cols=("name", "labels", "le_text"))
    rows = component_rows(snaps, ("bucket",)).withColumn("labels_json", labels_json("labels"))
    rates = window_increase(rows.select("series_id", "labels_json", "time", "value"), grid,
                            keys=["series_id", "labels_json"], rate=True)
    return rates.select(F.lit(f"{name}_bucket").alias("name"), "labels_json", "time", "value")


def latency_sum_rate(spark: SparkSession, root: str) -> DataFrame:
    """``rate(http_server_duration_seconds_sum[1h])`` hourly over the month:
    seconds of request time spent per second, per gateway series, computed on
    the ``_sum`` component sampled at its snapshot times."""
    t = MetricTables.load(spark, root)
    return range_query(t, f"{LATENCY}_sum", MONTH_START, MONTH_END, 3600, labels=GATEWAY, function="rate",
                       lookback=3600).select("name", "labels_json", "time", "value")


LATENCY_SUM_RATE_SQL = f"""
WITH {_USABLE},
samples AS (
  SELECT {canon('labels')} AS lj, epoch_us(time) AS us, sum AS v FROM usable
  WHERE json_extract_string(labels, '$.service_name') = 'gateway'
),
{rate_cte('samples', MONTH_START, MONTH_END, 3600, 3600, keys='lj')}
SELECT 'rate(http_server_duration_seconds_sum)' AS name, lj AS labels_json, make_timestamp(g) AS time, value
FROM per_series
"""
