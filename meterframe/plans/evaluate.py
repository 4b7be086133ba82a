"""Whole instant and range queries over the stored tables.

The accepted query shapes are a metric name with exact label matchers,
optionally wrapped in ``rate``/``increase`` over a lookback, optionally
aggregated with ``sum``/``avg``/``min``/``max``/``count by (...)``, optionally
inside ``histogram_quantile(q, ...)``; plus the synthetic ``up`` series and
numeric literals.  They are given as keyword arguments, not query text.

The choice between the histogram path and the plain-sample path depends on
the catalog (does the name, or its stem without ``_bucket``/``_sum``/
``_count``, have histogram series?).  Series are resolved with joins against
the catalog, each series taking the path its metric resolves to; one small
lookup (which paths have any series, at most three rows) keeps empty
branches out of the plan.

Results are samples frames: ``name``, ``labels`` (map), ``labels_json``,
``time`` and ``value``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.floats import let
from meterframe.functions.labels import contains_labels, group_labels_json, labels_json
from meterframe.functions.timeutil import MICROS, micros, time_bucket, to_micros, ts_lit
from meterframe.operators.aggregation import aggregate_across
from meterframe.operators.counters import window_increase
from meterframe.operators.histograms import (
    bucket_quantile,
    change_counts,
    clipped_delta,
    component_rows,
    nearest_per_step,
    newest_in_window,
    newest_per_bucket,
    usable_series,
    usable_snapshots,
    with_le_text,
)
from meterframe.operators.ordering import with_previous
from meterframe.operators.results import result_name
from meterframe.operators.sampling import downsample_last, latest_at
from meterframe.operators.selection import in_time_range, restrict_to
from meterframe.operators.steps import StepGrid
from meterframe.sources.tables import MetricTables

FUNCTIONS = ("rate", "increase")
COMPONENTS = ("bucket", "sum", "count")
_COMPONENT = re.compile(r"^(.*)_(bucket|sum|count)$", re.S)
_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _check(function, agg, quantile):
    if function is not None and function not in FUNCTIONS:
        raise ValueError(f"function must be one of {FUNCTIONS}")
    if agg is not None and agg not in ("sum", "avg", "min", "max", "count"):
        raise ValueError("agg must be sum, avg, min, max or count")
    if quantile is not None and not isinstance(quantile, (int, float)):
        raise ValueError("quantile must be a number")


def _finish(samples: DataFrame, metric: str, function: str | None, agg: str | None, by: Sequence[str]) -> DataFrame:
    """Aggregate when asked, and name the rows: aggregates after the query,
    other rows after their own series, so that components stay apart."""
    if agg is not None:
        out = aggregate_across(samples, agg, by)
        out = out.withColumn("labels", F.from_json("labels_json", "map<string,string>"))
        name = F.lit(result_name(metric, function, agg))
    else:
        out = samples.withColumn("labels_json", labels_json("labels"))
        name = F.concat(F.lit(f"{function}("), "name", F.lit(")")) if function else F.col("name")
    bounds = ["explicit_bounds"] if "explicit_bounds" in out.columns else []  # they tell merged histograms apart
    return out.select(name.alias("name"), "labels", "labels_json", "time", "value", *bounds)


def _quantile_metric(metric: str) -> str:
    """The histogram that a quantile query names, usually by its buckets."""
    return (metric or "").removesuffix("_bucket")


def _resolved(series: DataFrame, metric: str) -> DataFrame:
    """Catalog series a metric name resolves to, with ``path``
    (``component``, ``histogram`` or ``samples``) and ``component``.

    A name ending in ``_bucket``, ``_sum`` or ``_count`` whose stem has
    histogram series means that histogram's component; otherwise histogram
    series of the name are whole histograms and its counter and gauge series
    plain samples.
    """
    m = _COMPONENT.match(metric or "")
    parts = []
    if m:
        parts.append(series.where((F.col("type") == "histogram") & (F.col("name") == F.lit(m.group(1))))
                     .withColumn("path", F.lit("component")).withColumn("component", F.lit(m.group(2))))
    parts.append(series.where((F.col("type") == "histogram") & (F.col("name") == F.lit(metric)))
                 .withColumn("path", F.lit("histogram")).withColumn("component", F.lit(None).cast("string")))
    parts.append(series.where(F.col("type").isin("counter", "gauge") & (F.col("name") == F.lit(metric)))
                 .withColumn("path", F.lit("samples")).withColumn("component", F.lit(None).cast("string")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _select(series: DataFrame, metric: str, labels) -> tuple[DataFrame, set[str], tuple[str, ...]]:
    """Resolved series matching the labels, the paths they take, and the
    histogram components asked for.  A component of a histogram hides series of
    the full name."""
    resolved = _resolved(series, metric)
    paths = _paths(resolved)  # decided by name alone, before the label filter
    sel = resolved.where(contains_labels("labels", labels))
    if "component" in paths:
        return sel.where(F.col("path") == "component"), {"component"}, (_COMPONENT.match(metric).group(2),)
    return sel, paths, COMPONENTS


def _paths(sel: DataFrame) -> set[str]:
    """The paths the selected series take.  One small lookup on the catalog
    (at most three rows come back), so only branches with series are
    planned."""
    return {r.path for r in sel.select("path").distinct().collect()}


def _empty_samples(spark) -> DataFrame:
    return spark.createDataFrame([], "name string, labels map<string,string>, time timestamp, value double")


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return _empty_samples(spark)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ instant

def instant_query(tables: MetricTables, metric: str, at, labels: Mapping[str, str] | None = None,
                  function: str | None = None, lookback: int = 300, agg: str | None = None,
                  by: Sequence[str] = (), quantile: float | None = None, window: int = 60,
                  latest_only: bool = True, merge_by: Sequence[str] | None = None) -> DataFrame:
    """Evaluate a query at one time ``at``.

    In order: a quantile (``quantile`` set) of each histogram series' newest
    snapshot within ``lookback`` (300 s default), or of its latest bucket
    change with a ``function``; a numeric literal; a histogram or histogram
    component (snapshots within ``window`` seconds before ``at``, newest per
    series with ``latest_only``); the synthetic ``up`` (1.0); a counter
    ``rate``/``increase`` at ``at``; else the latest sample, however old.
    Rows are stamped ``at`` and then aggregated.  With ``merge_by``, the bucket
    rates of series that agree in these labels and in their bounds are added up
    before the quantile is taken; ``explicit_bounds`` then tells such groups apart.
    """
    _check(function, agg, quantile)
    t_us = to_micros(at)
    spark = tables.series.sparkSession

    if quantile is not None and merge_by is not None:
        merged = merged_rates_at(tables, _quantile_metric(metric), labels, t_us, lookback, merge_by)
        q = merged.select(F.from_json("labels_json", "map<string,string>").alias("labels"), "explicit_bounds", ts_lit(t_us).alias("time"),
                          bucket_quantile(quantile, F.col("rates"), F.col("explicit_bounds"), F.col("total")).alias("value"))
        return _finish(q.withColumn("name", F.lit(metric)), metric, function, agg, by)

    if quantile is not None:
        q = _quantile_instant(tables, _quantile_metric(metric), labels, t_us, quantile, function, lookback)
        return _finish(q.withColumn("name", F.lit(metric)), metric, function, agg, by)

    if _NUMBER.match(metric or ""):
        lit = spark.range(1).select(F.create_map().cast("map<string,string>").alias("labels"),
                                    ts_lit(t_us).alias("time"), F.lit(float(metric)).alias("value"))
        return _finish(lit.withColumn("name", F.lit(metric)), metric, None, None, ())

    if metric == "up":
        up = spark.range(1).select(F.create_map(*[x for kv in (labels or {}).items() for x in map(F.lit, kv)])
                                   .cast("map<string,string>").alias("labels"),
                                   ts_lit(t_us).alias("time"), F.lit(1.0).alias("value"))
        return _finish(up.withColumn("name", F.lit(metric)), metric, function, agg, by)

    sel, paths, components = _select(tables.series, metric, labels)
    has_hist = bool(paths & {"histogram", "component"})
    hist_sel = with_le_text(sel.where(F.col("path") != "samples"))
    plain_sel = sel.where(F.col("path") == "samples")
    parts = []
    if function is None:
        if has_hist:
            snaps = usable_snapshots(hist_sel, tables.histograms, start=t_us - window * MICROS, end=t_us,
                                     series_cols=("name", "labels", "le_text"))
            if latest_only:
                snaps = newest_in_window(snaps, extra=("name", "labels", "le_text"))
            comp = component_rows(snaps.withColumn("time", ts_lit(t_us)), components)
            parts.append(comp.select("name", "labels", "time", "value"))
        if "samples" in paths:
            latest = latest_at(restrict_to(tables.values, plain_sel), t_us)
            parts.append(latest.join(plain_sel.select("series_id", "name", "labels"), "series_id")
                         .select("name", "labels", ts_lit(t_us).alias("time"), "value"))
    else:
        grid = StepGrid(t_us, t_us, 1, lookback)
        if has_hist:
            parts.append(_histogram_component_rates(tables, hist_sel, components, grid, function))
        if "samples" in paths:
            counters = plain_sel.where(F.col("type") == "counter")
            samples = restrict_to(in_time_range(tables.values, grid.read_start_us, grid.end_us), counters)
            rates = window_increase(samples, grid, rate=function == "rate")
            parts.append(rates.join(counters.select("series_id", "name", "labels"), "series_id")
                         .select("name", "labels", "time", "value"))
    return _finish(_union(parts, spark), metric, function, agg, by)


def _histogram_component_rates(tables: MetricTables, hist_sel: DataFrame, components: Sequence[str], grid: StepGrid,
                               function: str) -> DataFrame:
    """``rate``/``increase`` of histogram component series, computed on the
    expanded series at their snapshot times."""
    snaps = usable_snapshots(hist_sel, tables.histograms, start=grid.read_start_us, end=grid.end_us,
                             series_cols=("name", "labels", "le_text"))
    comp = component_rows(snaps, components).withColumn("labels_json", labels_json("labels"))
    rates = window_increase(comp.select("series_id", "name", "labels_json", "time", "value"), grid,
                            keys=["series_id", "name", "labels_json"], rate=function == "rate")
    return rates.select("name", F.from_json("labels_json", "map<string,string>").alias("labels"), "time", "value")


def _histogram_series(tables: MetricTables, metric: str, labels) -> DataFrame:
    """Labels and bounds of the histogram series of a metric."""
    return usable_series(tables.series.where(F.col("type") == "histogram"), metric, labels).select(
        "series_id", "labels", "explicit_bounds")


def _histogram_snapshots(tables: MetricTables, metric: str, labels, start_us: int, end_us: int) -> DataFrame:
    """Their snapshots, without labels and bounds: these are joined in once the snapshots wanted are found."""
    return usable_snapshots(tables.series.where(F.col("type") == "histogram"), tables.histograms, name=metric,
                            labels=labels, start=start_us, end=end_us, series_cols=())


def newest_with_previous(snaps: DataFrame) -> DataFrame:
    """The newest snapshot of each series with the one before it (``prev``)."""
    return with_previous(snaps).groupBy("series_id").agg(F.max_by(
        F.struct("time", "count", "sum", "bucket_counts", "prev"),
        F.struct("time", "count", "sum", "bucket_counts")).alias("c")).select("series_id", "c.*")


def merged_rates_at(tables: MetricTables, metric: str, labels, at, lookback: int, by: Sequence[str]) -> DataFrame:
    """Bucket rates at one time, added up over the histogram series that agree in the ``by`` labels and in
    their bounds: ``labels_json``, ``explicit_bounds``, ``rates``, ``total`` and ``series``, the number of series.

    A series' rates are those between its two newest snapshots in the ``lookback`` seconds before
    ``at``; a single snapshot stands for itself."""
    t_us = to_micros(at)
    cur = newest_with_previous(_histogram_snapshots(tables, metric, labels, t_us - lookback * MICROS, t_us))
    cur = cur.join(_histogram_series(tables, metric, labels), "series_id")
    return _merge_rates(_group_rates(cur, by), ["labels_json", "explicit_bounds"])


def _quantile_instant(tables, metric, labels, t_us, q, function, lookback) -> DataFrame:
    snaps = _histogram_snapshots(tables, metric, labels, t_us - lookback * MICROS, t_us)
    if function is not None:
        cur = newest_with_previous(snaps)
        counts, total = change_counts(F.col("bucket_counts"), F.col("count"), F.col("prev"))
    else:
        cur = newest_in_window(snaps)
        counts, total = F.transform("bucket_counts", lambda x: x.cast("double")), F.col("count").cast("double")
    return cur.join(_histogram_series(tables, metric, labels), "series_id").select("series_id", "labels", ts_lit(t_us).alias("time"),
                      bucket_quantile(q, counts, F.col("explicit_bounds"), total).alias("value"))


# ------------------------------------------------------------------ range

def range_query(tables: MetricTables, metric: str, start, end, step: int, labels: Mapping[str, str] | None = None,
                function: str | None = None, lookback: int = 300, agg: str | None = None,
                by: Sequence[str] = (), quantile: float | None = None, latest_only: bool = True,
                merge_by: Sequence[str] | None = None) -> DataFrame:
    """Evaluate a query over the steps ``start + k × step``.

    In order: a quantile at each step from each histogram series' nearest
    snapshot (of its bucket change with a ``function``); a histogram or
    histogram component (snapshots stamped with their step bucket, newest per
    bucket with ``latest_only``, or ``rate``/``increase`` of the expanded
    series); the synthetic ``up`` (1.0 at every step); a counter
    ``rate``/``increase`` at every step; else the last sample per step bucket.
    Then aggregation.  With ``merge_by``, the bucket rates of series that agree
    in these labels and in their bounds are added up before the quantile is taken.
    """
    _check(function, agg, quantile)
    if _NUMBER.match(metric or ""):
        raise ValueError("a numeric literal is an instant query only")
    grid = StepGrid.of(start, end, step, lookback)
    spark = tables.series.sparkSession

    if quantile is not None:
        if merge_by is not None:
            q = merged_quantile_per_step(tables, grid, _quantile_metric(metric), labels, quantile, merge_by)
            q = q.withColumn("labels", F.from_json("labels_json", "map<string,string>"))
        else:
            q = quantile_per_step(tables, grid, _quantile_metric(metric), labels, quantile, function is not None)
        return _finish(q.withColumn("name", F.lit(metric)), metric, function, agg, by)

    if metric == "up":
        steps = spark.range(grid.k_max + 1).select(grid.step_time(F.col("id")).alias("time"))
        up = steps.select(F.create_map(*[x for kv in (labels or {}).items() for x in map(F.lit, kv)])
                          .cast("map<string,string>").alias("labels"), "time", F.lit(1.0).alias("value"))
        return _finish(up.withColumn("name", F.lit(metric)), metric, function, agg, by)

    sel, paths, components = _select(tables.series, metric, labels)
    has_hist = bool(paths & {"histogram", "component"})
    hist_sel = with_le_text(sel.where(F.col("path") != "samples"))
    plain_sel = sel.where(F.col("path") == "samples")
    parts = []
    if function is None:
        if has_hist:
            snaps = usable_snapshots(hist_sel, tables.histograms, start=grid.start_us, end=grid.end_us,
                                     series_cols=("name", "labels", "le_text"))
            if latest_only:
                comp = component_rows(newest_per_bucket(snaps, step, extra=("name", "labels", "le_text")), components)
            else:
                comp = component_rows(snaps, components, time_expr=time_bucket("time", step))
            parts.append(comp.select("name", "labels", "time", "value"))
        if "samples" in paths:
            rows = restrict_to(in_time_range(tables.values, grid.start_us, grid.end_us), plain_sel)
            ds = downsample_last(rows, step)
            parts.append(ds.join(plain_sel.select("series_id", "name", "labels"), "series_id")
                         .select("name", "labels", F.col("bucket_time").alias("time"), "value"))
    else:
        if has_hist:
            parts.append(_histogram_component_rates(tables, hist_sel, components, grid, function))
        if "samples" in paths:
            counters = plain_sel.where(F.col("type") == "counter")
            samples = restrict_to(in_time_range(tables.values, grid.read_start_us, grid.end_us), counters)
            rates = window_increase(samples, grid, rate=function == "rate")
            parts.append(rates.join(counters.select("series_id", "name", "labels"), "series_id")
                         .select("name", "labels", "time", "value"))
    return _finish(_union(parts, spark), metric, function, agg, by)


def quantile_per_step(tables: MetricTables, grid: StepGrid, metric: str, labels, q: float,
                      of_change: bool) -> DataFrame:
    """Per histogram series and step, the quantile of the nearest snapshot
    within 1.5 steps — of its change since the previous snapshot when
    ``of_change`` (reading back one lookback before the first step), else of
    its raw counts.  Returns ``series_id``, ``labels``, ``time``, ``value``."""
    read_start = grid.read_start_us if of_change else grid.start_us
    snaps = _histogram_snapshots(tables, metric, labels, read_start, grid.end_us)
    if of_change:
        near = nearest_per_step(with_previous(snaps), grid, carry=("prev",))
        counts, total = change_counts(F.col("bucket_counts"), F.col("count"), F.col("prev"))
    else:
        near = nearest_per_step(snaps, grid)
        counts, total = F.transform("bucket_counts", lambda x: x.cast("double")), F.col("count").cast("double")
    return near.join(_histogram_series(tables, metric, labels), "series_id").select("series_id", "labels", F.col("step_time").alias("time"),
                       bucket_quantile(q, counts, F.col("explicit_bounds"), total).alias("value"))


def merged_quantile_per_step(tables: MetricTables, grid: StepGrid, metric: str, labels, q: float, by: Sequence[str],
                             slack: float = 0.0) -> DataFrame:
    """Per group of series that agree in the ``by`` labels and in their bounds,
    the quantile of their summed bucket rates at every step: ``labels_json``,
    ``explicit_bounds``, ``time``, ``value``.

    Lists of rates are added element-wise, over the shortest list.  ``slack`` is
    the relative rounding error that sums of rates are allowed at the target.
    """
    snaps = with_previous(_histogram_snapshots(tables, metric, labels, grid.read_start_us, grid.end_us))
    near = nearest_per_step(snaps, grid, carry=("prev",)).join(_histogram_series(tables, metric, labels), "series_id")
    gkeys = ["labels_json", "explicit_bounds", "step_time"]
    merged = _merge_rates(_group_rates(near, by, "step_time"), gkeys)
    return merged.select("labels_json", "explicit_bounds", F.col("step_time").alias("time"),
                         bucket_quantile(q, F.col("rates"), F.col("explicit_bounds"), F.col("total"), slack).alias("value"))


def _group_rates(snaps: DataFrame, by: Sequence[str], *keep: str) -> DataFrame:
    """Bucket rates (``rates``) and count rate (``total``) of each snapshot since ``prev``, or its raw counts without
    one, with its group's labels and bounds."""
    dt = (micros("time") - F.col("prev")["us"]) / F.lit(float(MICROS))
    rates = F.when(F.col("prev").isNull(), F.transform("bucket_counts", lambda x: x.cast("double"))) \
        .otherwise(clipped_delta(F.col("bucket_counts"), F.col("prev")["bucket_counts"], dt))
    total = F.when(F.col("prev").isNull(), F.col("count").cast("double")) \
        .otherwise(F.greatest(F.lit(0.0), (F.col("count") - F.col("prev")["count"]).cast("double")) / dt)
    return snaps.select(group_labels_json("labels", list(by)).alias("labels_json"), "explicit_bounds", *keep,
                        rates.alias("rates"), total.alias("total"))


def _merge_rates(per: DataFrame, gkeys: Sequence[str]) -> DataFrame:
    """Rates added up within each group: ``gkeys``, ``rates``, ``total`` and the number of ``series``."""
    # Element-wise sums over the shortest list, in two aggregations: one row
    # per series and bucket index (lists are short), summed per group and
    # index; then the indexes every series reaches are folded back into a
    # list.  posexplode_outer gives each series exactly one element at index
    # 0 (or a null index for an empty list), which carries its total and
    # counts the group's series.
    cells = per.select(*gkeys, "total", F.posexplode_outer("rates").alias("i", "r"))
    first = F.col("i").isNull() | (F.col("i") == 0)
    by_index = cells.groupBy(*gkeys, "i").agg(
        F.sum("r").alias("r"), F.count(F.lit(1)).alias("series"),
        F.sum(F.when(first, F.col("total"))).alias("total"))
    folded = by_index.groupBy(*gkeys).agg(
        F.array_sort(F.collect_list(F.struct("i", "r", "series"))).alias("cells"),
        F.sum(F.when(F.col("i").isNull() | (F.col("i") == 0), F.col("series"))).alias("n_series"),
        F.sum("total").alias("total"))
    reached = let(F.struct("cells", "n_series"), lambda s: F.transform(
        F.filter(s["cells"], lambda c: c["i"].isNotNull() & (c["series"] == s["n_series"])), lambda c: c["r"]))
    return folded.select(*gkeys, reached.alias("rates"), "total", F.col("n_series").alias("series"))
