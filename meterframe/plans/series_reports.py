"""Reports over the series catalog: selection, discovery, resolution, audits.

Each report is a function of (spark, folder holding the tables); its
checking SQL (DuckDB over the stored tables) sits beside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.functions.labels import labels_json
from meterframe.functions.timeutil import to_micros, ts_lit
from meterframe.operators import catalog
from meterframe.operators.selection import select_series
from meterframe.operators.steps import StepGrid
from meterframe.plans.sqlbits import canon, group_json, us
from meterframe.sources.tables import read_series


def selected_series(spark: SparkSession, root: str, name: str = "http_server_requests_total",
                    labels: Mapping[str, str] | None = None, kind: str = "counter") -> DataFrame:
    """Catalog series with an exact name, containing the label pairs, of a kind."""
    labels = {"service_name": "gateway"} if labels is None else labels
    s = select_series(read_series(spark, root), name=name, labels=labels, kind=kind)
    return s.select("series_id", "name", labels_json("labels").alias("labels_json"), "type")


SELECTED_SERIES_SQL = f"""
SELECT series_id, name, {canon('labels')} AS labels_json, type FROM metric_series
WHERE name = 'http_server_requests_total' AND type = 'counter'
  AND json_extract_string(labels, '$.service_name') = 'gateway'
"""


def metric_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of series under each metric name."""
    return catalog.metric_kinds(read_series(spark, root)).select("name", "kinds", "has_histogram", "series_count")


METRIC_KINDS_SQL = """
SELECT name, list_sort(list_distinct(list(type))) AS kinds, bool_or(type = 'histogram') AS has_histogram,
       count(*) AS series_count
FROM metric_series GROUP BY name
"""


def series_by_names(spark: SparkSession, root: str,
                    names: Sequence[str] = ("http_server_requests_total", "queue.messages.consumed")) -> DataFrame:
    """Distinct label sets (with the metric name) of the series under the names."""
    return catalog.series_list(read_series(spark, root), names)


SERIES_BY_NAMES_SQL = f"""
SELECT DISTINCT to_json(map_from_entries(list_sort(map_entries(
         map_concat(map_from_entries(list_filter(map_entries(m), lambda e: e.key <> '__name__')),
                    map {{'__name__': coalesce(m['__name__'], name)}}))))) AS labels_json
FROM (SELECT name, json_transform(labels, '"MAP(VARCHAR, VARCHAR)"') AS m FROM metric_series
      WHERE name IN ('http_server_requests_total', 'queue.messages.consumed'))
"""


def all_label_names(spark: SparkSession, root: str) -> DataFrame:
    """Every label key in the catalog, plus ``__name__``, sorted."""
    return catalog.label_names(read_series(spark, root))


ALL_LABEL_NAMES_SQL = """
SELECT label FROM (
  SELECT unnest(json_keys(labels)) AS label FROM metric_series
  UNION SELECT '__name__'
) ORDER BY label
"""


def service_names(spark: SparkSession, root: str, label: str = "service_name") -> DataFrame:
    """Distinct values of one label across the catalog, sorted."""
    return catalog.label_values(read_series(spark, root), label)


SERVICE_NAMES_SQL = """
SELECT DISTINCT json_extract_string(labels, '$.service_name') AS value FROM metric_series
WHERE json_extract_string(labels, '$.service_name') IS NOT NULL ORDER BY value
"""


def hosts_of_metrics(spark: SparkSession, root: str, label: str = "host_name",
                     names: Sequence[str] = ("queue.messages.consumed", "jobs_failed_total")) -> DataFrame:
    """Distinct values of one label among the series of the given metrics, sorted."""
    return catalog.label_values(read_series(spark, root).where(F.col("name").isin(*names)), label)


HOSTS_OF_METRICS_SQL = """
SELECT DISTINCT json_extract_string(labels, '$.host_name') AS value FROM metric_series
WHERE name IN ('queue.messages.consumed', 'jobs_failed_total') AND json_extract_string(labels, '$.host_name') IS NOT NULL
"""


def up_of_services(spark: SparkSession, root: str, at: str = "2026-02-20 12:00:00", number: str = "42.5") -> DataFrame:
    """The constant series ``up`` without labels and of every service, hourly
    over the month and at one time, and a number's own series at that time."""
    grid = StepGrid.of("2026-02-02 00:00:00", "2026-03-02 00:00:00", 3600)
    services = catalog.label_values(read_series(spark, root), "service_name").select(
        F.create_map(F.lit("service_name"), "value").alias("labels"))
    nothing = F.create_map().cast("map<string,string>").alias("labels")
    selectors = services.unionByName(spark.range(1).select(nothing)) \
        .select(F.lit("up").alias("name"), "labels", F.lit(1.0).alias("value"))
    hourly = selectors.select("*", F.lit("range").alias("form"), F.explode(grid.all_steps()).alias("k")) \
        .withColumn("time", grid.step_time(F.col("k"))).drop("k")
    literal = spark.range(1).select(F.lit(number).alias("name"), nothing, F.lit(float(number)).alias("value"))
    once = selectors.unionByName(literal).select("*", F.lit("instant").alias("form"), ts_lit(to_micros(at)).alias("time"))
    return hourly.unionByName(once).select("form", "name", labels_json("labels").alias("labels_json"), "time", "value")


UP_OF_SERVICES_SQL = f"""
WITH selectors AS (
  SELECT DISTINCT {group_json('labels', 'service_name')} AS labels_json FROM metric_series UNION SELECT '{{}}'
)
SELECT 'range' AS form, 'up' AS name, labels_json, make_timestamp({us('2026-02-02 00:00:00')} + k * 3600000000) AS time,
       1.0::DOUBLE AS value FROM selectors, range(0, 673) t(k)
UNION ALL SELECT 'instant', 'up', labels_json, TIMESTAMP '2026-02-20 12:00:00', 1.0 FROM selectors
UNION ALL SELECT 'instant', '42.5', '{{}}', TIMESTAMP '2026-02-20 12:00:00', 42.5
"""


def public_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each series' labels without private keys."""
    return catalog.public_series_labels(read_series(spark, root))


PUBLIC_LABEL_SETS_SQL = """
SELECT series_id, to_json(map_from_entries(list_sort(list_filter(
         map_entries(json_transform(labels, '"MAP(VARCHAR, VARCHAR)"')),
         lambda e: NOT starts_with(e.key, '_') OR e.key = '__name__')))) AS labels_json
FROM metric_series
"""


def series_label_text(spark: SparkSession, root: str) -> DataFrame:
    """Each series' label map as canonical JSON text."""
    return catalog.series_labels(read_series(spark, root))


SERIES_LABEL_TEXT_SQL = f"SELECT series_id, name, {canon('labels')} AS labels_json FROM metric_series"


def name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The path a query on each metric name takes."""
    return catalog.resolve_names(read_series(spark, root)).select("name", "base_name", "component", "resolved")


NAME_RESOLUTION_SQL = """
WITH names AS (SELECT DISTINCT name FROM metric_series),
hist AS (SELECT DISTINCT name AS stem FROM metric_series WHERE type = 'histogram'),
parts AS (
  SELECT name, regexp_extract(name, '^(.*)_(bucket|sum|count)$', 1) AS stem0,
         regexp_extract(name, '^(.*)_(bucket|sum|count)$', 2) AS comp0 FROM names
)
SELECT name,
  CASE WHEN comp0 <> '' AND stem0 IN (SELECT stem FROM hist) THEN stem0 ELSE name END AS base_name,
  CASE WHEN comp0 <> '' AND stem0 IN (SELECT stem FROM hist) THEN comp0 END AS component,
  CASE WHEN comp0 <> '' AND stem0 IN (SELECT stem FROM hist) THEN 'component'
       WHEN name IN (SELECT stem FROM hist) THEN 'histogram' ELSE 'samples' END AS resolved
FROM parts
"""


def unnameable_series(spark: SparkSession, root: str) -> DataFrame:
    """Series whose name or label keys the query grammar cannot name."""
    return catalog.names_audit(read_series(spark, root))


UNNAMEABLE_SERIES_SQL = """
SELECT series_id, name, ok AS name_ok, bad AS bad_label_keys FROM (
  SELECT series_id, name, regexp_full_match(name, '[a-zA-Z_:][a-zA-Z0-9_:]*') AS ok,
         list_sort(list_distinct(list_filter(json_keys(labels),
               lambda k: NOT regexp_full_match(k, '[a-zA-Z_][a-zA-Z0-9_]*')))) AS bad
  FROM metric_series)
WHERE NOT ok OR len(bad) > 0
"""
