"""Series-catalog operators: label discovery, series listing, name resolution
and audits.

The catalog has one row per series and grows with the number of series, not
samples; still, every operator here is a distributed aggregate or a narrow
projection, and results that are sorted lists are sorted by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.labels import NAME_LABEL, labels_json, public_labels, with_name_label

# Names the query grammar can write without quoting: metric names may hold
# colons, label names may not.
# \A and \z anchor the whole text (``$`` would also match before a final
# line break).
METRIC_NAME_PATTERN = r"\A[a-zA-Z_:][a-zA-Z0-9_:]*\z"
LABEL_NAME_PATTERN = r"\A[a-zA-Z_][a-zA-Z0-9_]*\z"
COMPONENT_PATTERN = r"(?s)\A(.*)_(bucket|sum|count)\z"


def series_list(series: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Distinct label sets (with ``__name__``; a stored ``__name__`` label
    wins) of the series under the given exact metric names, or of all
    series.  Returns ``labels_json``."""
    s = series if names is None else series.where(F.col("name").isin(list(names)))
    return s.select(labels_json(with_name_label("labels", "name")).alias("labels_json")).distinct()


def label_names(series: DataFrame) -> DataFrame:
    """Every label key in the catalog plus ``__name__``, sorted by code point."""
    keys = series.select(F.explode(F.map_keys("labels")).alias("label"))
    name = series.sparkSession.range(1).select(F.lit(NAME_LABEL).alias("label"))
    return keys.unionByName(name).distinct().orderBy("label")


def label_values(series: DataFrame, label: str) -> DataFrame:
    """Distinct values of one label, sorted by code point; ``__name__`` gives
    the metric names."""
    if label == NAME_LABEL:
        vals = series.select(F.col("name").alias("value"))
    else:
        vals = series.select(F.col("labels").getItem(label).alias("value"))
    return vals.where(F.col("value").isNotNull()).distinct().orderBy("value")


def metric_kinds(series: DataFrame) -> DataFrame:
    """Per metric name: its distinct kinds (sorted), whether any is a
    histogram, and its number of series."""
    return series.groupBy("name").agg(
        F.array_sort(F.collect_set("type")).alias("kinds"),
        F.bool_or(F.col("type") == "histogram").alias("has_histogram"),
        F.count(F.lit(1)).alias("series_count"),
    )


def resolve_names(series: DataFrame) -> DataFrame:
    """How a query on each metric name is answered.

    A name ending in ``_bucket``, ``_sum`` or ``_count`` whose stem has a
    histogram series is that histogram's component, even when series of the
    full name exist; otherwise a name with a histogram series is a whole
    histogram, and any other name reads plain samples.  Returns ``name``,
    ``base_name``, ``component`` and ``resolved``.
    """
    hist_names = series.where(F.col("type") == "histogram").select(F.col("name").alias("stem")).distinct()
    names = series.select("name").distinct()
    parts = names.select(
        "name",
        F.regexp_extract("name", COMPONENT_PATTERN, 1).alias("stem0"),
        F.regexp_extract("name", COMPONENT_PATTERN, 2).alias("comp0"),
    )
    with_stem = parts.join(hist_names.withColumn("stem_is_hist", F.lit(True)),
                           parts["stem0"] == hist_names["stem"], "left").drop("stem")
    with_self = with_stem.join(hist_names.withColumn("self_is_hist", F.lit(True)),
                               with_stem["name"] == hist_names["stem"], "left").drop("stem")
    is_comp = (F.col("comp0") != "") & F.coalesce(F.col("stem_is_hist"), F.lit(False))
    return with_self.select(
        "name",
        F.when(is_comp, F.col("stem0")).otherwise(F.col("name")).alias("base_name"),
        F.when(is_comp, F.col("comp0")).alias("component"),
        F.when(is_comp, F.lit("component"))
        .when(F.coalesce(F.col("self_is_hist"), F.lit(False)), F.lit("histogram"))
        .otherwise(F.lit("samples")).alias("resolved"),
    )


def names_audit(series: DataFrame) -> DataFrame:
    """Series whose metric name, or any label key, the query grammar cannot
    name unquoted.  Returns ``series_id``, ``name``, ``name_ok`` and the
    distinct sorted ``bad_label_keys``."""
    bad_keys = F.array_sort(F.array_distinct(F.filter(F.map_keys("labels"), lambda k: ~k.rlike(LABEL_NAME_PATTERN))))
    out = series.select("series_id", "name", F.col("name").rlike(METRIC_NAME_PATTERN).alias("name_ok"),
                        bad_keys.alias("bad_label_keys"))
    return out.where(~F.col("name_ok") | (F.size("bad_label_keys") > 0))


def public_series_labels(series: DataFrame) -> DataFrame:
    """Each series' labels without private (``_``-prefixed) keys, keeping
    ``__name__``, as canonical JSON."""
    return series.select("series_id", labels_json(public_labels("labels")).alias("labels_json"))


def series_labels(series: DataFrame) -> DataFrame:
    """Each series' label map as canonical JSON."""
    return series.select("series_id", "name", labels_json("labels").alias("labels_json"))
