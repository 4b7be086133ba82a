"""An inverted index of the series catalog: the series behind every label value.

The index has a row for each label of each series (``label``, ``value``, ``series_id``) and one for its metric name, under
``__name__``.  It is clustered by label and value, so a lookup reads a small part of it, and no label map.  As series are
registered, their rows are added; :func:`~meterframe.operators.storage.without_series` takes deleted series out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.labels import NAME_LABEL


def index_rows(series: DataFrame) -> DataFrame:
    """The index rows of catalog series.  A stored label called ``__name__`` gives way to the metric name."""
    pairs = series.select(F.explode("labels").alias("label", "value"), "series_id").where(F.col("label") != NAME_LABEL)
    names = series.select(F.lit(NAME_LABEL).alias("label"), F.col("name").alias("value"), "series_id")
    return pairs.unionByName(names).where(F.col("value").isNotNull())


def add_to_index(series: DataFrame, path: str) -> None:
    """Add series to the index in the folder ``path``, which begins with the first of them."""
    order = ("label", "value", "series_id")
    index_rows(series).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(path)


def series_with(index: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Ids (``series_id``) of the series that have every one of the given labels, of which there is at least one."""
    if not labels:
        raise ValueError("a lookup needs at least one label")
    wanted = F.lit(False)
    for label, value in labels.items():
        wanted = wanted | (F.col("label") == label) & (F.col("value") == value)
    found = index.where(wanted)
    if len(labels) == 1:
        return found.select("series_id").distinct()
    return found.groupBy("series_id").agg(F.count_distinct("label").alias("n")).where(F.col("n") == len(labels)).select("series_id")


def values_of(index: DataFrame, label: str | None = None) -> DataFrame:
    """Values of one label, or of all, with the number of series behind each: ``label``, ``value``, ``series``."""
    rows = index if label is None else index.where(F.col("label") == label)
    return rows.distinct().groupBy("label", "value").agg(F.count(F.lit(1)).alias("series"))
