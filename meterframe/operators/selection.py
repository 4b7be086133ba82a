"""Series selection, time ranges and catalog joins.

A query selects series by exact metric name, contained label pairs (every
given pair must match; more labels are allowed) and kind.  The catalog is
filtered first, since label maps cannot be pushed into a Parquet scan, and the
fact tables are then reduced to the selected ids.  A query on few series names
their ids in the filter, which reaches the Parquet scan: the tables are clustered
by series, so most of their files and row groups are skipped.  More ids than that
come as a semi-join, which adaptive execution turns into a broadcast only when the
measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.labels import NAME_LABEL, contains_labels
from meterframe.functions.timeutil import time_range_filter, to_micros
from meterframe.operators.label_index import series_with

METRIC_KINDS = ("counter", "gauge", "histogram")


def _kinds(kind: str | Iterable[str] | None) -> list[str] | None:
    if kind is None:
        return None
    kinds = [kind] if isinstance(kind, str) else list(kind)
    bad = [k for k in kinds if k not in METRIC_KINDS]
    if bad:
        raise ValueError(f"unknown metric kind(s): {bad}")
    return kinds


def select_series(
    series: DataFrame,
    name: str | None = None,
    labels: Mapping[str, str] | None = None,
    kind: str | Iterable[str] | None = None,
    names: Iterable[str] | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Catalog rows with an exact ``name`` (or one of ``names``), whose label
    map contains every pair of ``labels`` and whose kind is ``kind`` (or one of
    several kinds).  Omitted arguments do not filter.  With a label ``index`` of the
    catalog, name and labels are looked up there, and only the series found are read."""
    wanted = {k: v for k, v in (labels or {}).items() if k != NAME_LABEL} | ({} if name is None else {NAME_LABEL: name})
    if index is not None and wanted:
        series = restrict_to(series, series_with(index, wanted))
    cond = F.lit(True)
    if name is not None:
        cond = cond & (F.col("name") == F.lit(name))
    if names is not None:
        cond = cond & F.col("name").isin(list(names))
    kinds = _kinds(kind)
    if kinds is not None:
        cond = cond & F.col("type").isin(kinds)
    cond = cond & contains_labels("labels", labels)
    return series.where(cond)


def in_time_range(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= time <= end`` (closed at both ends), with the
    matching ``date`` predicate so partition and row-group pruning apply."""
    s = None if start is None else to_micros(start)
    e = None if end is None else to_micros(end)
    date_col = "date" if "date" in facts.columns else None
    return facts.where(time_range_filter(s, e, "time", date_col))


#: Most ids that are written into a filter.
NAMED_IDS = 200


def restrict_to(facts: DataFrame, selected: DataFrame) -> DataFrame:
    """Fact rows of the selected series only."""
    ids = selected.select("series_id")
    few = [row.series_id for row in ids.take(NAMED_IDS + 1)]
    if len(few) <= NAMED_IDS:
        return facts.where(F.col("series_id").isin(few))
    return facts.join(ids, on="series_id", how="left_semi")
