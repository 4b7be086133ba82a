"""Streamed points are there for queries at once, and merges move them without a trace."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterframe.plans.evaluate import instant_query
from meterframe.sources.tables import MetricTables
from meterframe.streaming.live_store import LiveStore, growth_by_date
from meterframe.streaming.worker import SNAPSHOTS_SCHEMA, VALUES_SCHEMA, PointWorker
from tests.test_store import _catalog, _messages, _msg

DAY = 86_400


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_each_point_is_seen_once_before_and_after_merges(spark):
    base = tempfile.mkdtemp(prefix="run-")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    old = spark.createDataFrame([(dt.datetime(2022, 1, 1), 7, 5.0, dt.date(2022, 1, 1)), (dt.datetime(2020, 1, 1), 7, 4.0, dt.date(2020, 1, 1))],
                                VALUES_SCHEMA)
    live = LiveStore(worker, old, spark.createDataFrame([], SNAPSHOTS_SCHEMA), f"{base}/merged")
    assert live.merge(spark) == 0 and live.tables(spark).values.count() == 2

    def arrive(rows):
        _messages(spark, rows).write.mode("append").parquet(f"{base}/log")
        worker.start(f"{base}/log", f"{base}/checkpoint", max_files_per_trigger=100).awaitTermination()

    def seen():
        tables = live.tables(spark)
        names = tables.series.select("series_id", "name")
        rows = [(r.name, r.time, r.value) for r in tables.values.join(names, "series_id").collect()]
        return sorted(rows), tables.histograms.count(), [(r.labels, r.value) for r in instant_query(tables, "m", "2030-01-01").collect()]

    hist = {"sum": 1.0, "count": 2, "bucket_counts": [1, 1], "explicit_bounds": [1.0]}
    arrive([_msg(1, "m", "gauge", {"a": "x"}, value=1.0), _msg(2, "n", "gauge", {}, value=2.0), _msg(3, "h", "histogram", {}, **hist)])
    before = seen()
    assert len(before[0]) == 4 and before[1] == 1 and before[2] == [({"a": "x"}, 1.0)]
    assert live.merge(spark) == 1 and seen() == before
    first = _files(f"{base}/merged")
    assert not any("date=2020-01-01" in f for f in first)  # nothing was added to that date
    assert live.merge(spark) == 0 and _files(f"{base}/merged") == first

    # A repeated point of the merged date, and one of the next day.
    arrive([_msg(1, "m", "gauge", {"a": "x"}, value=1.0), _msg(DAY, "m", "gauge", {"a": "x"}, value=9.0)])
    after = seen()
    assert len(after[0]) == 6 and after[2] == [({"a": "x"}, 9.0)]
    assert live.merge(spark) > 0 and seen() == after
    growth = {(r.table_name, str(r.date)): tuple(r)[2:] for r in growth_by_date(
        MetricTables(_catalog(spark), old, live.histograms), live.tables(spark)).collect()}
    assert growth == {
        ("metric_values", "2020-01-01"): (1, 0, 1, 1), ("metric_values", "2022-01-01"): (1, 3, 4, 2),
        ("metric_values", "2022-01-02"): (0, 1, 1, 1), ("metric_histograms", "2022-01-01"): (0, 1, 1, 1)}


def test_a_merge_that_died_is_never_read(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    live = LiveStore(worker, spark.createDataFrame([], VALUES_SCHEMA), spark.createDataFrame([], SNAPSHOTS_SCHEMA), f"{base}/merged")
    _messages(spark, [_msg(1, "m", "gauge", {"a": "x"}, value=1.0)]).write.parquet(f"{base}/log")
    worker.start(f"{base}/log", f"{base}/checkpoint").awaitTermination()
    with monkeypatch.context() as stopped:
        stopped.setattr(LiveStore, "_record", None)
        with pytest.raises(TypeError):
            live.merge(spark)
    assert _files(f"{base}/merged") and live.tables(spark).values.count() == 1
    assert live.merge(spark) > 0 and live.tables(spark).values.count() == 1


def test_batches_do_not_read_the_catalog(spark):
    base = tempfile.mkdtemp(prefix="run-")
    _messages(spark, [_msg(1, "m", "gauge", {"a": "x"}, value=1.0)]).write.parquet(f"{base}/log")
    unreadable = _catalog(spark).withColumn("name", F.raise_error(F.lit("the catalog was read")))
    PointWorker(unreadable, f"{base}/store").start(f"{base}/log", f"{base}/checkpoint").awaitTermination()
    ids = {PointWorker(_catalog(spark), f"{base}/store").values(spark).first().series_id for _ in range(2)}
    assert ids == {7}


def test_deleted_series_go_and_other_dates_stay_unwritten(spark):
    base = tempfile.mkdtemp(prefix="run-")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    day = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    old = spark.createDataFrame([(dt.datetime(2020, 1, 1), 7, 5.0, day[0]), (dt.datetime(2020, 1, 1), 8, 6.0, day[0]),
                                 (dt.datetime(2020, 1, 2), 8, 6.0, day[1]), (dt.datetime(2020, 1, 3), 7, 6.0, day[2])], VALUES_SCHEMA)
    live = LiveStore(worker, old, spark.createDataFrame([], SNAPSHOTS_SCHEMA), f"{base}/merged")

    def arrive(rows):
        _messages(spark, rows).write.mode("append").parquet(f"{base}/log")
        worker.start(f"{base}/log", f"{base}/checkpoint", max_files_per_trigger=100).awaitTermination()

    def ids(*wanted):
        return spark.createDataFrame([(i,) for i in wanted], "series_id bigint")

    def stored():
        tables = live.tables(spark)
        return (sorted((r.time.isoformat()[:10], r.value) for r in tables.values.collect()), tables.histograms.count(),
                {r.name: r.description for r in tables.series.collect()})

    assert live.delete(spark, ids(12345)) == 0 and stored()[0] == [(str(d), v) for d, v in zip(
        [day[0], day[0], day[1], day[2]], [5.0, 6.0, 6.0, 6.0])]
    snapshot = {"sum": 1.0, "count": 2, "bucket_counts": [1, 1], "explicit_bounds": [1.0]}
    arrive([_msg(1, "m", "gauge", {"a": "x"}, value=1.0), _msg(2, "n", "gauge", {}, value=2.0), _msg(3, "h", "histogram", {}, **snapshot)])
    waiting = {r.name: r.series_id for r in live.tables(spark).series.collect()}
    assert waiting["m"] == 7

    # Series 7 is in the catalog from the beginning, h is known from a waiting batch only.
    assert live.delete(spark, ids(7, waiting["h"], waiting["h"])) == 2
    after = stored()
    assert after[0] == [("2020-01-01", 6.0), ("2020-01-02", 6.0), ("2022-01-01", 2.0)] and after[1] == 0
    assert "m" not in after[2] and "h" not in after[2] and "n" in after[2]
    assert not any("date=2020-01-02" in f for f in _files(f"{base}/merged"))
    files = _files(f"{base}/merged/metric_values")
    assert live.delete(spark, ids(7)) == 0 and live.merge(spark) == 0 and _files(f"{base}/merged/metric_values") == files

    # New points bring a series back, without its old ones.
    arrive([_msg(5, "h", "histogram", {}, **snapshot), _msg(6, "m", "gauge", {"a": "x"}, value=3.0)])
    again = stored()
    assert again[0] == sorted(after[0] + [("2022-01-01", 3.0)]) and again[1] == 1 and {"m", "h"} <= set(again[2])
    assert live.merge(spark) == 1 and stored() == again
