"""Series registration, appends, deletes and the streaming worker."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from meterframe.plans.evaluate import instant_query
from meterframe.plans.store_reports import latest_series_state
from meterframe.streaming import worker as worker_module
from meterframe.streaming.worker import SNAPSHOTS_SCHEMA, VALUES_SCHEMA, PointWorker

CATALOG = "series_id bigint, name string, description string, unit string, type string, " \
          "labels map<string,string>, explicit_bounds array<double>"


def _catalog(spark):
    return spark.createDataFrame([(7, "m", "old", "1", "gauge", {"a": "x"}, None)], CATALOG)


def _msg(i, name, typ, labels, **kw):
    body = {"name": name, "description": kw.pop("description", ""), "unit": "1", "type": typ,
            "timestamp_nano": 1640995200000000000 + i * 1_000_000_000, "attributes": labels, **kw}
    return (f"1640995200{i:03d}-{i}", json.dumps(body))


def _messages(spark, rows):
    return spark.createDataFrame(rows, "message_id string, data string") \
        .withColumn("arrived_at", F.timestamp_seconds(F.lit(1640995300)))


LOG = [
    _msg(1, "m", "counter", {"a": "x"}, value=1.0),               # known key, other kind: joins series 7
    _msg(3, "n", "gauge", {"b": "y"}, value=2.0, description="second"),
    _msg(2, "n", "counter", {"b": "y"}, value=3.0, description="first"),
    _msg(4, "h", "histogram", {}, sum=1.0, count=2, bucket_counts=[1, 1], explicit_bounds=[1.0]),
    _msg(5, "h", "histogram", {}, sum=1.0, count=2, bucket_counts=[1, 1], explicit_bounds=[2.0]),
    _msg(6, "n", "gauge", {}, value=None),                        # rejected: no value
    ("1640995200007-7", "not json"),                              # made-up corrupt message
]


def _write_log(spark, folder):
    df = _messages(spark, LOG * 3)
    df.repartition(3, F.xxhash64("message_id", "data")).write.parquet(folder)


def test_worker_replay_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-")
    _write_log(spark, f"{base}/log")
    clean = PointWorker(_catalog(spark), f"{base}/clean")
    clean.start(f"{base}/log", f"{base}/clean-cp").awaitTermination()

    crashed = PointWorker(_catalog(spark), f"{base}/crashed")

    def crash(df, batch_id):
        crashed.process(df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after writing a batch")
    try:
        crashed.start(f"{base}/log", f"{base}/crashed-cp", foreach=crash).awaitTermination()
    except Exception:
        pass
    crashed.start(f"{base}/log", f"{base}/crashed-cp").awaitTermination()

    for w in (clean, crashed):
        assert w.values(spark).count() == 9
        assert w.snapshots(spark).count() == 6
        assert w.rejects(spark).count() == 6
        cat = w.merged_catalog(spark)
        assert cat.where("is_new").count() == 3
    a = sorted(tuple(r) for r in clean.values(spark).collect())
    b = sorted(tuple(r) for r in crashed.values(spark).collect())
    assert a == b
    assert clean.id_clashes(spark).count() == 0 and crashed.id_clashes(spark).count() == 0
    n = clean.merged_catalog(spark).where(F.col("name") == "n").first()
    assert n.description == "first"  # earliest message wins whatever the batch order


def _counted(monkeypatch, owner, name):
    """The calls of a function from now on, one entry each."""
    calls, plain = [], getattr(owner, name)
    monkeypatch.setattr(owner, name, lambda *a, **b: calls.append(name) or plain(*a, **b))
    return calls


def test_messages_are_planned_once_for_all_batches(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    _write_log(spark, f"{base}/log")
    decoded = _counted(monkeypatch, worker_module, "decode_messages")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    worker.start(f"{base}/log", f"{base}/checkpoint").awaitTermination()
    assert worker.store.committed(spark).count() == 3 and len(decoded) == 1
    assert worker.values(spark).count() == 9 and worker.rejects(spark).count() == 6


def test_written_tables_merge_the_catalog_once(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="run-")
    _write_log(spark, f"{base}/log")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    worker.start(f"{base}/log", f"{base}/checkpoint").awaitTermination()
    merged = _counted(monkeypatch, PointWorker, "merged_catalog")
    tables = worker.write_tables(spark, spark.createDataFrame([], VALUES_SCHEMA), spark.createDataFrame([], SNAPSHOTS_SCHEMA), f"{base}/tables")
    assert len(merged) == 1 and tables.values.count() == 9 and tables.histograms.count() == 6
    assert tables.values.join(tables.series, "series_id", "left_anti").count() == 0


def test_two_checkpoints_share_one_store(spark):
    base = tempfile.mkdtemp(prefix="run-")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    for part in ("a", "b"):
        _write_log(spark, f"{base}/log-{part}")
        worker.start(f"{base}/log-{part}", f"{base}/checkpoint-{part}").awaitTermination()
    assert worker.values(spark).count() == 18 and worker.snapshots(spark).count() == 12


def test_streamed_points_can_be_queried(spark):
    base = tempfile.mkdtemp(prefix="run-")
    worker = PointWorker(_catalog(spark), f"{base}/store")
    _write_log(spark, f"{base}/log")
    worker.start(f"{base}/log", f"{base}/checkpoint").awaitTermination()
    stored = spark.createDataFrame([(dt.datetime(2020, 1, 1), 7, 5.0, dt.date(2020, 1, 1))], VALUES_SCHEMA)
    tables = worker.write_tables(spark, stored, spark.createDataFrame([], SNAPSHOTS_SCHEMA), f"{base}/tables")
    assert [(r.labels, r.value) for r in instant_query(tables, "m", "2030-01-01").collect()] == [({"a": "x"}, 1.0)]
    assert [(r.labels, r.value) for r in instant_query(tables, "m", "2021-01-01").collect()] == [({"a": "x"}, 5.0)]
    state = {(r.name, tuple(r.explicit_bounds)): r for r in latest_series_state(tables).collect()}
    assert state["m", ()].samples == 4 and state["h", (1.0,)].snapshots == 3 and state["h", (2.0,)].last_count == 2
