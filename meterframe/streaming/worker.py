"""The storage worker: consume the point stream and write the metric store.

The worker reads the point-message log as a stream in bounded batches
(``maxFilesPerTrigger``), decodes and validates each message, and per batch
writes four tables through :class:`~meterframe.streaming.batches.BatchStore`:

* ``metric_values`` and ``metric_histograms`` — samples and snapshots with
  two hashes of their series key, partitioned by date;
* ``registrations`` — per series key seen in the batch, its first point
  (message order) as the candidate catalog entry;
* ``rejects`` — messages that did not decode or validate, with a reason.

There is no watermark: late points are stored like any other.  Batches name a
series by 128 bits of hashes of its key.  So a batch never looks into the catalog, however large
that is, and batches never wait for each other; readers put the series ids in.  The
final catalog — existing series plus, for each new key, the earliest
candidate over all batches — does not depend on batch size or arrival order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.operators.messages import decode_messages, validate_points
from meterframe.operators.storage import (
    KEY,
    catalog_keys,
    key_bounds,
    key_hash,
    snapshot_rows,
    value_rows,
    write_partitioned,
)
from meterframe.functions.labels import labels_json
from meterframe.plans.store_jobs import message_order
from meterframe.sources.tables import HISTOGRAMS, SERIES, VALUES, MetricTables, histograms_frame
from meterframe.streaming.batches import BatchStore

MESSAGE_SCHEMA = "message_id string, arrived_at timestamp, data string"
KEY_HASHES = ("key_a", "key_b")
VALUES_SCHEMA = "time timestamp, series_id bigint, value double, date date"
SNAPSHOTS_SCHEMA = "time timestamp, series_id bigint, sum double, count bigint, bucket_counts array<bigint>, date date"
REGISTRATIONS_SCHEMA = (
    "name string, labels_json string, key_bounds array<double>, labels map<string,string>, "
    "first struct<msg_ms:bigint,msg_seq:struct<length:int,digits:string>,type:string,description:string,unit:string>"
)
REJECTS_SCHEMA = "message_id string, arrived_at timestamp, data string, reason string"


def with_key_hashes(rows: DataFrame) -> DataFrame:
    """Rows with a series key, and the two hashes that stand for it in stored batches."""
    return rows.withColumns({"key_a": key_hash(0), "key_b": key_hash(2)})


@dataclass
class PointWorker:
    """Stream worker writing under ``out_root`` against an existing catalog."""

    catalog: DataFrame
    out_root: str

    @property
    def store(self) -> BatchStore:
        return BatchStore(self.out_root)

    def known_keys(self) -> DataFrame:
        """The catalog with its key columns, computed once per worker and kept
        in the output folder, so micro-batches do not recompute canonical
        label text for every catalog series."""
        if getattr(self, "_known", None) is None:
            self._known = self.kept(catalog_keys(self.catalog).select(
                *KEY, "series_id", "labels", "explicit_bounds", "type", "description", "unit"))
        return self._known

    def kept(self, series: DataFrame) -> DataFrame:
        """The given series as they are now, written to the output folder, so that several jobs can use them without
        working them out again."""
        path = f"{self.out_root}/catalog_keys/{uuid.uuid4().hex}"
        series.write.parquet(path)
        return series.sparkSession.read.parquet(path)

    def with_new_ids(self, keys: DataFrame) -> DataFrame:
        """Keys that the catalog lacks, with their id: the key hash, re-hashed when it clashes with a catalog id."""
        taken = self.known_keys().select(F.col("series_id").alias("h0"), F.lit(True).alias("taken"))
        joined = keys.withColumn("h0", key_hash(0)).join(taken, "h0", "left")
        return joined.withColumn("series_id", F.when(F.col("taken"), key_hash(1)).otherwise(F.col("h0"))).drop("h0", "taken")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of checked points (the ``foreachBatch`` function)."""
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query:
            raise RuntimeError("batches are told apart by their streaming query; start the worker with start()")
        checked = batch.persist()
        try:
            keyed = message_order(checked.where("valid")).withColumn("labels_json", labels_json("labels")) \
                .withColumn("key_bounds", key_bounds())
            regs = keyed.groupBy(*KEY).agg(
                F.min_by("labels", F.struct("msg_ms", "msg_seq", "type", "description", "unit")).alias("labels"),
                F.min(F.struct("msg_ms", "msg_seq", "type", "description", "unit")).alias("first"),
            )
            points = with_key_hashes(keyed)
            self.store.write_batch(query, batch_id, {
                VALUES: (value_rows(points, KEY_HASHES), ["date"]),
                HISTOGRAMS: (snapshot_rows(points, KEY_HASHES), ["date"]),
                "registrations": (regs, []),
                "rejects": (checked.where(~F.col("valid")).select("message_id", "arrived_at", "data", "reason"), []),
            })
        finally:
            checked.unpersist()

    def start(self, log_dir: str, checkpoint: str, max_files_per_trigger: int = 1,
              available_now: bool = True, foreach=None) -> StreamingQuery:
        """Start consuming the message log folder from its beginning.

        Messages are decoded and checked in the stream, whose plan is made once and not for every batch.  ``foreach``
        gets the checked points, as :meth:`process` does."""
        spark = self.catalog.sparkSession
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger) \
            .parquet(log_dir)
        w = validate_points(decode_messages(stream)).writeStream.foreachBatch(foreach or self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    # ------------------------------------------------------------------ reading what was stored

    def rows(self, spark: SparkSession, table: str, attempts: DataFrame | None = None,
             catalog: DataFrame | None = None) -> DataFrame:
        """Stored samples or snapshots with their series ids, of all committed batches or the given ones.
        Ids are those of ``catalog``, by default the merged one."""
        schema = {VALUES: VALUES_SCHEMA, HISTOGRAMS: SNAPSHOTS_SCHEMA}[table]
        stored = self.store.read(spark, table, schema.replace("series_id bigint", "key_a bigint, key_b bigint"), attempts)
        ids = with_key_hashes(self.merged_catalog(spark) if catalog is None else catalog).select("series_id", *KEY_HASHES)
        return stored.join(ids, list(KEY_HASHES)).select(*[c.split()[0] for c in schema.split(", ")])

    def values(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark, VALUES)

    def snapshots(self, spark: SparkSession) -> DataFrame:
        return self.rows(spark, HISTOGRAMS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.store.read(spark, "rejects", REJECTS_SCHEMA)

    def registrations(self, spark: SparkSession) -> DataFrame:
        """The series keys of every committed batch, with the run that wrote them (``attempt``)."""
        return self.store.read(spark, "registrations", REGISTRATIONS_SCHEMA, with_attempt=True)

    def merged_catalog(self, spark: SparkSession, known: DataFrame | None = None, regs: DataFrame | None = None) -> DataFrame:
        """Existing series plus one row per new key: the earliest candidate
        over all batches, with an id that follows from the key.  Some of the existing
        series (``known``) or of the registrations (``regs``) may be left out."""
        known = self.known_keys() if known is None else known
        regs = self.registrations(spark) if regs is None else regs
        first = regs.groupBy(*KEY).agg(F.min_by("labels", "first").alias("labels"), F.min("first").alias("f"))
        new = self.with_new_ids(first.join(known.select(*KEY), list(KEY), "left_anti"))
        new_rows = new.select(
            "series_id", "name", "labels", "labels_json",
            F.when(F.col("f")["type"] == "histogram", F.col("key_bounds")).alias("explicit_bounds"),
            F.col("f")["type"].alias("type"), F.col("f")["description"].alias("description"),
            F.col("f")["unit"].alias("unit"), F.lit(True).alias("is_new"), "key_bounds")
        old = known.select("series_id", "name", "labels", "labels_json", "explicit_bounds", "type", "description",
                           "unit", F.lit(False).alias("is_new"), "key_bounds")
        return old.unionByName(new_rows)

    def write_tables(self, spark: SparkSession, values: DataFrame, histograms: DataFrame, folder: str) -> MetricTables:
        """Write the merged catalog, and the given samples and snapshots with
        those of all committed batches, as ordinary tables in a new folder.

        This also compacts the batches' many small files, by date.
        """
        attempts = self.store.committed(spark)  # first, so that the catalog has the series of all their points
        catalog = self.kept(self.merged_catalog(spark))
        catalog.drop("labels_json", "key_bounds").write.parquet(f"{folder}/{SERIES}")
        for table, old in ((VALUES, values), (HISTOGRAMS, histograms_frame(histograms))):
            write_partitioned(old.unionByName(self.rows(spark, table, attempts, catalog)), f"{folder}/{table}", "errorifexists")
        return MetricTables.load(spark, folder)

    def id_clashes(self, spark: SparkSession) -> DataFrame:
        """Series ids that more than one key of the merged catalog carries.

        Batches give a new key the hash of the key, re-hashed only when it
        clashes with an existing catalog id; two new keys first seen in
        different batches are not compared, so this audit lists any id they
        happen to share (expected empty: about n^2 / 2^65 for n new keys).
        """
        cat = self.merged_catalog(spark)
        dup = cat.groupBy("series_id").agg(F.count(F.lit(1)).alias("keys")).where(F.col("keys") > 1)
        return cat.join(dup.select("series_id"), "series_id", "left_semi")
