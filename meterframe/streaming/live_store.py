"""The metric store while points stream into it.

Queries see a point as soon as the worker has committed its batch: the tables of
:meth:`LiveStore.tables` are the stored dates together with the batches that are
not merged yet.  :meth:`LiveStore.merge` moves such batches into the dates they
touch, which are written anew beside the old ones; other dates are left alone.  One
record, written last, names the dates and the batches of a merge.  A reader goes by
the records it found when it began, and nothing is ever overwritten or deleted, so
it sees each point exactly once, whatever merges run meanwhile.  A merge that died has
no record, and its files are never read.

:meth:`LiveStore.delete` is a merge that leaves out some series.  It writes the dates anew
on which these have rows, and no others.  A deleted series comes back, with nothing but its new
points, when points of its key arrive later.

One merge or delete runs at a time; workers and readers need not wait for it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.operators.selection import restrict_to
from meterframe.operators.storage import KEY, deleted_series, without_series, write_partitioned
from meterframe.sources.tables import HISTOGRAMS, VALUES, MetricTables, histograms_frame, path_exists
from meterframe.streaming.worker import KEY_HASHES, SNAPSHOTS_SCHEMA, VALUES_SCHEMA, PointWorker, with_key_hashes

RECORDS = "_merges"
DELETED = "deleted_series"
DELETED_SCHEMA = "series_id bigint, key_a bigint, key_b bigint, merge string"
RECORD_SCHEMA = ("merge string, number bigint, batches array<struct<query:string,batch:bigint,attempt:string>>, "
                 "dates array<struct<table:string,date:date>>")
BATCH_SCHEMA = "query string, batch bigint, attempt string"
SCHEMAS = {VALUES: VALUES_SCHEMA, HISTOGRAMS: SNAPSHOTS_SCHEMA}


@dataclass
class LiveStore:
    """What ``worker`` stored, on top of the tables the store began with.  Merged dates are kept under ``root``."""

    worker: PointWorker
    values: DataFrame
    histograms: DataFrame
    root: str

    def tables(self, spark: SparkSession) -> MetricTables:
        """The store as it is now, for any query."""
        records = self._records(spark)
        waiting, catalog = self._waiting(spark, records), self._catalog(spark, records)
        rows = {t: self._settled(spark, t, records).unionByName(self.worker.rows(spark, t, waiting, catalog)) for t in SCHEMAS}
        return MetricTables(catalog, rows[VALUES], rows[HISTOGRAMS])

    def merge(self, spark: SparkSession) -> int:
        """Merge all batches committed by now into their dates.  Returns how many; without any, nothing is written."""
        records = self._records(spark)
        batches = self._waiting(spark, records).collect()
        if batches:
            self._rewrite(spark, records, batches, "m" + uuid.uuid4().hex)
        return len(batches)

    def delete(self, spark: SparkSession, requests: DataFrame) -> int:
        """Delete the requested series (``series_id``; unknown ids are passed over) with all their samples and
        snapshots, merged or waiting.  Returns how many series went; without any, no date is written."""
        records = self._records(spark)
        catalog = self._catalog(spark, records)
        merge = "m" + uuid.uuid4().hex
        path = f"{self.root}/{DELETED}/merge={merge}"
        gone = with_key_hashes(catalog.join(deleted_series(catalog, requests), "series_id", "left_semi"))
        gone.select("series_id", *KEY_HASHES).write.parquet(path)
        gone = spark.read.parquet(path)
        found = gone.count()
        if found:
            self._rewrite(spark, records, self._waiting(spark, records).collect(), merge, gone)
        return found

    def _rewrite(self, spark: SparkSession, records: DataFrame, batches: list, merge: str, gone: DataFrame | None = None) -> None:
        """Write the dates anew that the batches add to or that hold series to be deleted."""
        waiting = spark.createDataFrame(batches, BATCH_SCHEMA)
        catalog = self.worker.kept(self._catalog(spark, records).select("series_id", *KEY))
        touched = []
        for table in SCHEMAS:
            new, old = self.worker.rows(spark, table, waiting, catalog), self._settled(spark, table, records)
            changed = new.select("date")
            if gone is not None:
                changed = changed.unionByName(restrict_to(old.select("date", "series_id"), gone).select("date"))
            dates = [row.date for row in changed.distinct().collect()]
            if dates:
                rows = old.where(F.col("date").isin(dates)).unionByName(new)
                rows = rows if gone is None else without_series(rows, gone.select("series_id"))
                write_partitioned(rows, f"{self.root}/{table}/merge={merge}", "errorifexists")
            touched += [(table, date) for date in dates]
        self._record(spark, merge, records.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1, batches, touched)

    def _catalog(self, spark: SparkSession, records: DataFrame) -> DataFrame:
        """The series that are not deleted, or have been registered again since."""
        path = f"{self.root}/{DELETED}"
        if not path_exists(spark, path):
            return self.worker.merged_catalog(spark)
        keys = list(KEY_HASHES)
        deleted = spark.read.schema(DELETED_SCHEMA).parquet(path).join(records.select("merge", "number"), "merge") \
            .groupBy(*keys).agg(F.max("number").alias("deleted_by"))
        taken = records.select(F.col("number").alias("taken_by"), F.explode("batches").alias("b")).select("taken_by", "b.attempt")
        known = with_key_hashes(self.worker.known_keys()).join(deleted, keys, "left_anti").drop(*keys)
        regs = with_key_hashes(self.worker.registrations(spark)).join(taken, "attempt", "left").join(deleted, keys, "left")
        since = F.col("deleted_by").isNull() | F.col("taken_by").isNull() | (F.col("taken_by") > F.col("deleted_by"))
        return self.worker.merged_catalog(spark, known, regs.where(since))

    def _record(self, spark: SparkSession, merge: str, number: int, batches: list, dates: list) -> None:
        """From here on, readers go by this merge."""
        record = (merge, number, [tuple(b) for b in batches], dates)
        spark.createDataFrame([record], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{RECORDS}")

    def _records(self, spark: SparkSession) -> DataFrame:
        """All merges that were completed.  The frame lists its files once, so it stays the same."""
        path = f"{self.root}/{RECORDS}"
        return spark.read.schema(RECORD_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RECORD_SCHEMA)

    def _waiting(self, spark: SparkSession, records: DataFrame) -> DataFrame:
        """Committed batches that no merge has taken."""
        merged = records.select(F.explode("batches").alias("b")).select("b.*")
        return self.worker.store.committed(spark).join(merged, ["query", "batch", "attempt"], "left_anti")

    def _settled(self, spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
        """Each date as its latest merge wrote it, else as it was at the beginning."""
        first = self.values if table == VALUES else histograms_frame(self.histograms)
        first = first.select(*[c.split()[0] for c in SCHEMAS[table].split(", ")])
        dates = records.select("merge", "number", F.explode("dates").alias("d")).where(F.col("d")["table"] == table)
        latest: dict[str, list] = {}  # a row for each date of the store
        for row in dates.groupBy(F.col("d")["date"].alias("date")).agg(F.max_by("merge", "number").alias("merge")).collect():
            latest.setdefault(row.merge, []).append(row.date)
        if not latest:
            return first
        merged = spark.read.schema(f"{SCHEMAS[table]}, merge string").parquet(f"{self.root}/{table}")
        wanted, replaced = F.lit(False), [date for found in latest.values() for date in found]
        for merge, found in latest.items():
            wanted = wanted | (F.col("merge") == merge) & F.col("date").isin(found)
        return first.where(~F.col("date").isin(replaced)).unionByName(merged.where(wanted).drop("merge"))


def growth_by_date(before: MetricTables, after: MetricTables) -> DataFrame:
    """Rows of samples and snapshots on each date before and after points were added, and the series they belong to."""
    def counted(tables: MetricTables) -> DataFrame:
        parts = [rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("series_id").alias("series"))
                 .withColumn("table_name", F.lit(name)) for name, rows in ((VALUES, tables.values), (HISTOGRAMS, tables.histograms))]
        return parts[0].unionByName(parts[1])

    old = counted(before).select("table_name", "date", F.col("n").alias("old"))
    rows_before = F.coalesce("old", F.lit(0)).cast("bigint")
    return counted(after).join(old, ["table_name", "date"], "left").select(
        "table_name", "date", rows_before.alias("rows_before"), (F.col("n") - rows_before).alias("rows_added"),
        F.col("n").alias("rows_after"), F.col("series").alias("series_after"))
