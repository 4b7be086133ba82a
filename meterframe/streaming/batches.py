"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A streaming batch can run more than once: after a failure Spark replays the
last batch whose offsets were not committed.  Every run of a query's batch ``N`` appends
its rows under a fresh attempt partition ``batch=N/attempt=<id>`` of each
table and, only when every table is written, appends one commit record.
Readers keep exactly one committed attempt per query and batch (a semi-join against the
commit records, which also prunes partitions), so a replay adds nothing, a
run that died mid-write is never read, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.sources.tables import path_exists

COMMITS = "_commits"
COMMIT_SCHEMA = "query string, batch bigint, attempt string, committed_us bigint"


class BatchStore:
    """Write-once, commit-last storage of per-batch tables under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write_batch(self, query: str, batch_id: int, tables: dict[str, tuple[DataFrame, list[str]]]) -> str:
        """Append every table of one batch run, then commit the run.

        ``query`` is the streaming query's id, which lives as long as its
        checkpoint; each checkpoint counts its batches from 0.

        ``tables`` maps a table name to ``(frame, extra partition columns)``.
        Returns the attempt id.
        """
        attempt = "a" + uuid.uuid4().hex
        spark = next((df.sparkSession for df, _ in tables.values()), None)

        def write(name: str) -> None:
            df, partition_by = tables[name]
            # The run's folder is named in the path, not in columns, so that every batch has the same plan and Spark
            # compiles it once.
            rows = df.hint("rebalance", *partition_by) if partition_by else df
            rows.write.partitionBy(*partition_by).parquet(f"{self.path(name)}/batch={int(batch_id)}/attempt={attempt}")

        # A batch is small, so its tables take their time one by one and hardly any of it together.
        if tables:
            with ThreadPoolExecutor(len(tables)) as pool:
                for written in [pool.submit(inheritable_thread_target(spark)(write), name) for name in tables]:
                    written.result()
        if spark is not None:
            # Made by Spark itself: rows handed over from Python would need a Python worker, which takes longer than the write.
            values = (query, int(batch_id), attempt, int(time.time() * 1e6))
            columns = [F.lit(v).cast(kind).alias(c) for v, (c, kind) in zip(values, map(str.split, COMMIT_SCHEMA.split(", ")))]
            spark.range(1, numPartitions=1).select(*columns).write.mode("append").parquet(self.path(COMMITS))
        return attempt

    def committed(self, spark: SparkSession) -> DataFrame:
        """One committed attempt per query and batch (the first to commit)."""
        if not path_exists(spark, self.path(COMMITS)):
            return spark.createDataFrame([], "query string, batch bigint, attempt string")
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(self.path(COMMITS))
        return commits.groupBy("query", "batch").agg(F.min_by("attempt", "committed_us").alias("attempt"))

    def read(self, spark: SparkSession, table: str, schema: str, attempts: DataFrame | None = None,
             with_attempt: bool = False) -> DataFrame:
        """Rows of ``table`` from committed batch runs only, all or the given ones.

        ``schema`` lists the table's data and partition columns (without
        ``batch`` and ``attempt``).  ``with_attempt`` adds the id of the run that wrote each row.
        """
        full = f"{schema}, batch bigint, attempt string"
        # Commits are listed before the rows, so the rows of every listed commit are there.
        attempts = self.committed(spark) if attempts is None else attempts
        if not path_exists(spark, self.path(table)):
            return spark.createDataFrame([], f"{schema}, attempt string" if with_attempt else schema)
        rows = spark.read.schema(full).parquet(self.path(table))
        return rows.join(attempts, ["batch", "attempt"], "left_semi").drop("batch", *([] if with_attempt else ["attempt"]))
