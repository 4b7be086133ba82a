"""The live collector: raw export bodies become point messages as they arrive.

Bodies are a stream of ``payload_id``, ``received_at``, ``content_type`` and
``body``, from a table or from files dropped into a folder (:func:`body_files`).
Two streams are written with Spark's file sink, so a restart from the checkpoints
neither loses nor repeats a row:

* ``messages`` — one message for each data point of an accepted body;
* ``receipts`` — the answer to each body: whether it was accepted, why not, and the
  number of points received.

While the receipts are written, each batch reports ``bodies``, ``accepted`` and
``points`` as observed metrics named ``received``, for listeners and progress reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.sources.otlp_proto import PROTOBUF_CONTENT_TYPE, decode_payloads
from meterframe.streaming.publisher import messages_of

BODY_SCHEMA = "payload_id bigint, received_at timestamp, content_type string, body binary"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def body_files(spark: SparkSession, folder: str, content_type: str = PROTOBUF_CONTENT_TYPE, max_files_per_trigger: int = 1000) -> DataFrame:
    """Bodies from a folder, one a file; a file's path makes its id."""
    files = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
    return files.select(F.xxhash64("path").alias("payload_id"), F.col("modificationTime").alias("received_at"),
                        F.lit(content_type).alias("content_type"), F.col("content").alias("body"))


def start_collector(bodies: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the streams of messages and receipts; returns both queries."""
    decoded = decode_payloads(bodies, keep=("received_at",))
    requests = decoded.where("accepted").select(F.col("payload_id").alias("request_id"), "received_at", "resource_metrics")
    receipts = decoded.select("payload_id", "received_at", "accepted", "reason", F.coalesce("point_count", F.lit(0)).alias("points"))
    receipts = receipts.observe("received", F.count(F.lit(1)).alias("bodies"), F.count_if("accepted").alias("accepted"),
                                F.sum("points").alias("points"))
    queries = []
    for name, rows in (("messages", messages_of(requests).withColumnRenamed("request_id", "payload_id")), ("receipts", receipts)):
        writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option("checkpointLocation", f"{checkpoint_dir}/{name}")
        queries.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start())
    return queries
