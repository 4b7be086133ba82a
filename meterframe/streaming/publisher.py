"""The publisher: turn arriving export requests into point messages.

Export requests arrive as files in a folder and are read as a stream with a
fixed schema.  Each valid request is flattened and every point becomes one
message in a Parquet file stream; invalid requests go to a rejects stream.
Both outputs use Spark's file sink, which records committed files in its own
log, so a restart from the checkpoint neither loses nor repeats a message and
readers (batch or streaming) see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.operators.messages import encode_points
from meterframe.operators.otlp import flatten_points, parse_requests, validate_requests

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, resource_metrics string"


def messages_of(requests: DataFrame) -> DataFrame:
    """Point messages of the valid requests: ``request_id``, ``message_id``
    (``<received milliseconds>-<sequence>``), ``arrived_at``, ``data`` and
    ``trace_id``."""
    pts = flatten_points(requests, keep=("request_id", "received_at"))
    # The request's id as an unsigned number, then the point's position in it.
    seq = F.concat(F.conv(F.hex("request_id"), 16, 10), "point_ordinal")
    msgs = encode_points(pts, keep=("request_id", "received_at", "point_ordinal"))
    return msgs.select(
        "request_id",
        F.concat(F.unix_millis("received_at").cast("string"), F.lit("-"), seq).alias("message_id"),
        F.col("received_at").alias("arrived_at"), "data", "trace_id",
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    v = validate_requests(parse_requests(requests))
    return v.where(~F.col("valid")).select("request_id", "received_at", F.col("missing").alias("reason"))


def start_publisher(spark: SparkSession, requests_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start the message and reject streams; returns both queries."""
    src = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(requests_dir)
    queries = []
    for name, frame in (("messages", messages_of(src)), ("rejected_requests", rejected_requests(src))):
        w = frame.writeStream.format("parquet").option("path", f"{out_dir}/{name}") \
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries
