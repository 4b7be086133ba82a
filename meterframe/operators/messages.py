"""Point stream messages: encoding, decoding and validation.

Between the collector and the storage worker every metric point travels as
one message: a UTF-8 JSON object with ``name``, ``description``, ``unit``,
``type``, ``timestamp_nano``, ``attributes`` and either ``value`` (counters,
gauges) or ``sum``, ``count``, ``bucket_counts`` and ``explicit_bounds``
(histograms), plus a ``trace_id``.  Decoding never fails a batch: an
unreadable or incomplete message gets a ``reason`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.labels import entries_to_labels, labels_json
from meterframe.functions.timeutil import nanos_text_to_timestamp

POINT_KINDS = ("counter", "gauge", "histogram")
# Texts are read as variants, which keep the type a value had in the JSON.
POINT_SCHEMA = (
    "name:variant,description:variant,unit:variant,type:variant,timestamp_nano:bigint,"
    "attributes:map<string,variant>,value:double,sum:double,count:bigint,"
    "bucket_counts:array<bigint>,explicit_bounds:array<double>"
)
REQUIRED = ("name", "description", "unit", "type", "timestamp_nano", "attributes")


def encode_points(points: DataFrame, trace_id: Column | None = None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Stream messages for flattened points (``name``, ``description``,
    ``unit``, ``type``, ``timestamp_nano``, ``labels``, ``value``, ``sum``,
    ``count``, ``bucket_counts``, ``explicit_bounds``).

    ``trace_id`` is the given column, else a random UUID per message.
    Returns ``keep`` columns, ``data`` and ``trace_id``.
    """
    tid = F.expr("uuid()") if trace_id is None else trace_id
    with_tid = points.withColumn("trace_id", tid)
    is_hist = F.col("type") == "histogram"
    body = F.struct(
        "name", "description", "unit", "type", "timestamp_nano",
        F.col("labels").alias("attributes"),
        F.when(~is_hist, F.col("value")).alias("value"),
        F.when(is_hist, F.col("sum")).alias("sum"),
        F.when(is_hist, F.col("count")).alias("count"),
        F.when(is_hist, F.col("bucket_counts")).alias("bucket_counts"),
        F.when(is_hist, F.col("explicit_bounds")).alias("explicit_bounds"),
        "trace_id",
    )
    return with_tid.select(*keep, F.to_json(body).alias("data"), "trace_id")


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _text(value: Column) -> Column:
    return F.when(_is_text(value), F.try_variant_get(value, "$", "string"))


def decode_messages(messages: DataFrame, data_col: str = "data") -> DataFrame:
    """Typed points from stream messages; rows that do not decode keep null
    point fields and a ``reason``.

    A message is one JSON object and nothing else, and every known field has
    its type or, if optional, may be null.  The last value of a repeated key
    counts.  Numbers may be ``NaN``, bare or quoted.

    Returns the input columns plus ``name``, ``description``, ``unit``,
    ``type``, ``timestamp_nano``, ``time`` (rounded half up to microseconds),
    ``labels``, ``value``, ``sum``, ``count``, ``bucket_counts``,
    ``explicit_bounds`` and ``reason``.
    """
    raw = F.col(data_col)
    # Inside a list that must end properly, text before or after the object makes the whole unreadable, and a second
    # object makes the list longer.  Text that closes the list itself can't also end the value of a key.
    kept = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "unreadable"}
    listed = F.from_json(F.concat(F.lit('{"points":['), raw, F.lit("]}")),
                         f"points array<struct<{POINT_SCHEMA}>>, unreadable string", kept)
    alone = F.from_json(F.concat(F.lit('{"point":'), raw, F.lit("}")), "other boolean, unreadable string", kept)
    # Filters on the result stop at the explode, so no message is parsed again for them.
    p = messages.select("*", F.explode(F.array(F.struct(listed.alias("listed"), alone["unreadable"].isNull().alias("ends")))).alias("__a")) \
        .withColumn("__m", F.col("__a")["listed"]).withColumn("__p", F.get(F.col("__m")["points"], F.lit(0)))
    pc = F.col("__p")
    texts = {f: _text(pc[f]) for f in ("name", "description", "unit", "type")}
    missing = F.lit(None).cast("string")
    for f in reversed(REQUIRED):
        missing = F.when(texts.get(f, pc[f]).isNull(), F.lit(f"missing or mistyped {f}")).otherwise(missing)
    attributes = F.map_entries(pc["attributes"])
    reason = (
        F.when(raw.isNull(), F.lit("no data"))
        .when(raw.rlike(r"\A\s*\z"), F.lit("empty data"))
        .when(~raw.rlike(r"\A\s*\{"), F.lit("data is not a JSON object"))
        .when(pc.isNull() | (F.size(F.col("__m")["points"]) != 1) | ~F.col("__a")["ends"], F.lit("unparsable JSON"))
        .when(missing.isNotNull(), missing)
        .when(F.exists(attributes, lambda e: ~_is_text(e["value"])), F.lit("attribute that is not text"))
        .when(F.col("__m")["unreadable"].isNotNull() | F.exists(pc["bucket_counts"], lambda n: n.isNull())
              | F.exists(pc["explicit_bounds"], lambda b: b.isNull()), F.lit("mistyped number or list"))
        .when(~texts["type"].isin(*POINT_KINDS), F.concat(F.lit("unknown type "), texts["type"]))
    )
    p = p.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def field(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    entries = F.transform(attributes, lambda e: F.struct(
        e["key"].alias("key"), F.try_variant_get(e["value"], "$", "string").alias("value")))
    keys = F.map_keys(pc["attributes"])
    labels = F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_from_entries(entries)) \
        .otherwise(entries_to_labels(entries))
    return p.select(
        *messages.columns,
        *[field(c, name) for name, c in texts.items()],
        field(pc["timestamp_nano"], "timestamp_nano"),
        field(nanos_text_to_timestamp(pc["timestamp_nano"]), "time"),
        field(labels, "labels"), field(pc["value"], "value"), field(pc["sum"], "sum"),
        field(pc["count"], "count"), field(pc["bucket_counts"], "bucket_counts"),
        field(pc["explicit_bounds"], "explicit_bounds"), "reason",
    )


def point_problem(type_col: Column | None = None) -> Column:
    """Why a decoded point cannot be stored, or null: samples need a value
    (NaN counts as one); snapshots need sum, count and bucket counts (an
    empty list counts as present)."""
    t = F.col("type") if type_col is None else type_col
    return (
        F.when(t.isin("counter", "gauge") & F.col("value").isNull(), F.concat(t, F.lit(" without value")))
        .when((t == "histogram") & F.col("sum").isNull(), F.lit("histogram without sum"))
        .when((t == "histogram") & F.col("count").isNull(), F.lit("histogram without count"))
        .when((t == "histogram") & F.col("bucket_counts").isNull(), F.lit("histogram without bucket_counts"))
    )


def validate_points(decoded: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` to decoded points (decoding problems are
    kept as they are)."""
    reason = F.coalesce(F.col("reason"), point_problem())
    return decoded.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def stored_points(messages: DataFrame) -> DataFrame:
    """Messages that decode and validate, as typed points with ``labels_json``."""
    v = validate_points(decode_messages(messages))
    return v.where("valid").withColumn("labels_json", labels_json("labels"))
