"""Removal of long word sequences that stand in more than one place.

Every text is parsed against an index of all texts' passages.  The passages are
cut by content: each window of ``window`` words belongs to the rarest-looking
run of ``ANCHOR`` words in it (the one with the lowest hash), and the windows of
one anchor form a passage.  Equal text is cut alike wherever it stands.

1. Anchors that occur once can't lie in a repeated window; they drop out.
2. A passage found elsewhere as a whole is a factor: all its windows repeat.
3. Where a common stretch begins or ends, passages with the same anchor differ.
   At these factor boundaries the single windows are compared.
4. Words covered by a repeated window are removed.

All copies go, the first included: what stays is text that stands in one place
only.  Windows never cross documents.  Null and empty texts have no words.  Rows
with the same id are taken as copies of one document; rows with a null id are
not compared, and nothing is removed from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from meterframe.llm.storage import stored
from meterframe.llm.word_hashes import hashed_texts, join, run_hashes

ANCHOR = 8  # words


def passages(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The passages of texts that have ``sizes`` words each: number of the text, anchor hash, passage hash, first window
    and number of windows."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = run_hashes(words, window)
    if not len(whole):
        return (np.zeros(0, np.int64),) * 5
    anchors = run_hashes(words, ANCHOR)
    # The upper half orders the anchors, the lower half is the place, so the leftmost of equals wins.
    lowest = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    span, need = 1, window - ANCHOR + 1
    while 2 * span <= need:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
    lowest = np.minimum(lowest[: len(whole)], lowest[need - span : need - span + len(whole)])
    at = np.flatnonzero(owner[: len(whole)] == owner[window - 1 :])  # windows within one text
    place = (lowest[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(at)])
    count = np.diff(np.append(first, len(at)))
    text, begin = owner[at[first]], np.cumsum(sizes) - sizes
    # The first and the last window together cover the passage.
    passage = join(whole[at[first]], whole[at[first + count - 1]])
    return text, anchors[place[first]], passage, at[first] - begin[text], count


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """One row per document with repeated windows: the id and ``spans``, an array of first word and number of windows."""
    if not ANCHOR <= window <= 64:
        raise ValueError(f"a window has {ANCHOR} to 64 words")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).where("id is not null")
    id_type = docs.schema[id_column].dataType
    fields = [StructField(c, LongType()) for c in ("anchor", "passage", "first", "windows")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = 0
            for words, sizes in hashed_texts(text.as_py() for text in rows.column(1)):
                text, *columns = passages(words, sizes, window)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text + at)), *map(_as_long, columns)], ["id", *[f.name for f in fields]])
                at += len(sizes)

    cuts = stored(texts.mapInArrow(cut, StructType([StructField("id", id_type), *fields])), "passages")
    # Written, so that the join below can split the rows of a very common anchor.
    twice = stored(cuts.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    shared = stored(cuts.join(twice, "anchor", "left_semi"), "shared-passages")

    known = shared.groupBy("anchor", "passage").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("id", "first", "windows")).alias("one"))
    known = stored(known, "distinct-passages")
    factors = shared.join(known.where("places > 1").select("anchor", "passage"), ["anchor", "passage"], "left_semi")

    differ = known.groupBy("anchor").count().where("count > 1").select("anchor")
    edges = known.join(differ, "anchor", "left_semi").select(
        F.col("one.id").alias("id"), F.struct("one.first", "one.windows", (F.col("places") == 1).alias("open")).alias("edge"))
    edges = edges.groupBy("id").agg(F.collect_list("edge").alias("edges"))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = 0
            for words, sizes in hashed_texts(text.as_py() for text in rows.column(1)):
                whole, begin = run_hashes(words, window), np.cumsum(sizes) - sizes
                edges = rows.column(2).slice(at, len(sizes))
                text = np.repeat(np.arange(len(sizes)), edges.value_lengths().to_numpy())
                first, count, still = (edges.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text, first, still = np.repeat(text, count), np.repeat(first, count) + step, np.repeat(still, count)
                fits = first + window <= sizes[text]
                text, first, still = text[fits], first[fits], still[fits]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text + at)), _as_long(whole[begin[text] + first]), pa.array(first), pa.array(still)],
                    ["id", "hash", "first", "open"])
                at += len(sizes)

    windows = texts.join(edges, "id").mapInArrow(open_windows, StructType([
        StructField("id", id_type), StructField("hash", LongType()), StructField("first", LongType()),
        StructField("open", BooleanType())]))
    windows = stored(windows, "boundary-windows")
    again = windows.groupBy("hash").count().where("count > 1").select("hash")
    matched = windows.where("open").join(again, "hash", "left_semi").select("id", "first", F.lit(1).cast("long").alias("windows"))
    return factors.select("id", "first", "windows").union(matched).groupBy("id").agg(
        F.collect_list(F.struct("first", "windows")).alias("spans")).withColumnRenamed("id", id_column)


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space."""
    spans = repeated_spans(docs, id_column, text_column, window)
    texts = docs.select(F.col(id_column), F.col(text_column).cast("binary").alias("_text")).join(spans, id_column, "left")
    result = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])

    @F.arrow_udf(result)
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, found in zip(texts, spans, strict=True):
            words = (text.as_py() or b"").split()
            if found.is_valid and words:
                first, count = (found.values.field(k).to_numpy() for k in (0, 1))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.minimum(first, len(words)), 1)
                np.add.at(change, np.minimum(first + count + window - 1, len(words)), -1)
                stays = np.cumsum(change[:-1]) == 0
                kept.append(b" ".join(compress(words, stays.tolist())).decode("utf-8", "replace"))
                n_removed.append(len(words) - int(stays.sum()))
            else:
                kept.append(b" ".join(words).decode("utf-8", "replace"))
                n_removed.append(0)
            n_words.append(len(words))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept"])

    return texts.select(id_column, removed("_text", "spans").alias("_r")).select(id_column, "_r.*")
