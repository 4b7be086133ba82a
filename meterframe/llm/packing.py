"""Packing token ids into training sequences by powers of two.

Each document's ids, an end id behind them, are cut into pieces whose lengths
are the binary digits of their number: as many full-length pieces as fit, then
one piece for each remaining power of two, longest first.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
A trainer draws batches from sequences of one length; the ``length`` column is
that bucket and suits ``partitionBy``.

A null or empty text gives the end id alone.  Repeated rows give repeated
pieces.  Only the id column is carried over from the input.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from meterframe.llm.byte_bpe import SPLIT_PATTERN, read_vocabulary
from meterframe.llm.token_count import byte_letters

TOKENS_AT_ONCE = 4 << 20


@lru_cache(maxsize=2)
def _encoding(vocabulary_file: bytes) -> tiktoken.Encoding:
    settings = json.loads(vocabulary_file)
    letter = {c: b for b, c in enumerate(byte_letters())}
    added = {t["content"]: t["id"] for t in settings["added_tokens"]}
    ranks = {bytes(map(letter.__getitem__, t)): i for t, i in settings["model"]["vocab"].items() if t not in added}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces, in order; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
         longest: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: the id column, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence, always 0).

    ``vocabulary_path`` names a byte-level BPE vocabulary as a JSON document.  Sequence ids are unique in one result;
    write it before reading it twice, as they may differ when it is computed again from shuffled rows.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = StructType([
        StructField(id_column, docs.schema[id_column].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()), StructField("doc_tokens", LongType())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary.value)
        end = np.array([end_id], np.uint32)

        def batch(ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
            cut = [piece_lengths(len(x), longest) for x in found]
            owner = np.repeat(np.arange(len(found)), [len(x) for x in cut])
            length = np.array([n for x in cut for n in x], np.int64)
            stop, tokens = np.cumsum(length), np.array([len(x) for x in found], np.int64)
            start = stop - length - (np.cumsum(tokens) - tokens)[owner]
            offsets = pa.py_buffer(np.append(0, stop * 4).astype(np.int32))
            data = pa.Array.from_buffers(pa.binary(), len(length), [None, offsets, pa.py_buffer(np.concatenate(found).astype("<u4"))])
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner)), pa.array(start), pa.array(length), data, pa.array(tokens[owner])], schema.names)

        for rows in batches:
            ids, texts = rows.column(0), rows.column(1)
            at, found, size = 0, [], 0
            for i, text in enumerate(texts):
                encoded = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                if found and size + len(encoded) >= TOKENS_AT_ONCE:
                    yield batch(ids.slice(at, len(found)), found)
                    at, found, size = i, [], 0
                found.append(np.concatenate([encoded, end]))
                size += len(encoded) + 1
            if found:
                yield batch(ids.slice(at, len(found)), found)

    return (
        rows.mapInArrow(pieces, schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
