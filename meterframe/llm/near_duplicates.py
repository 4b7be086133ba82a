"""Groups of near-duplicate texts: a similarity join on word n-grams.

Two texts are linked if the Jaccard similarity of their sets of ``shingle``-word
sequences reaches the threshold.

* Texts with equal sets form a class; one member stands for it from then on.
* Each set gets a MinHash signature, read as one path in each of several prefix
  tries (a forest).  Texts that share a prefix in any trie are candidates.  The
  prefix starts at full depth and is shortened until texts right at the
  threshold meet with probability ``recall``.
* Candidates that hang together are compared exactly.  Large sets of candidates
  are split into blocks, and each pair of blocks is one task that counts links
  and joins linked texts; pairs are never written out.

Texts of fewer words than a shingle have one shingle of all their words; null
texts and those without words are linked to nothing.  Rows with the same id are
copies of one document.  Rows with a null id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from meterframe.llm.components import components
from meterframe.llm.storage import stored
from meterframe.llm.word_hashes import hashed_texts, mix, run_hashes

TREES, FULL_DEPTH = 16, 8
BLOCK_TEXTS, BLOCK_WORDS = 400, 1_500_000
COLUMNS_AT_ONCE = 4096


def prefix_depth(threshold: float, recall: float, trees: int = TREES, depth: int = FULL_DEPTH) -> int:
    """The longest prefix at which texts of threshold similarity share one in some trie with the wanted probability."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(words: np.ndarray, sizes: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    runs, ends = run_hashes(words, shingle), np.cumsum(sizes)
    return [
        np.unique(runs[end - n : end - shingle + 1]) if n >= shingle else run_hashes(words[end - n : end], int(n)) if n else words[:0]
        for n, end in zip(sizes.tolist(), ends.tolist(), strict=True)
    ]


def signatures(sets: list[np.ndarray], depth: int) -> np.ndarray:
    """Hash of each non-empty set's prefix in every trie, one row per set."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 2**32, (TREES, depth), np.uint32) | np.uint32(1)
    offsets = rng.integers(0, 2**32, (TREES, depth), np.uint32)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(sets), TREES), np.uint64)
    for tree in range(TREES):
        for level in range(depth):
            scrambled = values * factors[tree, level] + offsets[tree, level]
            scrambled ^= scrambled >> np.uint32(15)
            scrambled *= np.uint32(0x2C1B3C6D)
            lowest = np.minimum.reduceat(scrambled, starts)
            keys[:, tree] = mix(keys[:, tree] * np.uint64(0x9E3779B97F4A7C15) + lowest + np.uint64(1))
    return keys


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each left text is linked to each right one."""
    sizes = np.array([len(s) for s in sets])
    columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    owner, shared = np.repeat(np.arange(len(sets)), sizes), counts[columns] > 1
    number = np.cumsum(counts > 1) - 1
    owner, columns = owner[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE])
        has = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(columns[-1]) + 1 - start)), np.float32)
        has[owner[a:b], columns[a:b] - start] = 1
        common += has[left] @ has[right].T
    return common >= threshold * (sizes[left][:, None] + sizes[right] - common) - 1e-3


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row is connected to."""
    linked, roots = linked | linked.T, np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                    shingle: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per document: the id, ``group_id`` (smallest id of its group, its own if it is alone) and ``n_links``, the
    number of other documents it is linked to."""
    depth, id_type = prefix_depth(threshold, recall), docs.schema[id_column].dataType
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    profile = StructType([StructField("id", id_type), StructField("set", LongType()), StructField("check", LongType()),
                          StructField("words", LongType()), StructField("keys", ArrayType(LongType()))])

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = 0
            for words, sizes in hashed_texts(text.as_py() for text in rows.column(1)):
                some = np.flatnonzero(sizes)
                if len(some):
                    sets = [s for s in shingle_sets(words, sizes, shingle) if len(s)]
                    sums = [np.array([op(mix(s + np.uint64(seed))) for s in sets], np.uint64)
                            for seed, op in ((1, np.add.reduce), (2, np.bitwise_xor.reduce))]
                    keys = signatures(sets, depth)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * TREES), pa.array(keys.ravel().view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(some + at)), *[pa.array(s.view(np.int64)) for s in sums], pa.array(sizes[some]), lists],
                        profile.names)
                at += len(sizes)

    found = stored(texts.mapInArrow(profiles, profile), "signatures")
    classes = stored(found.groupBy("set", "check").agg(
        F.min("id").alias("rep"), F.count_distinct("id").alias("copies"), F.max("words").alias("words"), F.max("keys").alias("keys")), "classes")

    paths = classes.select("rep", F.posexplode("keys").alias("tree", "key"))
    meeting = paths.groupBy("tree", "key").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    meeting = stored(meeting.select("tree", "key", "first"), "shared-prefixes")
    candidates = components(paths.join(meeting, ["tree", "key"]).select(F.col("rep").alias("a"), F.col("first").alias("b")))

    members = candidates.join(classes.select(F.col("rep").alias("id"), "copies", "words"), "id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("words") / BLOCK_WORDS)).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = texts.join(members, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "text", "copies", "component", "blocks", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    result = StructType([StructField("id", id_type), StructField("links", LongType()), StructField("root", id_type), StructField("blocks", LongType())])

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids = rows["id"].combine_chunks()
        fresh = np.flatnonzero(np.append(True, np.array([a != b for a, b in zip(ids[1:], ids[:-1], strict=True)], bool)))
        rows = rows.take(pa.array(fresh))
        sets = [s for words, sizes in hashed_texts(t.as_py() for t in rows["text"]) for s in shingle_sets(words, sizes, shingle)]
        block, copies = rows["block"].to_numpy(), rows["copies"].to_numpy()
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(left) and len(right):
            linked[np.ix_(left, right)] = _links(sets, left, right, threshold)
        linked |= linked.T
        np.fill_diagonal(linked, False)
        return pa.table([rows["id"], pa.array(linked @ copies), rows["id"].take(pa.array(_roots(linked))), rows["blocks"].cast(pa.int64())], result.names)

    compared = stored(placed.groupBy("component", "low", "high").applyInArrow(compare, result), "compared")
    across = components(compared.where("blocks > 1").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = compared.groupBy("id").agg(F.sum("links").alias("links"), F.min("root").alias("root")).join(across, "id", "left").select(
        F.col("id").alias("rep"), "links", F.coalesce("component", F.when(F.col("root") < F.col("id"), F.col("root")).otherwise(F.col("id"))).alias("root"))
    by_class = stored(classes.select("set", "check", "rep", "copies").join(groups, "rep", "left").select(
        "set", "check", F.coalesce("root", "rep").alias("group_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "groups")
    grouped = found.select("id", "set", "check").join(by_class, ["set", "check"]).select("id", "group_id", "n_links")
    return docs.select(F.col(id_column).alias("id")).join(grouped, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("group_id", "id").alias("group_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
