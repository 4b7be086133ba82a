"""Removal of lines that an earlier document has in the same order.

Documents overlap if they share a run of neighbouring lines with at least
``min_words`` words.  A later document is compared with the earliest holder of
each of its runs, on all lines the two share, by patience diff: of the rare
lines, that is lines that occur once in either, the longest series that runs in
the same order in both is aligned, and what lies between is aligned likewise.
Aligned lines grow into blocks by the equal lines around them; blocks of at
least ``min_words`` words are deleted from the later document.

Only the earliest holder of a run is compared, so a run that millions of
documents share gives one pair each, not all pairs.  The lines of the shorter
document of a pair travel to the longer one, which is looked through once for a
whole chunk of them; each pair is then aligned on the lines the two share.  The whole document counts
as a run too, so copies meet their original.  Earlier means a smaller id.
Lines are compared without the white space around them; lines without a word
are neither compared nor deleted.  Null and empty texts stay as they are.  Rows
with the same id are one document; rows with a null id are left alone.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from meterframe.llm.byte_bpe import in_slices
from meterframe.llm.columns import free_name
from meterframe.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK_LINES = 200_000  # lines that meet a longer document at a time


def lines_of(text: str) -> list[tuple[int, str]]:
    """Number and content of the lines that have a word."""
    return [(i, bare) for i, line in enumerate(text.split("\n")) if (bare := line.strip(WHITE_SPACE))]


def aligned(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs that rises on both sides; the pairs come by rising left side."""
    tops: list[int] = []  # smallest right side that ends a series of each length
    ends: list[int] = []
    before: list[int] = []
    for i, (_, right) in enumerate(pairs):
        k = bisect_left(tops, right)
        before.append(ends[k - 1] if k else -1)
        if k == len(tops):
            tops.append(right)
            ends.append(i)
        else:
            tops[k], ends[k] = right, i
    series, i = [], ends[-1] if ends else -1
    while i >= 0:
        series.append(pairs[i])
        i = before[i]
    return series[::-1]


def common_blocks(mine: list[int], theirs: list[int]) -> list[tuple[int, int]]:
    """Start and end in ``mine`` of the blocks of lines that patience diff finds in both documents."""
    found, ranges = [], [(0, len(mine), 0, len(theirs))]
    while ranges:
        a, a_end, b, b_end = ranges.pop()
        own, other = Counter(mine[a:a_end]), Counter(theirs[b:b_end])
        places = {line: q for q, line in enumerate(theirs[b:b_end], b) if other[line] == 1 == own[line]}
        series = aligned([(p, places[line]) for p, line in enumerate(mine[a:a_end], a) if line in places])
        if not series and a < a_end and b < b_end:
            # Without a rare line, only the ends of the range tell which of the repeated lines belong together.
            series = [(p, q) for p, q in ((a, b), (a_end - 1, b_end - 1)) if mine[p] == theirs[q]][:1]
        for p, q in series:
            if p < a:
                continue
            first, there, last, q = p, q, p + 1, q + 1
            while first > a and there > b and mine[first - 1] == theirs[there - 1]:
                first, there = first - 1, there - 1
            while last < a_end and q < b_end and mine[last] == theirs[q]:
                last, q = last + 1, q + 1
            found.append((first, last))
            ranges.append((a, first, b, there))
            a, b = last, q
        if series:
            ranges.append((a, a_end, b, b_end))
    return sorted(found)


def excerpt(lines: np.ndarray, places: np.ndarray, gap: str) -> tuple[list, list[int]]:
    """The lines at the given rising places, and these places.

    ``gap``, which equals no line, stands for each stretch left out (at place -1), so that alignment finds the same
    neighbours and ends as in the whole document.
    """
    some, where, end = [], [], 0
    for place in places.tolist():
        if place > end:
            some.append(gap)
            where.append(-1)
        some.append(int(lines[place]))
        where.append(place)
        end = place + 1
    if end < len(lines):
        some.append(gap)
        where.append(-1)
    return some, where


class LineIndex:
    """Where each line stands in a long document."""

    def __init__(self, lines: np.ndarray):
        self.lines, self._order = lines, np.argsort(lines, kind="stable")
        self._sorted = lines[self._order]

    def shared(self, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the lines that both documents have: in this one, and in the other."""
        wanted, numbers = np.unique(other, return_inverse=True)
        first = np.searchsorted(self._sorted, wanted)
        counts = np.searchsorted(self._sorted, wanted, "right") - first
        at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return np.sort(self._order[at]), np.flatnonzero(counts[numbers] > 0)


def runs_of(lines: list[int], words: list[int], min_words: int) -> set[int]:
    """Hashes of the runs of lines by which documents find each other.

    These are the shortest runs of ``min_words`` from and up to each line, the former also with the next line, and the
    whole document.  Any block that is long enough to be deleted is covered by such runs.
    """
    total, content = [0, *accumulate(words)], np.array(lines, np.uint64).tobytes()
    if total[-1] < min_words:
        return set()
    spans = {(0, len(lines))}
    for i in range(len(lines)):
        end = bisect_left(total, total[i] + min_words, i + 1)
        spans |= {(i, e) for e in (end, end + 1) if e <= len(lines)}
        if total[i + 1] >= min_words:
            spans.add((min(i, bisect_right(total, total[i + 1] - min_words) - 1), i + 1))
    return {xxhash.xxh3_64_intdigest(content[8 * first : 8 * end]) for first, end in spans}


def remove_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 5) -> DataFrame:
    """The input with such lines deleted from its texts, and ``lines_deleted``.

    If the input has a column of that name, it stays and the new one is called ``lines_deleted_``.
    """
    gone, new, count = (free_name(docs.columns, name) for name in ("gone", "new", "lines_deleted"))
    id_type = docs.schema[id_column].dataType
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    schema = StructType([StructField("id", id_type), StructField("lines", ArrayType(LongType())),
                         StructField("words", ArrayType(IntegerType())), StructField("runs", ArrayType(LongType()))])

    def signed(hashes: Iterable[int]) -> np.ndarray:
        return np.array(list(hashes), np.uint64).view(np.int64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = 0
            for group in in_slices(text.as_py() for text in rows.column(1)):
                lines, words, runs = [], [], []
                for text in group:
                    bare = [line for _, line in lines_of(text)]
                    hashes, sizes = [xxhash.xxh3_64_intdigest(line.encode()) for line in bare], [len(line.split()) for line in bare]
                    lines.append(signed(hashes))
                    words.append(sizes)
                    runs.append(signed(runs_of(hashes, sizes, min_words)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(at, len(group)), pa.array(lines, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int32())),
                     pa.array(runs, pa.list_(pa.int64()))], schema.names)
                at += len(group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, gone = [], []
            for long, lines, words, partners in zip(*(rows.column(c) for c in ("long", "lines", "words", "partners")), strict=True):
                index, words, partners = LineIndex(lines.values.to_numpy()), words.values.to_numpy(), partners.values
                for short, later_is_long, their_lines, their_words in zip(*partners.flatten(), strict=True):
                    their_lines = their_lines.values.to_numpy()
                    here, there = index.shared(their_lines)
                    later, earlier = (index.lines, here, words, long), (their_lines, there, their_words.values.to_numpy(), short)
                    if not later_is_long.as_py():
                        later, earlier = earlier, later
                    mine, places = excerpt(later[0], later[1], "gap")
                    found = []
                    for first, end in common_blocks(mine, excerpt(earlier[0], earlier[1], "other gap")[0]):
                        block = places[first:end]
                        if later[2][block].sum() >= min_words:
                            found += block
                    if found:
                        ids.append(later[3].as_py())
                        gone.append(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, rows.schema.field("long").type), pa.array(gone, pa.list_(pa.int32()))], ["id", "gone"])

    hashed = stored(texts.mapInArrow(split, schema), "lines")
    runs = hashed.select("id", F.size("lines").alias("n"), F.explode("runs").alias("run"))
    holders = runs.groupBy("run").agg(F.min(F.struct("id", "n")).alias("other"), F.max("id").alias("last")).where("other.id < last")
    holders = stored(holders.select("run", "other"), "shared-runs")
    later_is_long = F.col("n") > F.col("other.n")
    pairs = stored(runs.join(holders, "run").where("id > other.id").select(
        F.when(later_is_long, F.col("id")).otherwise(F.col("other.id")).alias("long"),
        F.when(later_is_long, F.col("other.id")).otherwise(F.col("id")).alias("short"),
        later_is_long.alias("later_is_long"), F.least("n", "other.n").alias("n")).distinct(), "overlaps")
    # The few documents with so many partners that these come in several chunks.
    chunks = stored(pairs.groupBy("long").agg(F.ceil(F.sum("n") / CHUNK_LINES).alias("chunks")).where("chunks > 1"), "chunks")
    partners = pairs.join(chunks, "long", "left").withColumn("chunk", F.pmod(F.xxhash64("short"), F.coalesce("chunks", F.lit(1)))).join(
        hashed.select(F.col("id").alias("short"), "lines", "words"), "short").groupBy("long", "chunk").agg(
        F.collect_list(F.struct("short", "later_is_long", "lines", "words")).alias("partners"))
    overlaps = partners.join(hashed.select(F.col("id").alias("long"), "lines", "words"), "long")
    places = StructType([StructField("id", id_type), StructField("gone", ArrayType(IntegerType()))])
    matches = overlaps.select("long", "lines", "words", "partners").mapInArrow(compare, places).groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("gone"))).alias(gone))
    result = StructType([StructField("text", StringType()), StructField("deleted", IntegerType())])

    @F.arrow_udf(result)
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, deleted = [], []
        for text, found in zip(texts, places, strict=True):
            text, gone = text.as_py(), set()
            if text and found.is_valid:
                numbers = [i for i, _ in lines_of(text)]
                gone = {numbers[p] for p in found.as_py() if p < len(numbers)}
            kept.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
            deleted.append(len(gone))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(deleted, pa.int32())], ["text", "deleted"])

    joined = docs.join(matches.withColumnRenamed("id", id_column), id_column, "left")
    joined = joined.withColumn(new, without(F.col(text_column), F.col(gone)))
    return joined.select(
        *[F.col(new)["text"].alias(c) if c == text_column else F.col(c) for c in docs.columns], F.col(new)["deleted"].alias(count))
