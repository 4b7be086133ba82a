"""Byte-level BPE: text to token ids and back, as columns.

A text is cut into words by a split pattern; each word's bytes are merged pair
by pair, always the leftmost pair of lowest rank, until no pair has a rank.
Words of similar length are merged together as rows of a padded matrix, one
merge per row and pass, and rows that are done leave the matrix.  A word that
was merged before is looked up instead.

Null texts give an empty list of ids, and so do empty ones.  No special tokens:
their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from meterframe.llm.merge_table import NO_MERGE, MergeTable

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words longer than this are merged one at a time with a heap: a matrix row
# takes one pass per merge, which would be quadratic for them.
LONG_WORD = 256
CELLS = 1 << 20  # of one matrix
KNOWN_WORDS = 150_000  # looked up rather than merged; more than these are forgotten, which bounds a worker's memory
TEXT_SLICE = 1 << 20  # characters split into words at a time


def read_tokens(ranks_file: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token, a space and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks_file.splitlines() if x)}


def in_slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of up to TEXT_SLICE characters, or one longer text; null becomes empty."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > TEXT_SLICE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


class ByteBpe:
    """Encoder for one file of ranks."""

    def __init__(self, ranks_file: bytes, split_pattern: str = SPLIT_PATTERN):
        self.ranks = read_tokens(ranks_file)
        self._split = regex.compile(split_pattern)
        self._byte = np.full(256, -1, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 1:
                self._byte[token[0]] = rank
        self._table = MergeTable(*self._pairs())
        self._known: dict[str, bytes] = {}

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every way to put a token together from two others."""
        left, right, rank = array("q"), array("q"), array("q")
        for token, whole in self.ranks.items():
            for i in range(1, len(token)):
                if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None:
                    left.append(a)
                    right.append(b)
                    rank.append(whole)
        rank = np.array(rank, np.int64)
        return np.array(left, np.int64), np.array(right, np.int64), rank, rank

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        for group in in_slices(texts):
            words = [self._split.findall(text) for text in group]
            if len(self._known) > KNOWN_WORDS:
                self._known.clear()
            self._learn(list(set().union(*words) - self._known.keys()))
            for found in words:
                yield b"".join(map(self._known.__getitem__, found))

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(data)) is not None:
                self._known[word] = rank.to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                self._known[word] = np.array(self._merge_long(data), "<i4").tobytes()
            else:
                by_length.setdefault((len(data) + 3) // 4 * 4, []).append((word, data))
        for width, group in by_length.items():
            step = max(1, CELLS // width)
            for i in range(0, len(group), step):
                self._merge_rows(group[i : i + step], width)

    def _merge_rows(self, group: list[tuple[str, bytes]], width: int) -> None:
        padded = np.frombuffer(b"".join(data.ljust(width, b"\0") for _, data in group), np.uint8)
        symbols = self._byte[padded].reshape(len(group), width)
        lengths = np.array([len(data) for _, data in group])
        symbols[np.arange(width) >= lengths[:, None]] = -1
        entries = self._table.find(symbols[:, :-1], symbols[:, 1:])
        ranks, rows = self._table.rank(entries), np.arange(len(group))
        while len(rows):
            # Every row still here has lost one symbol per pass, so all keep the same width.
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            done = best == NO_MERGE
            if done.any():
                final = symbols[done]
                sizes = np.cumsum((final >= 0).sum(1) * 4)
                data, start = final[final >= 0].astype("<i4").tobytes(), 0
                for row, end in zip(rows[done].tolist(), sizes.tolist(), strict=True):
                    self._known[group[row][0]] = data[start:end]
                    start = end
                live = ~done
                symbols, ranks, rows, at, best = symbols[live], ranks[live], rows[live], at[live], best[live]
                if not len(rows):
                    return
            n, line = symbols.shape[1], np.arange(len(rows))
            symbols[line, at] = best
            symbols = symbols[np.arange(n) != at[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(rows), n - 2)
            for shift in (-1, 0):  # the two pairs that hold the new symbol
                pair = at + shift
                ok = (pair >= 0) & (pair < n - 2)
                r, p = line[ok], pair[ok]
                ranks[r, p] = self._table.rank(self._table.find(symbols[r, p], symbols[r, p + 1]))

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges over a linked list, in order of (rank, position)."""
        parts = [data[i : i + 1] for i in range(len(data))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes, bytes]] = []

        def offer(i: int) -> None:
            if 0 <= i and after[i] < len(parts):
                left, right = parts[i], parts[after[i]]
                if (rank := self.ranks.get(left + right)) is not None:
                    heapq.heappush(heap, (rank, i, left, right))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            if parts[i] != left or not left or after[i] >= len(parts) or parts[after[i]] != right:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = left + right, b"", after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[part] for part in parts if part]


@lru_cache(maxsize=2)
def _model(ranks_file: bytes, split_pattern: str) -> ByteBpe:
    return ByteBpe(ranks_file, split_pattern)


@lru_cache(maxsize=2)
def _tokens(ranks_file: bytes) -> list[bytes]:
    ranks = read_tokens(ranks_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def join_tokens(ids: np.ndarray, ranks_file: bytes) -> bytes:
    return b"".join(map(_tokens(ranks_file).__getitem__, ids.tolist()))


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's bytes, read once by the program that builds the plan and sent along with it."""
    with open(path, "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column, as an array of integers; empty for null."""
    ranks_file = spark.sparkContext.broadcast(read_vocabulary(ranks_path))

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(ranks_file.value, split_pattern)
        for batch in texts:
            data, ends = bytearray(), [0]
            for found in model.encode(text.as_py() for text in batch):
                data += found
                ends.append(len(data) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(data, "<i4")))

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """Bytes that an array of token ids stands for; null for null."""
    ranks_file = spark.sparkContext.broadcast(read_vocabulary(ranks_path))

    @F.arrow_udf(BinaryType())
    def data(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield pa.array(
                [join_tokens(row.values.to_numpy(zero_copy_only=False), ranks_file.value) if row.is_valid else None for row in batch],
                pa.binary())

    return data(ids)
