"""Token counts of texts under a BPE vocabulary with word ends.

For budgets and length filters the ids don't matter, only how many remain.  All
new words of a batch lie end to end in one array; in each pass every word
merges all places of its lowest-ranked pair at once, and the array closes up.
What survives is counted.

The vocabulary file is a JSON document with added tokens, and a model with
``vocab``, ``merges`` and an end-of-word suffix.  Texts are normalised to
composed characters and lower case; white space only separates words.  Strings
of added tokens inside a text count as one token each.  Null and empty texts
have no tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterframe.llm.byte_bpe import KNOWN_WORDS, in_slices, read_vocabulary
from meterframe.llm.merge_table import NO_MERGE, MergeTable

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
SYMBOLS_AT_ONCE = 1 << 21


def byte_letters() -> list[str]:
    """The printable stand-in of each byte: itself where printable, else the next letter from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    for b in range(256):
        if b not in letters:
            letters[b] = chr(0x100 + len(letters) - len(plain))
    return [letters[b] for b in range(256)]


class WordCounter:
    def __init__(self, vocabulary_file: bytes):
        settings = json.loads(vocabulary_file)
        vocab, end = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
        left, right, merged = (np.array([vocab[x] for x in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._table = MergeTable(left, right, np.arange(len(pairs)), merged)
        letters = byte_letters()
        self._inner = np.array([vocab[x] for x in letters], np.int32)
        self._last = np.array([vocab[x + end] for x in letters], np.int32)
        added = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._word = regex.compile(WORD_PATTERN)
        self._known: dict[str, int] = {}

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Tokens of each text."""
        for group in in_slices(texts):
            parts = [self._added.split(text) if self._added else [text] for text in group]
            words = [[word for part in text for word in self._word.findall(self._normalise(part))] for text in parts]
            if len(self._known) > KNOWN_WORDS:
                self._known.clear()
            self._learn(list(set().union(*words) - self._known.keys()))
            for found, text in zip(words, parts, strict=True):
                yield sum(map(self._known.__getitem__, found)) + len(text) - 1

    @staticmethod
    def _normalise(text: str) -> str:
        text = text if text.isascii() else unicodedata.normalize("NFC", text)
        # Lower case goes letter by letter: str.lower() would pick the final form of a sigma by what is around it.
        return "σ".join(part.lower() for part in text.split("Σ")) if "Σ" in text else text.lower()

    def _learn(self, words: list[str]) -> None:
        data = [word.encode("utf-8", "surrogatepass") for word in words]
        at = 0
        while at < len(words):
            end, size = at, 0
            while end < len(words) and (end == at or size + len(data[end]) <= SYMBOLS_AT_ONCE):
                size += len(data[end])
                end += 1
            counts = self.surviving(data[at:end]).tolist()
            self._known.update(zip(words[at:end], counts, strict=True))
            at = end

    def surviving(self, words: list[bytes]) -> np.ndarray:
        """Symbols that each non-empty word keeps once nothing merges any more."""
        sizes = np.array([len(w) for w in words])
        ends, data = np.cumsum(sizes), np.frombuffer(b"".join(words), np.uint8)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        owner, counts = np.repeat(np.arange(len(words)), sizes), np.zeros(len(words), np.int64)
        while len(symbols):
            entry = np.full(len(symbols), -1, np.int64)
            inside = np.flatnonzero(owner[:-1] == owner[1:])
            entry[inside] = self._table.find(symbols[inside], symbols[inside + 1])
            rank = self._table.rank(entry)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            # Words with nothing left to merge are done and leave the array.
            done = lowest == NO_MERGE
            first = starts[done[starts]]
            counts[owner[first]] = lengths[done[starts]]
            merge = np.flatnonzero((rank == lowest) & ~done)
            # In a run such as a a a the pairs overlap: take every other one, from the left.
            fresh = np.append(True, np.diff(merge) > 1)[: len(merge)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(merge)), 0)) if len(merge) else merge
            merge = merge[(np.arange(len(merge)) - run) % 2 == 0]
            symbols[merge] = self._table.merged(entry[merge])
            keep = ~done
            keep[merge + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


@lru_cache(maxsize=2)
def _counter(vocabulary_file: bytes) -> WordCounter:
    return WordCounter(vocabulary_file)


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column; 0 for null."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf(LongType())
    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary.value)
        for batch in texts:
            yield pa.array(list(counter.count(text.as_py() for text in batch)), pa.int64())

    return tokens(text)
