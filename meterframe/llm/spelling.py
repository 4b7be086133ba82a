"""Spelling variants: words that differ by one letter, grouped under the usual form.

A word has hundreds of neighbours when every letter of the alphabet may take each
place.  So letters are first hashed to eight symbols.  One edit of a word is at
most one edit of its reduced word, and reduced words have few neighbours: all of
them are generated, looked up among the reduced words that occur, and the words
behind each hit are compared as they are written.  No near pair is lost.

An insertion into one word is a deletion from the other, and a replacement can be
undone.  So of the two directions of an edit one is enough: neighbourhoods hold the
deletions, and the replacements by a larger symbol.

Words are compared code point by code point.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.llm.storage import stored

WORD = re.compile("[a-z\u00C0-\u00FF]+")
SYMBOLS = 8
HELD_WORDS = 200_000  # different words that a task counts before it passes them on
HELD_LETTERS = 500_000  # letters whose neighbourhoods a task makes at a time
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(BASE, -1, 2**64))


def lower_ascii(text: str) -> str:
    """A to Z in lower case, all else as it is."""
    return text.encode().lower().decode()


def count_words(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, with A to Z in lower case.  Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return made

        for rows in batches:
            for text in rows.column(0):
                if text.is_valid:
                    found.update(WORD.findall(lower_ascii(text.as_py())))
                    if len(found) > HELD_WORDS:
                        yield out()
        yield out()

    return texts.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class ReducedWords:
    """Words in the small alphabet, end to end, with a hash of each that follows its edits.

    The hash is a polynomial of the symbols modulo 2 ** 64, so that the hash of a neighbour follows from the parts before
    and behind the edit.
    """

    def __init__(self, words: list[str]):
        sizes = np.array([len(word) for word in words])
        self.word = np.repeat(np.arange(len(words)), sizes)
        first = np.cumsum(sizes) - sizes
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
        powers = np.cumprod(np.append(np.uint64(1), np.full(int(sizes.max()) - 1, BASE, np.uint64)))
        self.powers = powers[np.arange(len(letters)) - first[self.word]]
        self.terms = self.symbols * self.powers
        self.hashes = np.add.reduceat(self.terms, first)
        self.last = np.append(self.word[1:] != self.word[:-1], True)
        self._first = first

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of words and hashes of their neighbours: without one symbol, then with a larger one in its place."""
        until = np.cumsum(self.terms)
        until -= (until[self._first] - self.terms[self._first])[self.word]  # within the word
        whole = self.hashes[self.word]
        # Within a run of equal symbols it makes no difference which one goes.
        runs_end = self.last | np.append(self.symbols[1:] != self.symbols[:-1], True)
        yield self.word[runs_end], (until - self.terms + (whole - until) * INVERSE)[runs_end]
        for new in range(2, SYMBOLS + 1):
            smaller = self.symbols < new
            yield self.word[smaller], (whole + (np.uint64(new) - self.symbols) * self.powers)[smaller]


def _groups(words: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for word in words:
        group.append(word.as_py())
        size += len(group[-1])
        if size >= HELD_LETTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word``, ``n`` and the hash of the reduced word."""
    for rows in batches:
        hashes = [ReducedWords(group).hashes.view(np.int64) for group in _groups(rows.column(0))]
        if hashes:
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(hashes))], ["word", "n", "reduced"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``reduced`` and ``near``: hashes of each reduced word and of its neighbours."""
    for rows in batches:
        for group in _groups(rows.column(0)):
            words = ReducedWords(group)
            for number, near in words.neighbours():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes[number].view(np.int64)), pa.array(near.view(np.int64))], ["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of the given words that one inserted, deleted or replaced code point turns into each other,
    with their counts ``a_n`` and ``b_n``, each pair once.  ``words`` holds different non-empty ``word`` and ``n``."""
    words = stored(words.select("word", "n").mapInArrow(_with_hashes, "word string, n long, reduced long"), "reduced-words")
    different = words.groupBy("reduced").agg(F.min("word").alias("word"))
    around = different.select("word").mapInArrow(_neighbourhoods, "reduced long, near long")
    hits = around.join(different.select(F.col("reduced").alias("near")), "near").where("near <> reduced").distinct()
    hits = stored(hits, "near-reduced-words")
    a = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "reduced")
    b = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("reduced").alias("near"))
    pairs = hits.join(a, "reduced").join(b, "near").select("a", "a_n", "b", "b_n")
    alike = a.join(b, F.col("reduced") == F.col("near")).where("a < b").select("a", "a_n", "b", "b_n")
    return pairs.union(alike).where(F.levenshtein("a", "b", 1) == 1)


def spelling_forms(counts: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The usual form of each word of ``counts`` (``word``, ``n``) that is long and frequent enough.

    A word's form is the most frequent word one edit away, of equally frequent ones the first in code-point order, if it
    is at least ``times`` as frequent as the word.  ``root`` is where the forms of forms end, the word itself if it has
    none.  Further columns: ``n_near``, the number of words one edit away, and ``form_n``, the form's count.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "frequent-words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select(F.col("b"), F.col("a"), F.col("a_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best")["col1"] >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best")["near"]).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best")["col1"]).alias("form_n"))
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of forms.  Each pass doubles the steps taken.  Counts grow along a
    chain, so it ends, after a number of steps that the logarithm of the largest count bounds."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots
