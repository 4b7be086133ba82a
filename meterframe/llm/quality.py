"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that holds for it, so later rules are
not evaluated for it.  How much that saves depends on the order: each rule is
timed on a sample, which also shows what share it rejects, and the rules run by
rejections per second.  The order changes the cost and which rule is named,
never what is kept.

Everything is built from Spark's own functions.  Words are runs of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
A null or empty text has no words, and all its measures are 0.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.columns import free_name

WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8  # words


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for documents to drop; null counts as false."""

    name: str
    rejects: Column


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order."""
    inner = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def symbol_count(text: Column) -> Column:
    """Characters that markup and tables leave behind."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))


def lines_with_words(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(WHITE_SPACE))) > 0)
    return F.coalesce(lines, F.array().cast("array<string>"))


def repeated_line_count(lines: Column) -> Column:
    """Lines equal to an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_word_count(found: Column) -> Column:
    """Words that lie in an eight-word window found twice or more in the text, the first included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _bind(placed, lambda s: F.zip_with(
            F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        starts = F.sort_array(F.array_distinct(F.flatten(twins)))
        # Add up what each window covers beyond the one before it.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct(
                (acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")),
            lambda acc: acc["n"])

    def of_twice(hashes: Column, words_each: int) -> Column:
        """Hashes of runs twice as long, from those of two runs side by side."""
        return _bind(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - words_each), F.slice(h, words_each + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes = F.transform(found, lambda word: F.xxhash64(word))
    for words_each in (1, 2, 4):
        hashes = of_twice(hashes, words_each)
    count = _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(F.size(found) > WINDOW, count).otherwise(F.lit(0))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all long).

    Input columns of these names stay, with an underscore behind their name.
    """
    for name in {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"} & set(docs.columns):
        docs = docs.withColumnRenamed(name, free_name(docs.columns, name))
    text, made = F.col(text_column), free_name(docs.columns, "counts")
    counts = _bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_word_count(w).cast("long").alias("n_repeat_words")))
    repeated = _bind(lines_with_words(text), repeated_line_count)
    return docs.withColumn(made, counts).select(
        *[F.col(c) for c in docs.columns], F.col(made)["n_words"].alias("n_words"), F.col(made)["word_chars"].alias("word_chars"),
        symbol_count(text).cast("long").alias("n_symbols"), repeated.cast("long").alias("n_dup_lines"),
        F.col(made)["n_repeat_words"].alias("n_repeat_words"))


def default_rules(text_column: str = "text") -> list[Rule]:
    """Rules for junk that shows in any language, over a text and its measures (see ``measure``)."""
    text, n_words = F.col(text_column), F.col("n_words")

    def times(mark: str) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit(mark)))) / len(mark)

    return [
        Rule("symbols", F.col("n_symbols") > 0.3 * n_words),
        Rule("shouting", times("!!") > 0.3 * n_words),
        Rule("word length", ~F.col("word_chars").between(2 * n_words, 25 * n_words)),
        Rule("repeated lines", F.col("n_dup_lines") > 0.5 * (times("\n") + 1)),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules by falling share of rejected sample rows per second of evaluation."""
    sample = sample.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shares = sample.agg(F.count(F.lit(1)), *[F.avg(F.coalesce(r.rejects, F.lit(False)).cast("double")) for r in rules]).first()
        worth = []
        for rule, share in zip(rules, shares[1:], strict=True):
            began = time.perf_counter()
            sample.select(rule.rejects.alias("r")).write.format("noop").mode("overwrite").save()
            worth.append((share or 0.0) / (time.perf_counter() - began))
    finally:
        sample.unpersist()
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])]


def some_rows(docs: DataFrame, rows: int = 2000) -> DataFrame:
    """About so many rows from all over a table."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed=7)


def cascade(docs: DataFrame, rules: list[Rule], sample: DataFrame, rejected_column: str = "rejected_by") -> DataFrame:
    """Adds the name of the first rule that rejects each document, null for documents to keep.

    ``sample`` has the columns that the rules read; it only sets their order.
    """
    first = F.lit(None).cast("string")
    for rule in reversed(order_rules(sample, rules)):
        first = F.when(rule.rejects, F.lit(rule.name)).otherwise(first)
    return docs.withColumn(rejected_column, first)
