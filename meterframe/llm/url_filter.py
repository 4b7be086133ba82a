"""URL rules looked up in a cascade of Bloom filters.

A rule allows or blocks a host with all its subdomains, from one directory of
the path down.  Its key is the host and the directory, as in ``example.com/en/``.
A URL can only match keys made of the ends of its host and the directories of
its path.  The keys of all URLs are the complete set of questions that will ever
be asked, so a short cascade answers them without a mistake:

1. a Bloom filter of the listed keys,
2. one of the URLs' keys that the first takes for listed though they are not,
3. one of the listed keys that the second takes for such, and so on in turns,
   until a filter makes no mistake.

A key is listed if the first filter that does not hold it is an even one.  The
URLs themselves are neither joined nor shuffled: the filters are part of the
query.  Their size follows the number of rules, and grows with the corpus only by
its logarithm.

Only Spark's own functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.llm.columns import free_name
from meterframe.llm.storage import stored

BLOCK = 32768  # bits that Spark's bitmap functions put into one value
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """A set of texts that may hold a few more than were put in."""

    bits: bytes
    size: int
    hashes: int
    seed: int

    @staticmethod
    def of(keys: DataFrame, n: int, error: float, seed: int, max_bytes: int) -> BloomFilter:
        """The filter of ``n`` different rows of ``key``, wrong about a share of ``error`` of all others."""
        size = max(64, ceil(n * log(1 / error) / log(2) ** 2))
        if size > 8 * max_bytes:
            raise ValueError(f"a filter of {n} keys needs {size // 8} bytes; raise max_bytes if tasks have the memory")
        hashes = max(1, round(log2(1 / error)))
        places = keys.select(F.explode(F.sequence(F.lit(1), F.lit(hashes))).alias("i"), "key").select(
            _place(F.col("key"), F.col("i"), seed, size).alias("place"))
        blocks = places.groupBy(F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.bitmap_construct_agg(F.col("place") % BLOCK).alias("bits")).collect()
        bits = bytearray(ceil(size / BLOCK) * BLOCK // 8)
        for row in blocks:
            bits[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = row.bits
        return BloomFilter(bytes(bits[: size // 8 + 1]), size, hashes, seed)

    def holds(self, key: Column) -> Column:
        def is_set(i: Column) -> Column:
            place = _place(key, i, self.seed, self.size)
            byte = F.substring(F.lit(self.bits), (place / 8).cast("int") + 1, F.lit(1))
            return F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), (place % 8).cast("int")) == 1

        return F.forall(F.sequence(F.lit(1), F.lit(self.hashes)), is_set)


def _place(key: Column, i: Column, seed: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), i, key), F.lit(size))


@dataclass(frozen=True)
class Cascade:
    """Exact membership of all keys that it was built for."""

    filters: list[BloomFilter]

    def holds(self, key: Column) -> Column:
        found = F.lit(len(self.filters) % 2 == 1)
        for number, bloom in reversed(list(enumerate(self.filters, 1))):
            found = F.when(bloom.holds(key), found).otherwise(F.lit(number % 2 == 0))
        return found


def build_cascade(listed: DataFrame, universe: DataFrame, asked: int, max_bytes: int = 64 << 20) -> Cascade:
    """The cascade that tells rows of ``key`` in ``listed`` from all others in ``universe``.

    ``universe`` may repeat keys; ``asked`` is about its number of rows, and sets the first filter's size so that it
    takes about as many keys for listed as are.
    """
    inside = stored(listed.where("key is not null").distinct(), "listed-keys")
    n = inside.count()
    if not n:
        return Cascade([])
    filters = [BloomFilter.of(inside, n, min(0.5, n / max(asked, 1)), 1, max_bytes)]
    # Keys that pass the first filter are few, so only these are compared with the list.
    wrong = universe.where(filters[0].holds(F.col("key"))).distinct().join(inside, "key", "left_anti")
    outside = stored(wrong, "keys-taken-for-listed")
    while m := outside.count():
        filters.append(BloomFilter.of(outside, m, 0.5, len(filters) + 1, max_bytes))
        inside, outside = outside, stored(inside.where(filters[-1].holds(F.col("key"))), "keys-of-the-next-filter")
    return Cascade(filters)


def split_url(url: Column) -> Column:
    """``host`` and ``path`` of a URL, without query and fragment; both empty if it is null or has no ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    return F.struct(
        F.translate(host, UPPER, LOWER).alias("host"),
        F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0).alias("path"))


def keys_of(host: Column, path: Column, labels: int, directories: int) -> Column:
    """Keys of all rules that can fit, given the most labels of a rule's host and the most directories of its path."""
    names, parts = F.split(host, r"\."), F.split(path, "/")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                       lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."))
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(directories))),
                         lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(ends, lambda end: F.transform(starts, lambda start: F.concat(end, start))))
    return F.when((host != "") & path.startswith("/"), keys).otherwise(F.array().cast("array<string>"))


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", max_bytes: int = 64 << 20) -> DataFrame:
    """The input with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    ``rules`` has a ``key`` (a host and a directory that ends with ``/``) and a ``verdict``, ``allow`` or ``block``.  The
    longest key that fits decides, of equally long ones the last in order; a key with both verdicts blocks.  A URL on
    neither list is allowed and has no rule, as are null URLs and those without a host.  An input column with the name
    of a new one stays; the new one gets underscores behind its name.
    """
    rules = stored(rules.where(r"key rlike '\\A[^/]+/(.*/)?\\z'").groupBy("key").agg(
        F.max(F.col("verdict") == "block").alias("blocks")), "url-rules")
    labels, directories = rules.agg(
        F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\."))), F.max(F.size(F.split("key", "/")) - 1)).first()
    host, path, rule, verdict = (free_name(pages.columns, name) for name in ("host", "path", "rule", "verdict"))
    parts = free_name(pages.columns, "parts")
    split = pages.withColumn(parts, split_url(F.col(url_column)))
    keys = keys_of(F.col(parts)["host"], F.col(parts)["path"], labels or 1, directories or 1)
    asked = split.select(F.explode(keys).alias("key"))
    most = pages.count() * (labels or 1) * (directories or 1)
    listed = build_cascade(rules.select("key"), asked, most, max_bytes)
    # The second cascade is only asked about listed keys.
    blocked = build_cascade(rules.where("blocks").select("key"), rules.select("key"), rules.count(), max_bytes)
    longest = F.array_max(F.transform(F.filter(keys, listed.holds), lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))["key"]
    found = split.withColumn(rule, longest)
    return found.select(
        *pages.columns, F.col(parts)["host"].alias(host), F.col(parts)["path"].alias(path), rule,
        F.when(F.col(rule).isNotNull() & blocked.holds(F.col(rule)), "block").otherwise("allow").alias(verdict))
