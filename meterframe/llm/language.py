"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams (one to three characters, hashed
into a fixed number of places; everything but letters counts as one space),
weighted by inverse document frequency and scaled to length 1.  Labelled texts
of a language are clustered, so that each of its registers has a centroid.  A
text gets the language whose centroid has the highest cosine to it.  If it is
farther from that centroid than nearly all texts of the language are at its
length, it is marked as rejected: it is in none of the languages.

The model is fitted on a sample of at most ``per_language`` different labelled
texts of each language; the texts become vectors on the executors.  Null texts and texts
without a letter get ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

PLACES = 1 << 13
UNDETERMINED = "und"
TEXT_SLICE = 1 << 20  # characters of one text turned into n-grams at a time
TEXTS_AT_ONCE = 256
LEAST_SHARE = 0.04  # of a language's texts that a cluster has
LENGTHS = np.arange(4, 14)  # powers of two of the numbers of different n-grams for which limits are set
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray:
    """How often the text has the n-grams of each place.  Texts without letters give zeros."""
    counts = np.zeros(PLACES, np.float32)
    for at in range(0, len(text or ""), TEXT_SLICE):
        codes = np.frombuffer(text[at : at + TEXT_SLICE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _LETTERS[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, np.uint32(32))
        codes = codes[letter | np.append(True, letter[:-1])]
        codes = np.pad(codes, 1, constant_values=32)
        grams = codes * np.uint32(0x9E3779B1)
        counts += np.bincount(grams[codes != 32] >> np.uint32(19), minlength=PLACES)
        for n in (1, 2):
            grams = (grams[:-1] ^ codes[n:]) * np.uint32(0x85EBCA6B)
            counts += np.bincount(grams >> np.uint32(19), minlength=PLACES)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row each, length 1
    weights: np.ndarray  # inverse document frequency of each place
    least: np.ndarray  # lowest cosine that each centroid accepts, one column for each of LENGTHS

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.sqrt(counts) * self.weights)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is too far from the nearest centroid, for each text."""
        counts = np.stack([ngram_counts(t) for t in texts])
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0.0, 1.0).astype(np.float64)
        none = ~counts.any(1)
        languages = [UNDETERMINED if n else self.languages[b] for n, b in zip(none, best, strict=True)]
        return languages, np.where(none, 0.0, score), none | (score < self.limits(best, counts))

    def limits(self, centroid: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Lowest cosine accepted by the centroid of each text, between those of the lengths around its own."""
        at = np.interp(_length(counts), LENGTHS, np.arange(len(LENGTHS)))
        low, high = np.floor(at).astype(int), np.ceil(at).astype(int)
        return self.least[centroid, low] + (at - low) * (self.least[centroid, high] - self.least[centroid, low])


def _length(counts: np.ndarray) -> np.ndarray:
    """Power of two of the number of different n-grams: a word repeated many times says no more than once."""
    return np.log2(np.maximum((counts > 0).sum(1), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-12)


def _cluster(rows: np.ndarray, clusters: int) -> np.ndarray:
    """Centroids of length 1, by k-means on cosine from starting points far from each other.

    Clusters of a few texts are left out: these are mostly texts with a wrong label.
    """
    picked = [0]
    for _ in range(min(clusters, len(rows)) - 1):
        picked.append(int((rows @ rows[picked].T).max(1).argmin()))
    centroids = rows[picked]
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(1)
        centroids = _unit(np.stack([rows[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centroids)]))
    sizes = np.bincount((rows @ centroids.T).argmax(1), minlength=len(centroids))
    return centroids[sizes >= min(LEAST_SHARE * len(rows), sizes.max())]


def _shortened(counts: np.ndarray, length: float, rng: np.random.Generator) -> np.ndarray:
    """The n-grams of texts as if they had only so many: each is kept with the same probability."""
    kept, (row, place) = np.zeros_like(counts), counts.nonzero()
    kept[row, place] = rng.binomial(counts[row, place].astype(np.int64), np.minimum(1.0, length / counts.sum(1))[row])
    return kept


def learn(counts: np.ndarray, names: np.ndarray, clusters: int, slack: float, quantile: float) -> LanguageModel:
    """The model of texts with these n-gram counts and languages."""
    rng = np.random.default_rng(7)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    languages, centroids, least = [], [], []
    for lang in sorted(set(names.tolist())):
        own = counts[(names == lang) & counts.any(1)]
        if len(own):
            found = _cluster(_unit(np.sqrt(own) * weights), clusters)
            bands, cosines = [], []
            for n in LENGTHS:
                shorter = _shortened(own, 2.0**n, rng)
                bands.append(_length(shorter).round())
                cosines.append((_unit(np.sqrt(shorter) * weights) @ found.T).max(1))
            bands, cosines = np.concatenate(bands), np.concatenate(cosines)
            known = np.unique(bands)
            limits = np.interp(LENGTHS, known, [slack * float(np.quantile(cosines[bands == b], quantile)) for b in known])
            languages += [lang] * len(found)
            centroids.append(found)
            least += [limits] * len(found)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), weights, np.array(least))


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 400,
        clusters: int = 4, slack: float = 0.7, quantile: float = 0.02) -> LanguageModel:
    """Learn from rows whose text and language are not null.

    A centroid accepts cosines down to ``slack`` times the ``quantile`` of those that texts of its language have at the
    same length; the sampled texts are shortened to find them.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text", F.lit(11)))
    sizes = {lang: n for lang, n in rows.groupBy("lang").agg(F.approx_count_distinct("hash")).collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.zeros((1, PLACES), np.float32), np.ones(PLACES, np.float32), np.ones((1, len(LENGTHS))))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (1.5 * per_language + 50) / max(n, 1)))])
    picked = F.pmod("hash", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40)
    different = rows.where(picked).dropDuplicates(["lang", "hash"])
    order = Window.partitionBy("lang").orderBy(F.pmod("hash", F.lit(1 << 40)), "hash")
    bounded = different.withColumn("number", F.row_number().over(order)).where(F.col("number") <= per_language)

    @F.arrow_udf(BinaryType())
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(ngram_counts(t.as_py()), 65535).astype("<u2").tobytes() for t in texts], pa.binary())

    sample = bounded.select("lang", counted("text").alias("counts")).toArrow().sort_by("lang")
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), "<u2").reshape(-1, PLACES).astype(np.float32)
    return learn(counts, np.array(sample["lang"].to_pylist()), clusters, slack, quantile)


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` (string), ``score`` (cosine, 0 to 1) and ``rejected`` (boolean) for each text."""
    shared = spark.sparkContext.broadcast(model)
    result = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])

    @F.arrow_udf(result)
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [shared.value.predict(batch.slice(i, TEXTS_AT_ONCE).to_pylist()) for i in range(0, len(batch), TEXTS_AT_ONCE)]
            yield pa.StructArray.from_arrays(
                [pa.array([x for part in found for x in part[0]], pa.string()),
                 pa.array(np.concatenate([part[1] for part in found])) if found else pa.array([], pa.float64()),
                 pa.array(np.concatenate([part[2] for part in found])) if found else pa.array([], pa.bool_())],
                ["lang", "score", "rejected"])

    return predicted(text)
