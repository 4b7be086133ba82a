"""The operators applied to whole tables of documents and embeddings.

Each function takes the session and the folder that holds the tables.
Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meterframe.llm import (
    byte_bpe,
    language,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    substring_dedup,
    surrogates,
    token_count,
    url_filter,
    vector_search,
    whitening,
)

#: Hosts and directories whose pages are wanted or not.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(data: Column) -> Column:
    return F.sha2(data, 256)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the minimum rules and then the cascade."""
    docs = documents(spark, folder).select("doc_id", "text")
    too_short, repetitive = F.col("n_words") < 20, 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    judged = quality.cascade(
        quality.measure(docs), quality.default_rules(), sample=quality.measure(quality.some_rows(docs)))
    return judged.withColumn("base_failed", too_short | repetitive).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that models don't learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the labelled documents that are not held out."""
    docs = documents(spark, folder)
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = language.predict(spark, F.col("text"), model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = documents(spark, folder).select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    decoded = docs.withColumn("decoded", byte_bpe.decode(spark, F.col("ids"), ranks))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    text = F.col("text")
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count.token_count(spark, text, vocabulary("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "surrogate key") -> DataFrame:
    """Every document with its personal data replaced by surrogates.  Keep the real key secret."""
    return surrogates.replace_personal_data(documents(spark, folder), key)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has."""
    return line_dedup.remove_common_lines(documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many were removed as parts of repeated passages, and a digest of the rest."""
    return substring_dedup.remove_repeated(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and its number of links."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return url_filter.judge(pages, spark.createDataFrame(URL_RULES, "key string, verdict string")).drop("url")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The leading 32 whitened components of every vector, of entries rounded down to 64ths.

    ``deviation`` is the squared distance from the mean times the squared number of vectors, null beyond 64 bits.
    """
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    rounded = whitening.of_usual_length(vectors, "embedding").select("vec_id", F.transform(
        "embedding", lambda c: F.floor(64 * c).cast("double") + 1_000_000).alias("x"))
    rows, model = whitening.fitted(rounded, "x")
    n, sums = model.n, model.sums.astype(np.int64)

    @F.arrow_udf(LongType())
    def deviation(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), len(sums))
        distance = n * x - sums
        too_large = (distance.astype(float) ** 2).sum(axis=1) > 9e18
        return pa.array((distance**2).sum(axis=1), mask=too_large)

    return whitening.whiten(rows, model, "x").select(
        "vec_id", deviation("x").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit((model.variances / model.total_variance).tolist() if model.n and len(model.variances) else [0.0]), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
