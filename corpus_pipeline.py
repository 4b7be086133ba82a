"""From raw documents to training sequences, in five stages.

Each stage reads what its predecessor wrote.  A stage takes the session, the
documents and the folder of the raw tables; all but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.llm import language, line_dedup, near_duplicates, packing, surrogates
from meterframe.llm.queries import documents, held_out, vocabulary
from meterframe.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages."""
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(~language.predict(spark, F.col("text"), model)["rejected"])


def with_new_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that an earlier document has are deleted; documents that had no others go."""
    cut = line_dedup.remove_common_lines(docs)
    untouched = F.col(cut.columns[-1]) == 0
    return with_new_length(cut.where(untouched | F.col("text").rlike(r"[^ \t-\r]")).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, the document with the smallest id stays."""
    others = near_duplicates.near_duplicates(docs).where("group_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data are replaced by surrogates."""
    key = spark.conf.get("spark.meterframe.surrogateKey", "surrogate key")
    return with_new_length(surrogates.replace_personal_data(docs, key).select(*docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("common lines", without_common_lines),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared checkpoint folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
