"""The whole pipeline over a small corpus."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_end_in_sequences(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    own = {name: F.lit(5) for name in ("lines_deleted", "n_replaced", "gone", "new", "row", "_found")}
    first = docs.where("length(text) > 400 and lang = 'en'").orderBy("doc_id").first()
    copy = spark.createDataFrame([first.asDict() | {"doc_id": 10**9}], docs.schema)
    docs.unionByName(copy).withColumns(own).write.parquet(f"{tmp_path}/documents.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, str(tmp_path))
        assert kept.columns == left.columns and kept.select(*own).distinct().collect() == [(5,) * 6]
        kept.write.parquet(f"{tmp_path}/{stage.__name__}")
        left = spark.read.parquet(f"{tmp_path}/{stage.__name__}")
    ids = {r.doc_id for r in left.collect()}
    assert first.doc_id in ids and 10**9 not in ids and len(ids) > 100
    pieces = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    found = pieces.collect()
    assert {r.doc_id for r in found} == ids and all(r.n == r["all"] for r in found)
