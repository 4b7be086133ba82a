"""Fact tables are clustered by series, and queries on few series make use of it."""

from pyspark.sql import functions as F

from meterframe.operators.selection import NAMED_IDS, restrict_to


def test_few_ids_reach_the_scan_and_many_are_joined(spark, tmp_path):
    spark.range(1000).select(F.col("id").alias("series_id")).write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    few, many = spark.createDataFrame([(7,), (9,), (7,), (-1,)], "series_id long"), spark.range(NAMED_IDS + 5).toDF("series_id")
    named = restrict_to(facts, few)
    assert "PushedFilters: [In(series_id, [-1,7,9])]" in named._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.series_id for r in named.collect()) == [7, 9]
    assert restrict_to(facts, many).count() == NAMED_IDS + 5
    assert restrict_to(facts, few.where("false")).count() == 0
