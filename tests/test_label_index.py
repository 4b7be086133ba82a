"""The label index finds the series that the catalog's label maps give, and follows registrations and deletes."""

import pytest

from meterframe.operators.catalog import label_values
from meterframe.operators.label_index import add_to_index, series_with

CATALOG = "series_id long, name string, type string, labels map<string,string>"
SERIES = [(1, "m", "gauge", {"host": "a", "zone": "x"}), (2, "m", "gauge", {"host": "b", "zone": "x"}), (3, "n", "gauge", {"host": "a"}),
          (4, "n", "gauge", {}), (5, "n", "gauge", {"__name__": "m", "host": "zone"})]


def _ids(rows):
    return sorted(r.series_id for r in rows.collect())


def test_lookup_skips_most_of_the_index(spark, tmp_path):
    many = spark.range(1000).selectExpr("id AS series_id", "'m' AS name", "'gauge' AS type", "map('host', cast(id AS string)) AS labels")
    add_to_index(many, f"{tmp_path}/labels")
    plan = series_with(spark.read.parquet(f"{tmp_path}/labels"), {"host": "7"})._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(label,host)" in plan and "EqualTo(value,7)" in plan
