"""Readers for the stored metric tables.

The store keeps three tables, as Parquet:

* ``metric_series`` — the series catalog, one row per series: id, name,
  description, unit, kind (``counter``/``gauge``/``histogram``), labels and,
  for histograms, the ascending bucket upper bounds.
* ``metric_values`` — counter and gauge samples ``(time, series_id, value,
  date)``; no key, repeated rows are legal.
* ``metric_histograms`` — histogram snapshots ``(time, series_id, sum,
  count, bucket_counts, date)``; counts are per bucket and running over time.

Labels, bounds and bucket counts may be stored as JSON text; the readers give
them their typed form (``map<string,string>``, ``array<double>``,
``array<bigint>``) and leave every other column as stored, so Parquet column
pruning and filter pushdown keep working.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from meterframe.functions.labels import LABEL_MAP

SERIES = "metric_series"
VALUES = "metric_values"
HISTOGRAMS = "metric_histograms"
REQUESTS = "export_requests"
PAYLOADS = "export_payloads"
MESSAGES = "point_messages"
DELETIONS = "series_deletions"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a table under a folder: ``<root>/<name>.parquet`` when it
    exists as such, else ``<root>/<name>``."""
    p = f"{root.rstrip('/')}/{name}.parquet"
    return p if path_exists(spark, p) else f"{root.rstrip('/')}/{name}"


def _typed(df: DataFrame, column: str, target: DataType, ddl: str) -> DataFrame:
    """Parse a JSON text column into its typed form; keep typed columns."""
    current = df.schema[column].dataType
    if isinstance(current, StringType):
        return df.withColumn(column, F.from_json(F.col(column), ddl))
    if type(current) is type(target):
        return df
    return df.withColumn(column, F.col(column).cast(ddl))


def series_frame(df: DataFrame) -> DataFrame:
    """Give a catalog frame its typed label map and bounds."""
    df = _typed(df, "labels", MapType(StringType(), StringType()), LABEL_MAP)
    if "explicit_bounds" in df.columns:
        df = _typed(df, "explicit_bounds", ArrayType(StringType()), "array<double>")
    return df


def histograms_frame(df: DataFrame) -> DataFrame:
    """Give a snapshot frame its typed bucket counts."""
    return _typed(df, "bucket_counts", ArrayType(StringType()), "array<bigint>")


def read_series(spark: SparkSession, root: str) -> DataFrame:
    return series_frame(spark.read.parquet(table_path(spark, root, SERIES)))


def read_values(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, VALUES))


def read_histograms(spark: SparkSession, root: str) -> DataFrame:
    return histograms_frame(spark.read.parquet(table_path(spark, root, HISTOGRAMS)))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, root, name))


@dataclass(frozen=True)
class MetricTables:
    """The three stored tables a query reads."""

    series: DataFrame
    values: DataFrame
    histograms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "MetricTables":
        return cls(read_series(spark, root), read_values(spark, root), read_histograms(spark, root))
