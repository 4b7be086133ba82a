"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterframe.session import new_workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a written table: computed once, and safe from lost executors.  Its size is known, so later joins can
    choose to broadcast it."""
    folder = new_workspace(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
