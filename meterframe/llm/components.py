"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it is connected to) for every id on an edge (columns ``a`` and ``b``).

    Each pass first links every node's larger neighbours to the smallest id around it, then its smaller ones, until each
    component is a star.  The number of passes grows with the logarithm of a component's size.  Each pass is written to
    the shared folder, so a lost executor costs at most one pass.
    """

    def hook(pairs: DataFrame) -> DataFrame:
        """Link each ``a`` and all its ``b`` to the smallest of them."""
        low = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        return pairs.join(stored(low, "lowest-neighbours"), "a")  # written, so that the join can split a hub's pairs

    def mark(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "edges")
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hook(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        found = hook(large)
        small = found.select(F.col("b").alias("a"), F.col("low").alias("b")).union(found.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
