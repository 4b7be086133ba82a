"""Nearest vectors by inner product, with vantage-point trees.

The vectors are dealt into shards of about ``SHARD`` rows, and a tree is built
over each.  A node picks a vantage point and splits its vectors at the median
distance to it; by the triangle inequality a query can skip a side that lies
beyond its current k-th best distance.  ``factor`` scales that distance: at 1
the search is exact, below 1 it skips more and may miss neighbours.

Inner products are no distances, so each vector gets one more component that
brings all to the same length, and queries are scaled to that length; then the
nearest vector is the one with the largest inner product.

Queries are dealt into blocks of about ``BLOCK`` rows, and each block meets each
shard in one task, which returns the k best of each query.  Memory per task is
bounded by the two sizes.

Vectors that are null, zero or hold null or non-finite components take no part,
and vectors only meet vectors of their own size.  Scores are computed in double
precision; ties go to the smaller id.  Ids are long and unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SHARD, BLOCK, LEAF = 8192, 4096, 256


def usable(vector: Column) -> Column:
    """The vector in double precision, or null if it can't be searched."""
    exact = vector.cast("array<double>")
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(exact, lambda x: x != 0), exact)


class VantageTree:
    """Search for the ``k`` largest inner products among rows of ``vectors``; ``bound`` is at least their longest length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bound: float, k: int, factor: float):
        order = np.argsort(ids)
        self.ids, self.vectors, self.k, self.factor = ids[order], vectors[order], k, factor
        self._bound = bound
        rest = np.sqrt(np.maximum(bound**2 - (self.vectors**2).sum(1), 0))
        self._level = np.column_stack([self.vectors, rest])
        self._random = np.random.default_rng(3)
        self._root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = self._level[self._random.choice(rows)]
        distance = np.sqrt(((self._level[rows] - point) ** 2).sum(1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        inner, outer = order[:half], order[half:]  # split by rank, so equal vectors can't make a side empty
        return point, distance[inner[-1]], distance[outer[0]], self._build(rows[inner]), self._build(rows[outer])

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, id and score of each result."""
        lengths = np.sqrt((queries**2).sum(1))
        self._own, self._queries, self._lengths = query_ids, queries, lengths
        self._scaled = np.column_stack([queries * (self._bound / lengths)[:, None], np.zeros(len(queries))])
        self._best = np.full((len(queries), self.k), -np.inf)
        self._found = np.full((len(queries), self.k), -1)
        self._visit(self._root, np.arange(len(queries)))
        query, column = np.nonzero(self._found >= 0)
        row = self._found[query, column]
        return query, self.ids[row], (queries[query] * self.vectors[row]).sum(1)

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Distance within which a vector would still enter each query's results."""
        worst = self._best[active, -1] * self._bound / self._lengths[active]
        return np.sqrt(np.maximum(2 * self._bound**2 - 2 * worst, 0)) * self.factor + 1e-9 * self._bound

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            self._scan(node, active)
            return
        point, inner_edge, outer_edge, inner, outer = node
        distance = np.sqrt(((self._scaled[active] - point) ** 2).sum(1))
        near = distance <= (inner_edge + outer_edge) / 2
        self._visit(inner, active[near])
        self._visit(outer, active[~near])
        self._visit(outer, active[near & (outer_edge - distance <= self._reach(active))])
        self._visit(inner, active[~near & (distance - inner_edge <= self._reach(active))])

    def _scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        rows = np.sort(rows)
        # Sums can differ in the last bits by where a row stands; rounding keeps equal vectors equal.
        unit = self._bound * self._lengths[active][:, None]
        scores = np.round(self._queries[active] @ self.vectors[rows].T / unit, 12) * unit
        scores[self.ids[rows] == self._own[active][:, None]] = -np.inf
        better = scores >= self._best[active, -1][:, None]
        better &= scores > -np.inf
        query, column = np.nonzero(better)
        touched = np.unique(query)
        line = np.concatenate([query, np.repeat(touched, self.k)])
        score = np.concatenate([scores[query, column], self._best[active[touched]].ravel()])
        found = np.concatenate([rows[column], self._found[active[touched]].ravel()])
        order = np.lexsort((found, -score, line))
        line = line[order]
        rank = np.arange(len(line)) - np.searchsorted(line, line)
        order, line, rank = order[rank < self.k], line[rank < self.k], rank[rank < self.k]
        self._best[active[line], rank] = score[order]
        self._found[active[line], rank] = found[order]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, factor: float = 1.0, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the found row's id and ``score`` for the ``k`` nearest of each query.  A row with
    the query's own id isn't found."""
    def prepared(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("id"), usable(F.col(vector_column)).alias("v")).where(
            "id is not null and v is not null").withColumn("size", F.size("v"))

    points, asked = prepared(vectors), prepared(queries)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows, bound = points.agg(F.count(F.lit(1)), F.max(length)).first()
    shards, blocks = -(-rows // SHARD) or 1, -(-asked.count() // BLOCK) or 1
    bound = (bound or 1.0) * (1 + 1e-9)

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))).groupBy("size", "shard", "block")

    result = StructType([StructField("query_id", LongType()), StructField("id", LongType()), StructField("score", DoubleType())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        return ids, table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

    def search(questions: pa.Table, shard: pa.Table) -> pa.Table:
        if not questions.num_rows or not shard.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], result.names)
        ids, asked = matrix(questions)
        query, found, score = VantageTree(*matrix(shard), bound, k, factor).search(ids, asked)
        return pa.table([pa.array(ids[query]), pa.array(found), pa.array(score)], result.names)

    found = dealt(asked, "block", blocks, "shard", shards).cogroup(dealt(points, "shard", shards, "block", blocks)).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
