"""Approximate nearest neighbours by cosine with vantage-point trees.

The vectors are dealt into shards, and each shard gets a tree: every node
splits its vectors by their distance to a vantage point. A search goes to the
side of the split where the query lies. The other side can only hold something
nearer if the split is closer to the query than its worst match so far; this
test is relaxed by a factor, which skips more of the tree. Factor one is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.vectors import matrix, ranked, usable
from botwatch.sources.tables import read_table

SHARD_ROWS = 16384
QUERY_ROWS = 8192
LEAF_ROWS = 256


class VantageTree:
    """A tree over unit vectors; ``ids`` must ascend."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray):
        self.ids, self.unit = ids, unit
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) > LEAF_ROWS:
            centre = self.unit[rows[len(rows) // 2]]
            gap = np.linalg.norm(self.unit[rows] - centre, axis=1)
            middle = float(np.median(gap))
            inside = gap <= middle
            if 0 < inside.sum() < len(rows):
                return centre, middle, self._build(rows[inside]), self._build(rows[~inside])
        return rows  # a leaf, also when all its vectors are equally far away

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of ``k`` matches for each unit query; minus infinity marks a missing one."""
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, np.int64)

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, tuple):
                centre, middle, inside, outside = node
                gap = np.linalg.norm(queries[q] - centre, axis=1)
                within = gap <= middle
                for side, other, here in ((inside, outside, within), (outside, inside, ~within)):
                    visit(side, q[here])
                    reach = np.sqrt(np.maximum(2 - 2 * best[q[here], -1], 0))
                    visit(other, q[here][np.abs(gap[here] - middle) * factor <= reach + 1e-12])
                return
            # Rounded, so that equal vectors tie wherever they stand in the product.
            cosine = np.round(queries[q] @ self.unit[node].T, 12)
            cosine[query_ids[q][:, None] == self.ids[node]] = -np.inf
            scores = np.hstack([best[q], cosine])
            ids = np.hstack([found[q], np.broadcast_to(self.ids[node], cosine.shape)])
            top = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)

        visit(self.root, np.arange(len(queries)))
        return found, best


def nearest(vectors: DataFrame, is_query, k: int = 5, factor: float = 2.0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for each query.

    ``vectors`` holds vec_id and embedding; ``is_query`` is the condition that
    picks the queries, which are compared with every row but their own. Score is
    the cosine in double precision, ties go to the smaller vec_id. Vectors that
    are null, zero or hold null or non-finite components take no part, nor do
    rows without an id; of rows that share an id one counts. Shorter vectors are
    filled up with zeros. Without usable vectors there are no rows.

    Shards hold about 16,384 vectors and query blocks about 8,192, and every
    block meets every shard, so no task holds more than one of each.
    """
    good = vectors.where(usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    good = good.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = good.where(is_query)
    rows, width = good.agg(F.count("*"), F.max(F.size("embedding"))).first()
    shards, blocks = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(queries.count() / QUERY_ROWS))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", every(shards).alias("shard"), place(blocks).alias("block"))
    right = good.select("*", place(shards).alias("shard"), every(blocks).alias("block"))

    def unit_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        raw = matrix(table["embedding"], width)[first]
        scaled = raw / np.abs(raw).max(axis=1, keepdims=True)  # no overflow in the squares
        return ids, scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(asked) or not len(stored):
            return schema.empty_table()
        query_ids, queries = unit_rows(asked)
        ids, unit = unit_rows(stored)
        found, best = VantageTree(ids, unit).search(query_ids, queries, k, factor)
        q, rank = np.nonzero(best > -np.inf)
        near = np.searchsorted(ids, found[q, rank])
        score = (queries[q] * unit[near]).sum(axis=1)
        return pa.table([pa.array(query_ids[q]), pa.array(ids[near]), pa.array(score)], schema=schema)

    matches = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    return ranked(matches, k)


def neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
