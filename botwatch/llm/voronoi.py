"""Exact search for the highest inner products as a Voronoi kNN join.

One more component makes all stored vectors equally long, without changing any
inner product with a query. Then the highest inner product is the smallest
distance. Stored vectors and queries go to the cell of their nearest pivot.
Short summaries of the cells bound how far a cell's queries have to look, and
only vectors that may lie within that bound are sent to them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.components import kept
from botwatch.llm.vectors import best_rows, matrix, ranked, usable
from botwatch.sources.tables import read_table

PIVOTS = 64
GROUP_QUERIES = 2048
CHUNK_ROWS = 16384


def _cells(vectors: DataFrame, pivots: np.ndarray, length: float) -> DataFrame:
    """Add each vector's cell and its distance to the cell's pivot."""
    width = pivots.shape[1] - 1

    def run(batches):
        for batch in batches:
            own = matrix(batch["vector"], width)
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            extra = np.where(asks, 0.0, np.sqrt(np.maximum(length**2 - (own * own).sum(axis=1), 0)))
            own = np.column_stack([own, extra])
            square = (own * own).sum(axis=1)[:, None] - 2 * own @ pivots.T + (pivots * pivots).sum(axis=1)
            cell = square.argmin(axis=1)
            gap = np.linalg.norm(own - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(gap)],
                                             names=[*batch.schema.names, "cell", "gap"])
    return vectors.mapInArrow(run, vectors.withColumns({"cell": F.lit(0), "gap": F.lit(0.0)}).schema)


def highest_products(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest inner products of each query.

    ``vectors`` holds vec_id and vector, whole numbers; ``is_query`` picks the
    queries, which are compared with every row but their own. Ties go to the
    smaller vec_id. Rows without an id or vector take no part, of rows that
    share an id one counts, shorter vectors are filled up with zeros. Scores must
    fit into a long. The pivots are drawn from the rows by a hash of the id; they
    only steer the search and never change its result.
    """
    good = vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector")
    good = kept(good.groupBy("vec_id").agg(F.min("vector").alias("vector")))  # the bounds below count rows
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest, width, rows = good.agg(F.max(square), F.max(F.size("vector")), F.count("*")).first()
    if not rows:
        return good.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length = math.sqrt(longest)
    sample = matrix(good.orderBy(F.xxhash64("vec_id", F.lit(3))).limit(PIVOTS).select("vector").toArrow()["vector"], width)
    pivots = np.column_stack([sample, np.sqrt(np.maximum(length**2 - (sample * sample).sum(axis=1), 0))])
    stored = kept(_cells(good.withColumn("asks", F.lit(False)), pivots, length))
    asked = kept(_cells(good.where(is_query).withColumn("asks", F.lit(True)), pivots, length))

    # Summaries: for each cell its queries and their reach, and the k + 1 stored vectors nearest to the pivot.
    reach = {r["cell"]: (r["reach"], r["n"]) for r in asked.groupBy("cell").agg(F.max("gap").alias("reach"), F.count("*").alias("n")).collect()}
    if not reach:
        return good.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    nearest = _smallest_gaps(stored, k + 1)
    apart = np.linalg.norm(pivots[:, None] - pivots, axis=2)
    slack = 1e-6 * (length + 1)
    groups, filled = [[]], 0
    for cell in sorted(reach):
        if filled >= GROUP_QUERIES:
            groups.append([])
            filled = 0
        groups[-1].append(cell)
        filled += reach[cell][1]
    # For each group and stored cell, the gaps to the pivot between which a vector may be needed.
    needed = []
    for group, cells in enumerate(groups):
        for other in nearest:
            low, high = math.inf, -math.inf
            for cell in cells:
                radius = reach[cell][0]
                bounds = sorted(radius + apart[cell, c] + g for c, gaps in nearest.items() for g in gaps)
                bound = bounds[k] if len(bounds) > k else math.inf
                low = min(low, apart[cell, other] - radius - bound)
                high = max(high, apart[cell, other] + radius + bound)
            needed.append((group, other, float(low - slack), float(high + slack)))
    spark = good.sparkSession
    limits = F.broadcast(spark.createDataFrame(needed, "group int, _cell int, low double, high double"))
    chunks = max(1, math.ceil(rows / CHUNK_ROWS))
    place = F.array([F.lit(next(g for g, cells in enumerate(groups) if c in cells)) if c in reach else F.lit(0) for c in range(len(pivots))])
    right = (stored.join(limits, (F.col("cell") == F.col("_cell")) & F.col("gap").between(F.col("low"), F.col("high")))
             .select("vec_id", "vector", "group", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk")))
    left = asked.select("vec_id", "vector", F.element_at(place, F.col("cell") + 1).alias("group"),
                        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))

    def solve(asked: pa.Table, stored: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(asked) or not len(stored):
            return schema.empty_table()
        (query_ids, queries), (ids, data) = map(whole_rows, (asked, stored))
        exact = float(np.abs(queries).max()) * float(np.abs(data).max()) * width < 2**53
        found = []
        for start in range(0, len(query_ids), 256):
            q = slice(start, start + 256)
            # Doubles hold such sums exactly; larger ones are summed as long integers.
            scores = queries[q].astype(float) @ data.T.astype(float) if exact else queries[q] @ data.T
            own = query_ids[q][:, None] == ids
            least = -np.inf if exact else -np.iinfo(np.int64).max  # the smallest long has no negative
            scores[own] = least
            top = best_rows(scores, ids, k)
            best = np.take_along_axis(scores, top, axis=1)
            real = ~np.take_along_axis(own, top, axis=1)
            found.append((query_ids[q][np.nonzero(real)[0]], ids[top[real]], best[real].astype(np.int64)))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], schema=schema)

    def whole_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        return ids, matrix(table["vector"], width, np.int64)[first]

    matches = left.groupBy("group", "chunk").cogroup(right.groupBy("group", "chunk")).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    return ranked(matches, k)


def _smallest_gaps(stored: DataFrame, n: int) -> dict[int, list[float]]:
    """The ``n`` smallest distances to the pivot in each cell.

    Each task keeps ``n`` for each cell, so a full cell gathers no rows.
    """
    def run(batches):
        gaps: dict[int, np.ndarray] = {}
        for batch in batches:
            cell, gap = batch["cell"].to_numpy(), batch["gap"].to_numpy()
            for c in np.unique(cell):
                gaps[c] = np.sort(np.append(gaps.get(c, []), gap[cell == c]))[:n]
        yield pa.RecordBatch.from_arrays([pa.array([int(c) for c in gaps], pa.int32()), pa.array([g.tolist() for g in gaps.values()], pa.list_(pa.float64()))],
                                         names=["cell", "gaps"])
    parts = stored.select("cell", "gap").mapInArrow(run, "cell int, gaps array<double>")
    merged = parts.groupBy("cell").agg(F.slice(F.sort_array(F.flatten(F.collect_list("gaps"))), 1, n).alias("gaps"))
    return {r["cell"]: r["gaps"] for r in merged.collect()}


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding."""
    vectors = read_table(spark, base_dir, "embeddings").where(usable("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return highest_products(vectors, F.col("vec_id") % 100 == 0)
