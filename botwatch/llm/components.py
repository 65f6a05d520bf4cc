"""Connected components of a graph held as a table of edges.

Alternates two steps until the edges stop changing: every node's larger
neighbours are linked to its smallest neighbour, then its smaller ones are.
Each component ends as a star around its smallest node. Every round is written
to the shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.session import checkpoint_root


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage in the shared folder."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each u, link every neighbour v to the smallest of u's neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.withColumnRenamed("u", "_u"), F.col("u") == F.col("_u")).select("u", "v", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), component being the
    smallest node it is linked to. Self-links are ignored; no edges, no rows."""
    edges = kept(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = _to_smallest(large)
        linked = small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = kept(linked.select("e.*").where("u <> v").distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
