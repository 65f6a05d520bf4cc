"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Every row gets a global number, a keyed permutation maps the numbers onto
themselves, and shard and slot follow from the permuted number by division.
Anyone who knows a row's number, the row count and the seed can compute where
it went without reading the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.sources.tables import read_table

NUMBER_BUCKETS = 4096
ROUNDS = 4


def number_rows(df: DataFrame, order: list[str], buckets: int = NUMBER_BUCKETS) -> DataFrame:
    """Add ``row_number`` from 0 without gaps, the same on every run.

    Rows are dealt into hash buckets by the ``order`` columns and numbered
    inside their bucket; a prefix sum over the bucket counts gives each
    bucket's first number, so no task ever orders the whole table. Rows equal
    in all ``order`` columns take neighbouring numbers in no set order.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = F.broadcast(counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (keyed.withColumn("_inside", inside).join(first, "_bucket")
            .withColumn("row_number", F.col("_first") + F.col("_inside") - 1)
            .drop("_bucket", "_inside", "_first"))


def _permuted_once(df: DataFrame, number: str, side_a: int, side_b: int, seed: int) -> DataFrame:
    """Replace ``number`` by its image under the Feistel network on a x b cells."""
    df = df.withColumn("_l", F.floor(F.col(number) / F.lit(side_b)).cast("long"))
    df = df.withColumn("_r", F.col(number) - F.col("_l") * side_b)
    for k in range(ROUNDS):
        mine, other, side = ("_l", "_r", side_a) if k % 2 == 0 else ("_r", "_l", side_b)
        mixed = F.pmod(F.xxhash64(F.lit(seed), F.lit(k), F.col(other)), F.lit(side))
        df = df.withColumn(mine, F.pmod(F.col(mine) + mixed, F.lit(side)))
    return df.withColumn(number, F.col("_l") * side_b + F.col("_r")).drop("_l", "_r")


def permute_numbers(df: DataFrame, number: str, rows: int, seed: int) -> DataFrame:
    """Permute the numbers 0 to ``rows`` - 1 in column ``number``.

    The network works on the smallest near-square grid that holds all numbers.
    A number that lands outside the range walks on along its cycle until it is
    inside again. Fewer than sqrt(rows) + 1 cells lie outside, so the longest
    walk is measured on those cells first and applied to every row.
    """
    if rows <= 1:
        return df
    side_a = math.isqrt(rows - 1) + 1
    side_b = -(-rows // side_a)
    walking, steps = df.sparkSession.range(rows, side_a * side_b).toDF("_n"), 0
    while walking.limit(1).count():
        walking = _permuted_once(walking, "_n", side_a, side_b, seed).where(F.col("_n") >= rows)
        steps += 1
    df = _permuted_once(df, number, side_a, side_b, seed)
    for _ in range(steps):
        df = _permuted_once(df.withColumn("_from", F.col(number)), number, side_a, side_b, seed)
        df = df.withColumn(number, F.when(F.col("_from") < rows, F.col("_from")).otherwise(F.col(number))).drop("_from")
    return df


def shard_rows(df: DataFrame, order: list[str], shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Shard sizes differ by at most one row. ``order`` names the columns that fix
    a row's number; nulls are values like any other, and rows equal in all of
    them are interchangeable. An empty table stays empty. Columns named
    ``row_number``, ``shard`` or ``slot`` in ``df`` are replaced.
    """
    df = df.drop("row_number", "shard", "slot")
    permuted = permute_numbers(number_rows(df, order), "row_number", df.count(), seed)
    return (permuted.withColumn("shard", F.pmod("row_number", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("row_number") / F.lit(shards)).cast("long"))
            .drop("row_number"))


def utf8_size(text: str = "text") -> Column:
    """Bytes of the text's UTF-8 form, none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot out of eight shards of equal row counts.

    Only the id, the size and a checksum of each text are shuffled.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (utf8_size() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(docs, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
