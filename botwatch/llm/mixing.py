"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Every document of a source is
expected ``target / source size`` times; the running sum of these expectations,
shifted by one random offset per source, emits a document once for each whole
number it crosses. Documents are summed in order of size, so every stretch of
similar sizes is sampled evenly and the words taken stay near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.components import kept
from botwatch.sources.tables import read_table

SALTS = 64
DRAWS = 16


def word_count(text: str = "text") -> Column:
    """Number of words (runs of anything but ASCII white space), 0 for null."""
    squeezed = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.translate(squeezed, " \t\n\u000b\f\r", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size).

    ``weights`` repeat over the sources in code point order, null last. The
    targets add up to ``share`` of all sizes; none exceeds ``most`` times its
    source, and what it would have had above that goes to the others by weight.
    That is one common level times the weight, cut at the limit: sources reach
    their limit in order of limit / weight, so running sums give the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1)
    limits = sizes.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    full_before = F.coalesce(F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    # With the first k sources full, (budget - their limits) / weight left rises until the k that is right and falls after it.
    highest = limits.select("source", "_w", "_limit", ((budget - full_before) / weight_left).alias("_level"))
    level = F.max("_level").over(everything)
    return highest.select(F.col("source").alias("_source"), F.least("_limit", level * F.col("_w")).alias("target"))


def sampled_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0, seed: int = 11) -> DataFrame:
    """Copies of each document in the mix.

    Takes doc_id, source and size; adds source_size, target and copies. Running
    sums are split so that no task orders a whole source: documents are counted
    per (source, size class, hash bucket), a prefix sum over these counts gives
    each bucket's start, and ranks are taken inside the buckets. There are at
    most 64 size classes per doubling and 64 buckets each, whatever the input.

    Of 16 random offsets a source uses the one that takes it nearest to its
    target, which matters for sources of a few dozen documents.

    A source without words takes none. Null sources are one source, null ids
    and repeated rows are documents like any other; an empty table gives none.
    """
    octave = F.floor(F.log2(F.greatest("size", F.lit(1)).cast("double")) * 64).cast("int")
    docs = kept(docs).withColumn("_class", octave).withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).cast("int"))
    bucket = ["source", "_class", "_bucket"]
    counts = docs.groupBy(*bucket).agg(F.count("*").alias("_n"), F.sum("size").alias("_words"))
    sizes = counts.groupBy("source").agg(F.sum("_words").alias("source_size"))
    in_source = Window.partitionBy("source").orderBy("_class", "_bucket")
    starts = counts.select(F.col("source").alias("_source"), F.col("_class").alias("_c"), F.col("_bucket").alias("_b"),
                           (F.sum("_n").over(in_source) - F.col("_n")).alias("_start"))
    targets = source_targets(sizes, weights, share, most).join(
        sizes.withColumnRenamed("source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    ranked = docs.withColumn("_rank", F.row_number().over(Window.partitionBy(*bucket).orderBy("size", "doc_id")))
    placed = ranked.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_c"))
                         & (F.col("_bucket") == F.col("_b"))).drop("_source", "_c", "_b")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    upto = F.col("_start") + F.col("_rank")
    placed = kept(placed.select(*docs.columns, "source_size", "target", expected.alias("_expected"), upto.alias("_upto")))

    def crossed(offset: Column) -> Column:
        return (F.floor(offset + F.col("_expected") * F.col("_upto")) - F.floor(offset + F.col("_expected") * (F.col("_upto") - 1))).cast("int")

    def offset(draw: int) -> Column:
        """A multiple of 2**-20 strictly between 0 and 1: whole expectations never round across a boundary."""
        return (F.pmod(F.xxhash64("source", F.lit(seed), F.lit(draw)), F.lit(2**20 - 1)) + 1) / F.lit(float(2**20))

    misses = placed.groupBy("source").agg(*[
        F.abs(F.sum(F.col("size") * crossed(offset(k))) - F.first("target")).alias(f"m{k}") for k in range(DRAWS)])
    nearest = F.array_min(F.array(*[F.struct(F.col(f"m{k}").alias("miss"), offset(k).alias("offset")) for k in range(DRAWS)]))
    drawn = misses.select(F.col("source").alias("_source"), nearest["offset"].alias("_offset"))
    return (placed.join(drawn, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", crossed(F.col("_offset")))
            .drop("_class", "_bucket", "_expected", "_upto", "_source", "_offset"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    return sampled_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, which may be never.

    Only id, source and size take part in the sampling; the texts are joined to
    the result once. Rows that share a doc_id are taken equally often.
    """
    copies = sampled_copies(docs.select("doc_id", "source", word_count().alias("size")))
    taken = copies.groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0").withColumnRenamed("doc_id", "_doc")
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)
