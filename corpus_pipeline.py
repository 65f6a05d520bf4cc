"""From raw documents to packed training sequences, stage by stage.

Each stage gets the rows that the one before it kept and returns them with the
same columns; the last returns the packed pieces. Results between stages are
Parquet tables in the shared checkpoint folder, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import mixing, packing, repeats, simhash, toxicity
from botwatch.session import new_run_folder
from botwatch.sources.tables import read_table


def _with_rest(docs: DataFrame) -> DataFrame:
    """doc_id, text and everything else in one column, out of the way of added names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_rest"))


def _original(docs: DataFrame, columns: list[str], **changed) -> DataFrame:
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return docs.select([own.get(c, F.col("_rest")[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scored below one half by a model learnt from the labelled ones."""
    weights = toxicity.fitted_weights(docs, read_table(spark, base_dir, "labels"))
    scored = toxicity.score(_with_rest(docs), weights)
    return _original(scored.where("score < 0.5"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_bits=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages of 20 or more words that appear earlier.

    Texts without such passages stay as they are, white space included.
    """
    cut = repeats.without_repeats(_with_rest(docs), length=20)
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(F.col("_rest")["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return _original(cut, docs.columns, **new)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of at most 2048 tokens and their places in the training sequences."""
    return packing.piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = new_run_folder(spark, name)
        stage(spark, docs, base_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, base_dir)
