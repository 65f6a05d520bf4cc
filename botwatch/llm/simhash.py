"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint holds, bit by bit, the majority of the hashes
of its word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

Codes are cut into ``max_bits + shared`` blocks. Two codes within ``max_bits``
agree on at least ``shared`` whole blocks, so each choice of that many blocks gives
a sharding, and every link lies inside one shard of some sharding. Each shard is
searched with a BK-tree. One shared block makes the fewest copies of a code; more
are used only where there are so many codes that trees would get too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.bktree import linked_groups
from botwatch.llm.components import connected_components, kept
from botwatch.llm.words import shingle_hashes, text_bytes
from botwatch.sources.tables import read_table

SHARD_CODES = 8192
USUAL_CODES = 1024
BATCH_CODES = 200_000


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """Each bit is set if it is set in over half of the shingle hashes; 0 without words."""
    hashes = shingle_hashes(words, shingle_words)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, code) of every row, from the whole text with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.lower().split(), shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes.view(np.int64))], names=["doc_id", "code"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long")


def shared_blocks(n_codes: int, max_bits: int) -> int:
    """The fewest blocks to share that leave a usual shard at most 1024 codes."""
    shared = 1
    while n_codes > USUAL_CODES << 64 * shared // (max_bits + shared) and max_bits + shared < 16:
        shared += 1
    return shared


def shard_keys(code: str, max_bits: int, shared: int) -> list:
    """One shard key for each choice of ``shared`` of the code's blocks."""
    n = max_bits + shared
    cuts = [64 * i // n for i in range(n + 1)]
    block = [F.shiftrightunsigned(code, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    return [F.xxhash64(F.lit(i), *[block[k] for k in chosen]) for i, chosen in enumerate(combinations(range(n), shared))]


def _shard_links(max_bits: int):
    """Links (u, v) from each code to the first code of its group, shard by shard."""
    def links(table: pa.Table) -> pa.RecordBatch:
        code = table["code"].to_numpy()
        shard = np.stack([table[c].to_numpy() for c in ("key", "i", "j")])
        tree = np.cumsum(np.r_[False, (shard[:, 1:] != shard[:, :-1]).any(axis=0)])
        first = linked_groups(code.view(np.uint64), tree, max_bits)
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[first][linked])], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            if len(rest) < BATCH_CODES:
                continue
            last = np.stack([rest[c].to_numpy() for c in ("key", "i", "j")])
            whole = int(np.flatnonzero((last != last[:, -1:]).any(axis=0))[-1]) + 1 if (last != last[:, -1:]).any() else 0
            if whole:  # the last shard may go on in the next batch
                yield links(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None and len(rest):
            yield links(rest)
    return run


def code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Enough links (u, v) between distinct ``codes`` to connect every group.

    A shard of more than 8192 codes is cut into pieces, and each two pieces are
    searched together, so no link is lost and no task holds more than two.
    """
    keys = shard_keys("code", max_bits, shared_blocks(codes.count(), max_bits))
    keyed = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    large = (keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_CODES)
             .select(F.col("key").alias("_key"), F.ceil(F.col("n") / SHARD_CODES).cast("int").alias("pieces")))
    cut = keyed.join(large, F.col("key") == F.col("_key"), "left").drop("_key")
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    others = F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != F.col("own")))
    pairs = (cut.withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", F.explode(others))
             .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "code"))
    return (pairs.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(_shard_links(max_bits), "u long, v long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, code, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, itself included. Texts without words share the
    code 0 and are linked like any other; null texts have no words. Rows without
    a doc_id get their group's smallest doc_id, null if the group has none.
    Repeated rows stay, in one group. An empty table gives no rows.
    """
    coded = kept(fingerprints(docs, shingle_words))
    codes = coded.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(code_links(codes.select("code"), max_bits))
    rooted = codes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_code = kept(rooted.join(smallest, "root").select(F.col("code").alias("_code"), "component_id"))
    return coded.join(by_code, F.col("code") == F.col("_code")).drop("_code")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row for each group: a row with the group's smallest doc_id.

    Rows that repeat that doc_id are one document, and one of them stays. Rows
    without a doc_id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    left = docs.where(F.col("doc_id").isNotNull()).join(dropped, "doc_id", "left_anti")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0)))
    once = left.select("*", first.alias("_copy")).where("_copy = 1").drop("_copy")
    return once.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
