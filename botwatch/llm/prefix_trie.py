"""The tree of shared beginnings of conversations that are put together from parts.

Each rebuilt conversation is the head of one stored conversation and the rest of
another. Its texts are never put together. A run of turns has a fingerprint, the
sum of each turn's hash times a power of an odd number for its place, modulo
2^64. Fingerprints of runs compose: the second one is moved by the length of the
first and added. So those of all beginnings of a rebuilt conversation follow
from two stored running sums and a shift.

Beginnings with equal fingerprints are one node of the tree. Two fingerprints of
64 bits are kept, and every beginning also refers to its last turn by the digest
of role and text, which all members of a node must share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.session import materialize
from botwatch.sources.tables import read_table

#: Odd numbers whose powers weigh the places of turns, one for each fingerprint.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Exponents wrap here, as the order of every odd number modulo 2^64 divides it.
ORDER = 1 << 62
#: Depths summed together, and ids joined into one text, before the next step.
DEPTHS_AT_ONCE = 512
IDS_AT_ONCE = 1000
NODE = ["depth", "a", "b", "content"]


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each of the exponents, which may be negative, modulo 2^64."""
    left = (exponents % ORDER).astype(np.uint64)
    out, square = np.ones(len(left), np.uint64), base
    while left.any():
        out = np.where(left & np.uint64(1), out * np.uint64(square), out)
        square, left = square * square % 2**64, left >> np.uint64(1)
    return out


def composed(base: int):
    """A column function: ``first + base^shift * (until - since)`` modulo 2^64, all as signed longs."""
    @F.pandas_udf("long")
    def compose(first: pd.Series, shift: pd.Series, until: pd.Series, since: pd.Series) -> pd.Series:
        one, end, start = (np.ascontiguousarray(x.to_numpy(np.int64)).view(np.uint64) for x in (first, until, since))
        return pd.Series((one + powers(base, shift.to_numpy(np.int64)) * (end - start)).view(np.int64))
    return compose


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted turns of each conversation within the task, with running fingerprints."""
    part, last, place, sums = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * len(BASES)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch["conv_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(conv)]))
        if conv[0] != last:
            place, sums = 0, [np.uint64(0)] * len(BASES)
        at = np.arange(1, len(conv) + 1) - starts[run] + np.where(run == 0, place, 0)
        hashes = np.frombuffer(b"".join(batch["content"].to_pylist()), "<u8").reshape(len(conv), -1)
        columns = []
        for k, base in enumerate(BASES):
            total = np.cumsum(hashes[:, k] * powers(base, at))
            before = np.r_[np.uint64(0), total][starts]
            columns.append(total - before[run] + np.where(run == 0, sums[k], np.uint64(0)))
        last, place, sums = conv[-1], int(at[-1]), [c[-1] for c in columns]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(conv), part)), batch["conv_id"], pa.array(at), *(pa.array(c.view(np.int64)) for c in columns), batch["content"], batch["n_words"]],
            names=["part", "conv_id", "place", "a", "b", "content", "n_words"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) in order: conv_id, place
    from 1, a and b (fingerprints of the conversation up to there), content and n_words.

    Turns are sorted over all tasks, so a long conversation may lie in several.
    Those, fewer than there are tasks, are put together from their parts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    n_words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")
    order = ["conv_id", "turn", "content"]
    own = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turn", content.alias("content"), n_words.alias("n_words"))
    placed = materialize(own.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _running, "part long, conv_id long, place long, a long, b long, content binary, n_words long"), "numbered_turns")
    ends = placed.groupBy("conv_id", "part").agg(F.max("place").alias("n"), F.max_by("a", "place").alias("a"), F.max_by("b", "place").alias("b"))
    split = ends.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "n", "a", "b"))).alias("parts")).where(F.size("parts") > 1)
    before = []
    for conv_id, parts in split.collect():  # no more parts than two for each task
        n, sums = 0, [0, 0]
        for part in parts:
            before.append((part["part"], conv_id, n, *[s - 2**64 if s >= 2**63 else s for s in sums]))
            sums = [(s + pow(base, n, 2**64) * x) % 2**64 for s, base, x in zip(sums, BASES, part[2:])]
            n += part["n"]
    if not before:
        return placed.drop("part")
    before = turns.sparkSession.createDataFrame(before, "part long, conv_id long, n long, a0 long, b0 long")
    whole = placed.join(F.broadcast(before), ["part", "conv_id"], "left").fillna(0, ["n", "a0", "b0"])
    zero = F.lit(0).cast("long")
    return whole.select("conv_id", (F.col("place") + F.col("n")).alias("place"), composed(BASES[0])("a0", "n", "a", zero).alias("a"),
                        composed(BASES[1])("b0", "n", "b", zero).alias("b"), "content", "n_words")


def rebuilt_beginnings(turns: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every beginning of every rebuilt conversation but the empty one.

    ``turns`` are numbered turns; ``plan`` (conv_id, head_id, head_turns) says that
    conv_id gets the first head_turns turns of head_id in place of its own.
    Columns: conv_id, length (its turns), and depth, a, b, content and n_words of the beginning.
    """
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("n"))
    info = (plan.join(sizes.withColumnRenamed("n", "own"), "conv_id", "left")
            .join(sizes.select(F.col("conv_id").alias("head_id"), F.col("n").alias("of_head")), "head_id", "left").fillna(0, ["own", "of_head"])
            .withColumn("head", F.least("head_turns", "of_head"))
            .withColumn("length", F.col("head") + F.greatest(F.lit(0), F.col("own") - F.col("head_turns"))))
    cut = turns.select("conv_id", F.col("place").alias("head_turns"), F.col("a").alias("cut_a"), F.col("b").alias("cut_b"))
    head = turns.select(F.col("conv_id").alias("head_id"), F.col("place").alias("head"), F.col("a").alias("head_a"), F.col("b").alias("head_b"))
    shift = F.col("head") - F.col("head_turns")
    moved = info.join(cut, ["conv_id", "head_turns"], "left").join(head, ["head_id", "head"], "left").fillna(0, ["cut_a", "cut_b", "head_a", "head_b"])
    rest = turns.join(moved, "conv_id").where(F.col("place") > F.col("head_turns")).select(
        "conv_id", "length", (F.col("place") + shift).alias("depth"), composed(BASES[0])("head_a", shift, "a", "cut_a").alias("a"),
        composed(BASES[1])("head_b", shift, "b", "cut_b").alias("b"), "content", "n_words")
    first = turns.withColumnRenamed("conv_id", "head_id").join(info.drop("own", "of_head"), "head_id").where(F.col("place") <= F.col("head"))
    return first.select("conv_id", "length", F.col("place").alias("depth"), "a", "b", "content", "n_words").union(rest), info.select("conv_id", "length")


def _summed_to_the_end(rows: DataFrame, values: list[str]) -> DataFrame:
    """Replace each value by its sum over this and all deeper beginnings of the conversation."""
    block = F.floor(F.col("depth") / F.lit(DEPTHS_AT_ONCE))
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy("conv_id", "_block").orderBy(F.desc("depth"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    blocks = blocks.select("conv_id", "_block", *[F.coalesce(F.sum(f"_{v}").over(deeper), F.lit(0)).alias(f"_{v}") for v in values])
    summed = rows.withColumns({v: F.sum(v).over(inside) for v in values}).join(blocks, ["conv_id", "_block"])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_block", *[f"_{v}" for v in values])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node_id, depth, conv_id) to texts of up to ``IDS_AT_ONCE`` ids of one node."""
    for batch in batches:
        node, depth, conv = (batch[c].to_numpy() for c in ("node_id", "depth", "conv_id"))
        new = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (depth[1:] != depth[:-1])]) if len(node) else []
        cuts = [at for start, stop in zip(new, np.r_[new[1:], len(node)].astype(int)) for at in range(start, stop, IDS_AT_ONCE)] if len(node) else []
        ids = pc.cast(batch["conv_id"], pa.string()).to_pylist()
        texts = [",".join(ids[start:stop]) for start, stop in zip(cuts, [*cuts[1:], len(node)])]
        yield pa.RecordBatch.from_arrays([pa.array(x[cuts] if len(node) else x) for x in (node, depth, conv)] + [pa.array(texts, pa.string())],
                                         names=["node_id", "depth", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted texts, read one after another."""
    def row(node, digest):
        return pa.RecordBatch.from_pydict({"node_id": [node[0]], "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})
    current, digest = None, None
    for batch in batches:
        done = []
        for node_id, depth, ids in zip(*(batch[c].to_pylist() for c in ("node_id", "depth", "ids"))):
            if (node_id, depth) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append(row(current, digest))
            current, digest = (node_id, depth), hashlib.sha256(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if current:
        yield row(current, digest)


def ends_digest(ends: DataFrame) -> DataFrame:
    """For each node (node_id, depth) the SHA-256 of the conv_ids in ``ends``, in order and joined by commas.

    The ids are sorted and joined over all tasks first, so a node where many
    conversations end leaves few rows to the task that hashes them.
    """
    order = ["node_id", "depth", "conv_id"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "node_id long, depth long, first long, ids string")
    by_node = texts.repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "first")
    return by_node.mapInArrow(_hashed_ids, "node_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The tree of all beginnings of the conversations that ``plan`` rebuilds.

    ``turns`` has conv_id, turn, role and text; turns are in order of ``turn``,
    null first, and equal ones in order of their digest. Null roles and texts are
    empty; rows without a conv_id are left out; a repeated row is a turn said twice.
    ``plan`` has one row (conv_id, head_id, head_turns) for each conversation.

    One row for each node: conv_id (its smallest member) and depth, which name it;
    parent_conv_id; n_convs, n_children, n_leaves; saved_tokens (words that members
    share with another one, over the subtree); ends_sha256 (the members that end
    there). The root has depth 0. No conversations make no tree.
    """
    beginnings, lengths = rebuilt_beginnings(numbered_turns(turns), plan)
    beginnings, lengths = materialize(beginnings, "beginnings"), materialize(lengths, "lengths")
    ending = F.count_if(F.col("depth") == F.col("length")).alias("n_ends")
    nodes = beginnings.groupBy(*NODE).agg(F.min("conv_id").alias("node_id"), F.count(F.lit(1)).alias("n_convs"), ending)
    members = beginnings.join(nodes, NODE).select("conv_id", "length", "depth", "node_id", "n_convs", "n_ends", "n_words")
    zero = F.lit(0).cast("long")
    root = lengths.agg(F.min("conv_id"), F.count(F.lit(1)), F.count_if(F.col("length") == 0)).first()
    at_root = lengths.select("conv_id", "length", zero, *[F.lit(x).cast("long") for x in root], zero)
    members = members.union(at_root)
    # Each node counts once, in the conversation that names it, and so in all nodes above it.
    first = F.col("conv_id") == F.col("node_id")
    members = materialize(members.select(
        "conv_id", "length", "depth", "node_id",
        F.when(first, (F.col("n_convs") - 1) * F.col("n_words")).otherwise(0).alias("saved_tokens"),
        F.when(first & (F.col("n_ends") == F.col("n_convs")), 1).otherwise(0).cast("long").alias("n_leaves")), "members")
    totals = _summed_to_the_end(members.drop("length"), ["saved_tokens", "n_leaves"]).groupBy("node_id", "depth").agg(
        F.count(F.lit(1)).alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = members.select(F.col("conv_id").alias("node_id"), (F.col("depth") + 1).alias("depth"), F.col("node_id").alias("parent_conv_id"))
    tree = totals.join(above, ["node_id", "depth"], "left")
    children = (members.where(first & (F.col("depth") > 0)).select("node_id", "depth").join(above, ["node_id", "depth"])
                .groupBy(F.col("parent_conv_id").alias("node_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children")))
    ends = ends_digest(members.where(F.col("depth") == F.col("length")))
    out = tree.join(children, ["node_id", "depth"], "left").join(ends, ["node_id", "depth"], "left")
    return out.select(F.col("node_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                      "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_heads(turns: DataFrame, group: int = 20, most_turns: int = 3) -> DataFrame:
    """A plan in which each conversation starts like the first of its ``group`` of
    neighbouring ids, for 0 to ``most_turns`` turns, as the checksum of its id says."""
    conv = F.col("conv_id")
    ids = turns.where(conv.isNotNull()).select(conv.cast("long").alias("conv_id")).distinct()
    return ids.select("conv_id", (conv - F.pmod(conv, F.lit(group))).alias("head_id"),
                      F.pmod(F.crc32(conv.cast("string").cast("binary")), F.lit(most_turns + 1)).alias("head_turns"))


def conversation_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """What conversations that start alike would save if their common turns were read once."""
    turns = read_table(spark, base_dir, "conversations")
    return prefix_trie(turns, shared_heads(turns))
