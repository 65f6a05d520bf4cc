"""Remove passages that repeat earlier text, by seeding and extending.

A passage is repeated if ``length`` consecutive words of it also start
somewhere earlier. Anchors are short word runs picked by winnowing: every
window of ``length`` words holds one, and equal windows hold the same one.
Documents are joined on their anchors; only around an anchor that occurs twice
can there be a repeat. From there the match is extended to both sides, window
by window, and every window but the first of its kind is repeated. Windows that
overlap join into maximal repeated passages.

Within a batch of documents all but the first copy of a window are known to be
repeats at once. So each batch sends one row for each anchor and window,
however often it occurs, and no key gathers more rows than there are batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from botwatch.llm.words import shingle_hashes, text_bytes
from botwatch.sources.tables import read_table

ANCHOR_WORDS = 4
WHOLE = -1


def anchored_windows(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The winnowed anchors of a text: hash, first window, and number of windows.

    A window of ``length`` words belongs to the word run in it whose hash is
    least, the first of equals. Neighbouring windows mostly share their anchor.
    """
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = shingle_hashes(words, min(ANCHOR_WORDS, length))
    width, done = len(hashes) - (len(words) - length), 1
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    while done < width:  # the least of ever more neighbours
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = least & np.uint64(0xFFFFFFFF)
    first = _runs(place)
    return hashes[place[first]], first, np.diff(np.append(first, len(place)))


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1]]) if len(sorted_values) else np.empty(0, np.int64)


def _anchor_rows(length: int):
    """Each anchor of a batch once, with the documents and places where it stands.

    The same place of equal texts is one origin; ``several`` marks anchors with more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            found = [anchored_windows(t.split(), length) for t in texts]
            sizes = [len(x[0]) for x in found]
            if not sum(sizes):
                continue
            anchor, first, n = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(anchor, kind="stable")
            anchor, place = anchor[order], (first * (length + 1) + n)[order]
            doc = np.repeat(batch["doc_id"].to_numpy(), sizes)[order]
            text = np.repeat(np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts)), sizes)[order]
            origin = text + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            starts = _runs(anchor)
            origin, other = np.minimum.reduceat(origin, starts), np.maximum.reduceat(origin, starts)
            cuts = pa.array(np.append(starts, len(anchor)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[starts].view(np.int64)), pa.array(origin.view(np.int64)), pa.array(origin != other), *(pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (doc, place))],
                names=["anchor", "origin", "several", "docs", "places"])
    return run


def _window_rows(length: int):
    """First windows of the batch (window, check, doc_id, start), and known repeats (doc_id, later)."""
    schema = pa.schema([("window", pa.int64()), ("check", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("later", pa.list_(pa.int32()))])

    def hashed(text: bytes, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start and two hashes of every window at the given places."""
        first, n = np.divmod(np.sort(places), length + 1)
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        words = text.split()
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts, ends, joined = np.append(0, ends[:-1] + 1)[at], ends[at + length - 1], b" ".join(words)
        slices = list(map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist())))
        return at, np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(at)), np.fromiter(map(crc32, slices), np.uint32, len(at))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["doc_id"]))
            docs = batch["doc_id"].to_numpy()
            found = [hashed(t, p.values.to_numpy()) for t, p in zip(text_bytes(batch["text"]), batch["places"])]
            if not found:
                continue
            start, window, check = (np.concatenate(x) for x in zip(*found))
            doc = np.repeat(docs, [len(x[0]) for x in found])
            order = np.argsort(window, kind="stable")  # equal windows stay in order of document and place
            window, check, doc, start = window[order], check[order], doc[order], start[order]
            same = np.r_[False, (window[1:] == window[:-1]) & (check[1:] == check[:-1])]
            # Copies of one place (a repeated row) are no repeats of each other.
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
            later = same & ((doc != doc[first]) | (start != start[first]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(window[~same].view(np.int64)), pa.array(check[~same].view(np.int32)), pa.array(doc[~same]),
                 pa.array(start[~same], pa.int32()), pa.nulls(int((~same).sum()), schema.field("later").type)], schema=schema)
            order = np.argsort(doc[later], kind="stable")
            doc, start = doc[later][order], start[later][order]
            at = _runs(doc)
            lists = pa.ListArray.from_arrays(pa.array(np.append(at, len(doc)), pa.int32()), pa.array(start, pa.int32()))
            none = pa.nulls(len(at), pa.int32())
            # Spread by document: these rows take no part in the search for first windows.
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), none, pa.array(doc[at]), none, lists], schema=schema)
    return run


def repeated_starts(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, starts): the word positions at which a repeated window starts.

    Later copies of a whole text repeat all of it and have the one entry -1.
    They take no part in the search, since the first copy stands for them.

    No doc_id of ``docs`` may be null.
    """
    same_text = Window.partitionBy(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    copies = (docs.select("doc_id", F.min("doc_id").over(same_text).alias("first")).where("doc_id > first")
              .select("doc_id", F.array(F.lit(WHOLE)).alias("starts")))
    anchors = docs.select("doc_id", "text").mapInArrow(
        _anchor_rows(length), "anchor long, origin long, several boolean, docs array<long>, places array<long>")
    everywhere = Window.partitionBy("anchor")
    shared = F.max("several").over(everywhere) | (F.min("origin").over(everywhere) != F.max("origin").over(everywhere))
    seeds = (anchors.withColumn("shared", shared).where("shared")
             .select(F.explode(F.arrays_zip("docs", "places")).alias("at"))
             .groupBy(F.col("at.docs").alias("_doc")).agg(F.collect_list("at.places").alias("places")))
    seeds = seeds.join(copies, F.col("_doc") == F.col("doc_id"), "left_anti")
    # All columns go along, so that this join and the last one read the same shuffled documents.
    windows = docs.join(seeds, F.col("doc_id") == F.col("_doc")).mapInArrow(
        _window_rows(length), "window long, check int, doc_id long, start int, later array<int>")
    place = F.struct("doc_id", "start")
    first = F.min(F.when(F.col("later").isNull(), place)).over(Window.partitionBy("window", "check"))
    repeats = windows.withColumn("first", first).where(F.col("later").isNotNull() | (place > F.col("first")))
    found = repeats.select("doc_id", F.coalesce("later", F.array("start")).alias("starts"))
    return found.union(copies).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Add kept_text, n_words and n_removed to ``docs`` (doc_id, a long, and text).

    A word goes if a window of ``length`` words that covers it also starts
    earlier: in a document with a smaller doc_id, or further ahead in its own.
    What is left is joined by single spaces. Texts of fewer words stay, null
    texts become empty. Rows that share a doc_id are one place and do not
    repeat each other; rows without a doc_id stay whole. Columns with the added
    names are replaced, others stay.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts in zip(text_bytes(batch["text"]), batch["starts"]):
                words = text.split()
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    if at[0] == WHOLE:
                        at = np.arange(len(words) - length + 1)
                    change[at] += 1
                    change[at + length] -= 1
                    keep = np.cumsum(change[:-1]) == 0
                    left = [w for w, k in zip(words, keep.tolist()) if k]
                else:
                    left = words
                kept.append(b" ".join(left))
                total.append(len(words))
                removed.append(len(words) - len(left))
            names = [n for n in batch.schema.names if n != "starts"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=[*names, "kept_text", "n_words", "n_removed"])

    added = docs.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")})
    placed = docs.where(F.col("doc_id").isNotNull())
    starts = repeated_starts(placed, length).withColumnRenamed("doc_id", "_doc")
    joined = placed.join(starts, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    rest = docs.where(F.col("doc_id").isNull()).withColumn("starts", F.lit(None).cast("array<int>"))
    return joined.union(rest).mapInArrow(run, added.schema)


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
