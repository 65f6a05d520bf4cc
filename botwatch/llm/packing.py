"""Pack tokenized documents into fixed windows by concatenating and cutting.

All documents form one long run of token ids. The first pass tokenizes each
partition, notes where in its partition every document starts, and stores the
ids. A prefix sum over the partitions' totals turns these into global
positions, and the second pass cuts at every multiple of the window length.
Only the last sequence needs padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.words import text_bytes
from botwatch.session import new_run_folder
from botwatch.sources.tables import read_table

CACHED_WORDS = 1_200_000
#: A full stop or comma that ends a word of ASCII letters or digits.
STOP = re.compile(rb"[.,](?=[ \n])(?<=[A-Za-z0-9][.,])")
OUT_BYTES = 16 << 20

#: Token ids (little-endian 32-bit) of words met by this Python process, by tokenizer.
_seen: dict[int, dict[bytes, bytes]] = {}


class WordTokenizer:
    """Token ids of texts, word by word, for tokenizers that drop white space.

    Such a tokenizer never joins anything across white space, nor a letter and
    a full stop or comma behind it, so each distinct piece is encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = _seen.setdefault(hash(definition), {})

    def _split(self, text: bytes) -> list[bytes]:
        """Pieces of the text that are encoded alike alone and in place.

        The tokenizer reads everything in lower case, so A-Z may be lowered
        first, except where a combining mark follows or a special token stands.
        """
        if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
            text = text.lower()
        return STOP.sub(rb" \g<0>", text).split()

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known.clear()
        new = list(words.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, encoded))

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        out = []
        for start in range(0, len(texts), 256):
            split = [self._split(t) for t in texts[start:start + 256]]
            words = set().union(*split)
            if words.difference(self.known):
                self._learn(words)
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize every row of ``docs`` (doc_id, text) once and store the result.

    Columns: doc_id, part, part_start (ids before it in its partition),
    doc_tokens and ids (binary, with ``end_id`` behind the text's ids).
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = WordTokenizer(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                ids = [x + end for x in tokenizer.ids(text_bytes(rows["text"]))]
                n = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                starts = start + np.cumsum(n) - n
                start += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.full(len(n), part)), pa.array(starts), pa.array(n), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "part_start", "doc_tokens", "ids"])

    folder = new_run_folder(spark, "tokens")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(run, "doc_id long, part long, part_start long, doc_tokens long, ids binary")
     .write.mode("overwrite").option("compression", "zstd").parquet(folder))
    return spark.read.parquet(folder)


def packed_pieces(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces that fill the sequences, one row each.

    Columns: doc_id, start (ids of its document before it), length, doc_tokens,
    sequence_id, offset (position in the sequence) and ids. A document that
    crosses a boundary has a piece on either side. Null and empty texts are
    documents of one id, the end; repeated rows and null doc_ids are packed like
    any other row. An empty table gives no pieces.
    """
    tokens = token_table(docs, tokenizer_file, end_id)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the input.
    firsts = F.broadcast(totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    placed = tokens.join(firsts, "part").withColumn("at", F.col("first") + F.col("part_start"))
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / F.lit(window))
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / F.lit(window)), last)))
    start = F.greatest(F.lit(0), F.col("sequence_id") * window - F.col("at"))
    stop = F.least("doc_tokens", (F.col("sequence_id") + 1) * window - F.col("at"))
    return cut.select(
        "doc_id", start.alias("start"), (stop - start).alias("length"), "doc_tokens", "sequence_id",
        (F.col("at") + start - F.col("sequence_id") * window).alias("offset"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048, with a checksum of each piece."""
    return piece_digests(read_table(spark, base_dir, "documents"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """Packed pieces of ``docs`` with a checksum in place of the ids.

    Uses the word-level tokenizer in the folder that TOKENIZER_DIR names.
    """
    pieces = packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
