"""Align the tokens of two tokenizers over the same texts.

A byte-level tokenizer (A) and a piece tokenizer (B) cut each text in different
places. Both cover the same bytes, a space and the text, so their tokens are
laid out by byte offset. For every token start an as-of merge, keyed by
document, finds the token of the other side that covers it. The matches of both
directions together are all pairs of tokens that overlap: the links. Where
tokens of both sides end at the same byte, a group of tokens ends.

How often two token ids are linked in the whole corpus tells which A token is
the usual counterpart of a B token, as needed to carry embeddings or
probabilities from one vocabulary to the other.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.parts import bounded_parts
from botwatch.session import materialize
from botwatch.sources.tables import read_table

#: How the byte-level tokenizer splits a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text aligned at a time, in characters; a longer text is aligned alone.
SLICE_CHARS = 500_000
#: Characters of words whose ids a Python process keeps, about 40 bytes each.
CACHED_CHARS = 3_000_000
#: Spaces at an end of the text or beside other white space.
ODD_SPACES = re.compile(r"\A | \Z|  |\s \s")
#: Linked id pairs held by an executor at a time, about 40 bytes each.
PAIRS_AT_ONCE = 4_000_000
COMMA, BAR, SEMICOLON, LINE_END = range(4)
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"

_loaded: dict[int, TokenizerPair] = {}


class TokenizerPair:
    """Both tokenizers and the bytes of their tokens, built once in each Python process."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(by_bytes.values()) + 1)
        for token, rank in by_bytes.items():
            self.a_bytes[rank] = token
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        if len(self.a_bytes) > 1 << 16 or len(self.b_bytes) > 1 << 15:
            raise ValueError("links hold A ids under 65,536 and B ids under 32,768")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{end}" for i in range(most) for end in (",", "|", ";", "\n")]

        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Encode words as one text in which a space stands before each of them."""
        whole = " ".join(["", *words])
        a, b = self.a.encode_ordinary(whole), self.b.encode(words, num_threads=1)
        of_b = list(chain.from_iterable(b))
        in_bytes = whole.encode()
        if any(b"".join(map(known.__getitem__, x)) != in_bytes for known, x in ((self.a_bytes, a), (self.b_bytes, of_b))):
            if len(words) > 1:  # some of them are not given back: find them
                self._learn(words[::2])
                self._learn(words[1::2])
            else:
                self.known[words[0]] = None
            return
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a_cuts = np.searchsorted(np.cumsum(self.a_sizes[a]), ends) + 1
        sides = []
        for ids, cuts in ((a, a_cuts), (of_b, np.cumsum(list(map(len, b))))):
            packed, cuts = np.array(ids, "<u2").tobytes(), (cuts * 2).tolist()
            sides.append(map(packed.__getitem__, map(slice, [0, *cuts], cuts)))
        self.known.update(zip(words, zip(*sides)))

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Each text's ids of both sides as little-endian 16-bit numbers; none where a
        side's tokens do not give back the text.

        Both tokenizers start a new token at a single space between two words, so
        each distinct word is encoded once. Texts with other spacing are encoded whole.
        """
        split = [[] if not t else [t] if ODD_SPACES.search(t) else t.split(" ") for t in texts]
        if self.held > CACHED_CHARS:
            self.known.clear()
            self.held = 0
        new = set().union(*split).difference(self.known)
        self.held += sum(map(len, new))
        plain = [w for w in new if w == w.strip()]
        if plain:
            self._learn(plain)
        for word in new.difference(plain):
            self._learn([word])
        a, b = [], []
        for pieces in split:
            ids = list(map(self.known.__getitem__, pieces))
            if None in ids:
                ids = []
            a.append(b"".join([x for x, _ in ids]))
            b.append(b"".join([x for _, x in ids]))
        return a, b


def _side(ids: list[bytes], sizes: np.ndarray, name: str) -> pd.DataFrame:
    """One side's tokens in order: document, id, and first and last byte (exclusive) over all texts."""
    token = np.frombuffer(b"".join(ids), "<u2").astype(np.int64)
    end = np.cumsum(sizes[token])
    start = end - sizes[token]
    doc = np.repeat(np.arange(len(ids)), [len(x) // 2 for x in ids])
    return pd.DataFrame({"doc": doc, "start": start, name: token, f"{name}_start": start, f"{name}_end": end})


def _align(doc_ids: pa.Array, texts: list[str | None], pair: TokenizerPair) -> pa.RecordBatch:
    a_ids, b_ids = pair.encode(texts)
    a, b = _side(a_ids, pair.a_sizes, "a"), _side(b_ids, pair.b_sizes, "b")
    # Each token start with the token of the other side that covers it.
    over_a = pd.merge_asof(a[["doc", "start", "a"]], b[["doc", "start", "b"]], on="start", by="doc")
    over_b = pd.merge_asof(b[["doc", "start", "b"]], a[["doc", "start", "a", "a_start"]], on="start", by="doc")
    over_b = over_b[over_b["a_start"] != over_b["start"]]  # equal starts are linked already
    links, doc = (np.concatenate([x, y]) for x, y in (
        (over_a["b"].to_numpy() << 16 | over_a["a"].to_numpy(), over_b["b"].to_numpy() << 16 | over_b["a"].to_numpy()),
        (over_a["doc"].to_numpy(), over_b["doc"].to_numpy())))
    links = links[np.argsort(doc, kind="stable")].astype(np.int32)
    n_links = np.bincount(doc, minlength=len(texts))

    # Groups end where tokens of both sides end; their ids are written A|B;A|B.
    a_end, b_end = a["a_end"].to_numpy(), b["b_end"].to_numpy()
    cuts = np.intersect1d(a_end, b_end, assume_unique=True)
    a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
    a_before = np.cumsum(np.bincount(a_group, minlength=len(cuts)))
    b_before = np.cumsum(np.bincount(b_group, minlength=len(cuts)))
    b_before = np.r_[0, b_before[:-1]] if len(cuts) else b_before
    last = np.zeros(len(b), bool)
    n_a, n_b = ([len(x) // 2 for x in ids] for ids in (a_ids, b_ids))
    last[np.cumsum(n_b, dtype=np.int64)[np.array(n_b) > 0] - 1] = True
    written = np.empty(len(a) + len(b), np.int64)
    a_closes, b_closes = a_end == cuts[a_group], b_end == cuts[b_group]
    written[np.arange(len(a)) + b_before[a_group]] = a["a"].to_numpy() * 4 + np.where(a_closes, BAR, COMMA)
    written[np.arange(len(b)) + a_before[b_group]] = b["b"].to_numpy() * 4 + np.where(last, LINE_END, np.where(b_closes, SEMICOLON, COMMA))
    lines = iter("".join(map(pair.written.__getitem__, written.tolist())).splitlines())
    groups = [next(lines) if ids else "" for ids in a_ids]
    n_groups = np.bincount(b["doc"].to_numpy()[b_closes], minlength=len(texts))
    counts = [pa.array(n, pa.int64()) for n in (n_a, n_b)]
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_links)], pa.int32()), pa.array(links))
    return pa.RecordBatch.from_arrays([doc_ids, *counts, pa.array(n_groups), pa.array(groups, pa.string()), lists],
                                      names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def aligned_tokens(docs: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Align both tokenizations of every row of ``docs`` (doc_id, text).

    Columns: doc_id, n_a, n_b, n_groups, groups (``a1,a2|b1;a3|b2,b3``: decimal
    ids of A and B in order) and links (``b << 16 | a`` for every overlapping
    pair of tokens). Texts that are null or empty, or that a tokenizer does not
    give back byte for byte, have no tokens: zeros, no links and an empty
    ``groups``. Repeated rows and null doc_ids are aligned like any other row;
    an empty table gives an empty one. Other columns are left out.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(ranks_file).read_bytes(), Path(pieces_file).read_bytes()))
    key = hash(files.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _loaded:
            _loaded[key] = TokenizerPair(*files.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            size = np.cumsum([len(t or "") for t in texts])
            edges = np.flatnonzero(np.diff(size // SLICE_CHARS)) + 1
            for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(texts)]):
                if stop > start:
                    yield _align(batch["doc_id"].slice(start, stop - start), texts[start:stop], _loaded[key])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (link, n), and whether no other A id
    is linked more often with the same B id (best)."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    same_b = Window.partitionBy(F.shiftright("link", 16))
    return pairs.withColumn("best", F.col("n") == F.max("n").over(same_b))


def scored_alignments(aligned: DataFrame) -> DataFrame:
    """Add n_links, n_best (links to the B id's most frequent partner, ties
    included) and count_sum (corpus-wide counts summed over the links) to the
    rows of ``aligned``, which must be a stored table, since it is read several times.

    The pairs are held in memory in parts of bounded size, each joined with all links.
    """
    pairs = materialize(linked_pairs(aligned), "linked_pairs")
    keyed = aligned.withColumn("_row", F.struct(F.input_file_name().alias("file"), F.col("_metadata.row_index").alias("at")))
    links = keyed.select("_row", F.explode("links").alias("link"))
    sums = None
    for part in bounded_parts(pairs, "link", PAIRS_AT_ONCE):
        found = links.join(F.broadcast(part), "link").groupBy("_row").agg(
            F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
        sums = found if sums is None else sums.union(found)
    sums = sums.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    scored = keyed.withColumn("n_links", F.size("links").cast("long")).drop("links").join(sums, "_row", "left").drop("_row")
    return scored.fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document how the tokens of two tokenizers map onto each other,
    with a digest of the groups. The files lie in the folder that TOKENIZER_DIR names."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligned = aligned_tokens(read_table(spark, base_dir, "documents"), str(folder / "byte_bpe_50k.tiktoken"), str(folder / "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned_tokens")
    return scored_alignments(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
