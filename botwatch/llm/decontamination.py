"""Find benchmark questions in training texts, and remove them.

Texts are compared as lower-case words without punctuation. Every run of
``window`` words of a benchmark item is a window; a shorter item is one window.
The windows of all items form a hash set that is broadcast; each document is
scanned word by word, the hash of the words that start there is looked up, and a
hit counts once the words themselves agree. Only hits leave the scan.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.parts import bounded_parts
from botwatch.session import materialize
from botwatch.sources.tables import read_table

#: Characters that separate words: ASCII but digits and letters.
GAP = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Windows held by an executor at a time, a few hundred bytes each.
WINDOWS_AT_ONCE = 1_000_000
ROW = ["doc_id", "_a", "_b"]


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, f"[{GAP}]+"), "")


def benchmark_windows(items: DataFrame, window: int = 10) -> DataFrame:
    """The distinct windows of ``items`` (item_id, text): words, size, and the ids of the items that hold them."""
    words = items.select("item_id", plain_words(F.col("text")).alias("of_item")).where(F.size("of_item") > 0)
    size = F.least(F.size("of_item"), F.lit(window))
    placed = words.select("item_id", "of_item", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("of_item") - size + 1)).alias("at"))
    return (placed.groupBy(F.slice("of_item", F.col("at"), F.col("size")).alias("window"), "size")
            .agg(F.collect_set("item_id").alias("items")))


def _row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of the text, which tell rows of one doc_id apart."""
    return docs.withColumns({"_a": F.xxhash64("text"), "_b": F.xxhash64(F.lit(1), "text")})


def _hits(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """For each row of ``docs`` one row with its number of words, and one for each hit (at, size, id)."""
    words = _row_key(docs.select("doc_id", "text")).select(*ROW, plain_words(F.col("text")).alias("words"))
    starts = words.select("*", F.size("words").alias("n_words"), F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    if len(sizes) > 1:
        starts = starts.withColumn("n", F.explode(F.array(*map(F.lit, sizes))))
    else:
        starts = starts.withColumn("n", F.lit(sizes[0] if sizes else 1))
    # Place 0 stands for the document itself. Runs cut short by its end are no windows.
    starts = starts.withColumn("run", F.slice("words", F.greatest("at", F.lit(1)), F.col("n")))
    known = F.broadcast(windows.select("id", "window", "size", F.xxhash64("window").alias("hash")))
    found = starts.join(known, F.when(F.col("at") > 0, F.xxhash64("run")) == F.col("hash"), "left")
    return found.where((F.col("at") == 0) | (F.col("run") == F.col("window"))).select(*ROW, "n_words", "at", "size", "id")


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans (at, size), given in order."""
    def add(state: Column, span: Column) -> Column:
        end = span["at"] + span["size"]
        fresh = F.greatest(F.lit(0), end - F.greatest(state["end"], span["at"]))
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["n"] + fresh).alias("n"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda state: state["n"].cast("long"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """What each document of ``docs`` (doc_id, text) shares with the benchmark ``items`` (item_id, text).

    Columns: doc_id, _a and _b (hashes of the text), n_words, spans (first word,
    counted from 1, and number of words of each hit), n_hit (words inside any
    hit) and items (ids of the items hit, as text in order). Rows that agree in
    doc_id and text count as one document; null and empty texts have no words.
    Items without words hit nothing, nor do items without an id show in ``items``.
    """
    windows = materialize(benchmark_windows(items, window).withColumn("id", F.monotonically_increasing_id()), "benchmark_windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most ``window`` numbers
    hits = None
    for part in bounded_parts(windows, "id", WINDOWS_AT_ONCE):
        found = _hits(docs, part, sizes)
        hits = found if hits is None else hits.union(found)
    hits = materialize(hits, "benchmark_hits")
    spans = F.array_sort(F.collect_set(F.when(F.col("id").isNotNull(), F.struct("at", "size"))))
    of_row = hits.groupBy(*ROW).agg(F.max("n_words").cast("long").alias("n_words"), spans.alias("spans"))
    named = (hits.where(F.col("id").isNotNull()).select(*ROW, "id").distinct().join(windows.select("id", "items"), "id")
             .select(*[F.col(c).alias(f"{c}_") for c in ROW], F.explode(F.col("items").cast("array<string>")).alias("item"))
             .groupBy(*[f"{c}_" for c in ROW]).agg(F.array_sort(F.collect_set("item")).alias("items")))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ROW]
    return (of_row.join(named, same, "left").withColumn("n_hit", _covered(F.col("spans")))
            .select(*ROW, "n_words", "spans", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, whole_documents: bool = True) -> DataFrame:
    """``docs`` without the documents that hold benchmark windows, or, unless
    ``whole_documents``, with only the hit words cut out of their texts.

    All columns stay; every other text stays as it is.
    """
    hit = contamination(docs, items, window).where(F.col("n_hit") > 0).select(*[F.col(c).alias(f"{c}_") for c in ROW], F.col("spans").alias("_spans"))
    keyed = _row_key(docs)
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ROW]
    if whole_documents:
        return keyed.join(hit, same, "left_anti").select(*docs.columns)
    # Each word with the separators behind it; those before the first word are a piece of their own.
    lead = F.regexp_extract("text", f"^[{GAP}]*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"[^{GAP}]+[{GAP}]*"), F.lit(0))
    is_hit = lambda i: F.exists("_spans", lambda s: (s["at"] <= i + 1) & (i + 1 < s["at"] + s["size"]))
    left = F.concat(lead, F.array_join(F.filter(pieces, lambda _, i: ~is_hit(i)), ""))
    cut = keyed.join(hit, same, "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(left))
    return cut.select(*docs.columns)


def checked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document how many words repeat benchmark items, with a digest of the items' ids."""
    report = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
