"""The live blocklist: the store's write log consumed as a stream.

A streaming aggregation keeps the highest-ranked write of every address for each
span of ``longest_ttl`` seconds. Its watermark follows the newest write by the same
time, so Spark drops a span from its state once every write in it has expired, and
skips writes that arrive expired. What is left decides who is blocked: a write that
has left could neither block an address nor be outranked by one that still does.
The result therefore does not depend on how writes were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.operators.blocklist import BLOCK_COLUMNS, RANK_FIELDS, rank_key, with_expiry
from botwatch.schemas import BLOCKLIST_WRITE_SCHEMA

#: No write may block an address for longer than this many seconds.
LONGEST_TTL = 86_400


def write_log_stream(spark: SparkSession, folder: str, path_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming store writes from Parquet files in ``folder``."""
    r = spark.readStream.schema(BLOCKLIST_WRITE_SCHEMA).option("recursiveFileLookup", True)
    if path_glob:
        r = r.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def start_live_blocklist(writes: DataFrame, checkpoint: str, longest_ttl: int = LONGEST_TTL, bounded: bool = False) -> StreamingQuery:
    """Keep the current write of every address in the state under ``checkpoint``.

    A write with a longer time to live than ``longest_ttl`` stops the stream with an
    error, as it could outlast newer writes that have left the state. Writes without
    a time can block nobody and are passed over.
    """
    too_long = F.raise_error(F.format_string("the write for %s lasts %d seconds, more than longest_ttl", "ip", "ttl_seconds"))
    checked = writes.where("written_at IS NOT NULL").withColumn(
        "ttl_seconds", F.when(F.col("ttl_seconds") > longest_ttl, too_long.cast("int")).otherwise(F.col("ttl_seconds")))
    span = F.window("written_at", f"{longest_ttl} seconds").alias("span")
    current = checked.withWatermark("written_at", f"{longest_ttl} seconds").groupBy(span, "ip").agg(F.max(rank_key()).alias("current"))
    w = current.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if bounded else w).start()


def kept_writes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The write that the state holds for each address, expired ones included."""
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in (BLOCKLIST_WRITE_SCHEMA[c] for c in RANK_FIELDS))
    state = spark.read.format("statestore").load(checkpoint)
    current = F.col("value").cast(f"struct<current: struct<{fields}>>")["current"]
    newest = state.groupBy("key.ip").agg(F.max(current).alias("w"))
    return with_expiry(newest.select("ip", "w.*"))


def live_blocklist(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Addresses blocked at the newest write that the stream has read."""
    kept = kept_writes(spark, checkpoint)
    as_of = kept.agg(F.max("written_at").alias("as_of"))
    return kept.crossJoin(F.broadcast(as_of)).where("as_of < expires_at").select(*BLOCK_COLUMNS)
