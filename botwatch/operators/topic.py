"""Reports on the raw topic: partitions, repeated payloads, peeks and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.payload import payload_text
from botwatch.operators.decode import decode_events


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, messages, arrival span, null and distinct payloads."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once, compared byte for byte across partitions.

    Copies are counted by their 256-bit digest, so payloads stay where they are;
    only those of repeated digests are then fetched, each from its first place.
    The partition set of a payload is bounded by the topic's partition count.
    """
    digested = messages.filter(F.col("value").isNotNull()).withColumn("digest", F.unhex(F.sha2("value", 256)))
    repeated = digested.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
        F.size(F.collect_set("partition")).cast("long").alias("partitions"),
        F.min(F.struct("partition", "offset")).alias("place")).filter(F.col("copies") >= 2)
    first = digested.select("digest", F.struct("partition", "offset").alias("place"), "value")
    found = first.join(repeated, ["digest", "place"]).dropDuplicates(["digest"])
    return found.select("value", "copies", "first_arrival", "last_arrival", "partitions")


def topic_peek(messages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` messages by (offset, partition), payload as text (a top-k, no full sort)."""
    return (messages.select("partition", "offset", "timestamp", payload_text(F.col("value")).alias("value_text"))
            .orderBy("offset", "partition").limit(n))


def payload_texts(messages: DataFrame) -> DataFrame:
    """Every message's value as text, key and metadata dropped."""
    return messages.select("partition", "offset", payload_text(F.col("value")).alias("text"))


def reject_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Per partition and arrival hour: messages, rejected ones and their share."""
    d = decode_events(messages)
    g = d.groupBy("partition", F.date_trunc("hour", "arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("is_valid")).alias("rejected"))
    return g.withColumn("reject_share", F.col("rejected") / F.col("messages"))
