"""Decoding of messages and landing-file lines into typed events.

Decoding is all or nothing: a record is a valid event only when all four
fields read and its time lies in years 1 to 9999. Invalid records are kept
with a reason, so accepted events and rejects are two filters of one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.payload import epoch_to_timestamp, payload_text, with_json_fields
from botwatch.session import prepare_session

DECODED_MESSAGE_COLUMNS = ["partition", "offset", "arrival_time", "ip", "event_time",
                           "category_id", "event_type", "is_valid", "reason"]
VALID_EVENT_COLUMNS = ["partition", "offset", "arrival_time", "ip", "event_time",
                       "category_id", "event_type"]


def _reason(text: Column, unit_name: str) -> Column:
    ws = F.lit(" \t\r\n")
    return (
        F.when(text.isNull(), F.lit("null payload"))
        .when(F.trim(text, ws) == "", F.lit("empty payload"))
        .when(~F.col("parsed"), F.lit("not a single JSON object"))
        .when(F.col("ip").isNull(), F.lit("ip missing or not a string"))
        .when(F.col("unix_time").isNull(), F.lit("unix_time missing or not a whole 64-bit number"))
        .when(F.col("category_id").isNull(), F.lit("category_id missing or not a whole 32-bit number"))
        .when(F.col("type").isNull(), F.lit("type missing or not a string"))
        .when(F.col("_t").isNull(), F.lit(f"unix_time {unit_name} outside years 1 to 9999"))
    )


def decode_text(df: DataFrame, text_col: str, time_unit: str = "ms") -> DataFrame:
    """Add ``ip, event_time, category_id, event_type, is_valid, reason`` decoded
    from the JSON text in ``text_col``. Event columns are null when invalid.

    Applies ``prepare_session`` to the DataFrame's session first: repeated
    JSON keys must parse, with the last one winning.
    """
    prepare_session(df.sparkSession)
    unit_name = "milliseconds" if time_unit == "ms" else "seconds"
    out = with_json_fields(df, text_col)
    out = out.withColumn("_t", epoch_to_timestamp(F.col("unix_time"), time_unit))
    out = out.withColumn("reason", _reason(F.col(text_col), unit_name))
    valid = F.col("reason").isNull()
    out = (out
           .withColumns({"is_valid": valid,
                         "ip": F.when(valid, F.col("ip")),
                         "event_time": F.when(valid, F.col("_t")),
                         "category_id": F.when(valid, F.col("category_id")),
                         "event_type": F.when(valid, F.col("type"))})
           .drop("parsed", "unix_time", "type", "_t"))
    return decoded_boundary(out, ["ip", "event_time", "category_id", "event_type", "is_valid", "reason"])


def decoded_boundary(df: DataFrame, decoded: list[str]) -> DataFrame:
    """Pass the ``decoded`` columns through a one-element ``inline``.

    The optimizer pushes filters through projections by substituting column
    definitions; a filter on ``is_valid`` would then repeat the whole parse
    inside its condition and overflow generated code. A generator's output is
    not crossed by such substitution, so decoding stays computed once per
    row. The other columns bypass the generator, so filters on them (an
    arrival-time range, say) still reach the scan.
    """
    keep = [c for c in df.columns if c not in decoded]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in decoded]))))


def decode_events(messages: DataFrame, time_unit: str = "ms") -> DataFrame:
    """Decode topic records into events with a validity flag and a reason.

    ``arrival_time`` is the message timestamp for every row; repeated
    deliveries stay separate events.
    """
    df = messages.select("partition", "offset", F.col("timestamp").alias("arrival_time"),
                         payload_text(F.col("value")).alias("_text"))
    return decode_text(df, "_text", time_unit).select(*DECODED_MESSAGE_COLUMNS)


def valid_events(messages: DataFrame, time_unit: str = "ms") -> DataFrame:
    """The decodable events of a topic, invalid records left out, never fatal."""
    return decode_events(messages, time_unit).filter("is_valid").select(*VALID_EVENT_COLUMNS)


def rejected_records(messages: DataFrame, time_unit: str = "ms") -> DataFrame:
    """Every record that does not decode, with its payload text and the cause."""
    df = messages.select("partition", "offset", payload_text(F.col("value")).alias("value"))
    return (decode_text(df, "value", time_unit)
            .filter(~F.col("is_valid"))
            .select("partition", "offset", "value", "reason"))


def routed_records(messages: DataFrame, time_unit: str = "ms") -> DataFrame:
    """Every record decoded once, with ``route`` ``'events'`` or ``'rejects'``;
    only rejects keep their payload text in ``value``."""
    texts = messages.select("partition", "offset", F.col("timestamp").alias("arrival_time"),
                            payload_text(F.col("value")).alias("value"))
    return decode_text(texts, "value", time_unit).withColumns({
        "route": F.when(F.col("is_valid"), "events").otherwise("rejects"),
        "value": F.when(~F.col("is_valid"), F.col("value"))}).drop("is_valid")


def routed_history(messages: DataFrame) -> DataFrame:
    """``routed_records`` of published log lines: times are in seconds, and each
    event counts as arrived when it happened, not when its file was published."""
    return routed_records(messages, "s").withColumn("arrival_time", F.col("event_time"))


def json_field_table(messages: DataFrame) -> DataFrame:
    """The four fields of every payload, each read by type on its own."""
    df = messages.select("partition", "offset", payload_text(F.col("value")).alias("_text"))
    prepare_session(df.sparkSession)
    return with_json_fields(df, "_text").select("partition", "offset", "ip", "unix_time", "category_id", "type")


def epoch_timestamps(messages: DataFrame) -> DataFrame:
    """Each non-null ``unix_time`` read both as milliseconds and as seconds."""
    fields = json_field_table(messages).filter(F.col("unix_time").isNotNull())
    return fields.select("partition", "offset", "unix_time",
                         epoch_to_timestamp(F.col("unix_time"), "ms").alias("time_ms"),
                         epoch_to_timestamp(F.col("unix_time"), "s").alias("time_s"))


def decode_lines(lines: DataFrame, time_unit: str = "s") -> DataFrame:
    """Decode landing-file lines; ``unix_time`` is read as ``time_unit``.

    A byte-order mark or any character outside the object invalidates a line,
    as does a blank line. Lines written twice are separate events.
    """
    return decode_text(lines, "value", time_unit).select(
        "path", "line_no", "is_valid", "ip", "event_time", "category_id", "event_type", "reason")
