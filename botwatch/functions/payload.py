"""Payload decoding: message bytes to text, text to the four event fields.

A payload is accepted only when it is exactly one JSON object, optionally
surrounded by JSON white space (space, tab, carriage return, line feed). Fields
are read by JSON type: ``ip`` and ``type`` must be strings, ``category_id`` a
number with an integral value in the 32-bit range and ``unix_time`` one in the
64-bit range. Keys match case-sensitively and a repeated key takes its last
value. Reading uses Spark's JSON reader into VARIANT values, so it runs in the
JVM without Python, and the JSON type of each value stays checkable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_WHITESPACE = " \t\r\n"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Epoch bounds of timestamps in years 1 to 9999 (0001-01-01T00:00:00 and
# 9999-12-31T23:59:59.999999 UTC), in milliseconds and in seconds.
MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS = -62135596800000, 253402300799999
MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS = -62135596800, 253402300799



def payload_text(value: Column) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def object_shape(text: Column) -> Column:
    """The text starts with ``{`` and ends with ``}`` after JSON white space."""
    ws = F.lit(JSON_WHITESPACE)
    return F.startswith(F.ltrim(text, ws), F.lit("{")) & F.endswith(F.rtrim(text, ws), F.lit("}"))


def variant_string(v: Column) -> Column:
    """A VARIANT holding a JSON string as text, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_integral(v: Column, low: int, high: int, cast: str) -> Column:
    """A VARIANT holding a JSON number with an integral value in ``[low, high]``,
    as ``cast``; else null. ``1003.0`` gives 1003, ``"1003"`` gives null.

    Whole numbers (the common case) are read as BIGINT directly; only decimals
    and doubles take the exact decimal path.
    """
    kind = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    d = F.try_variant_get(v, "$", "decimal(38,18)")
    fractional = kind.isin("DOUBLE", "FLOAT") | F.startswith(kind, F.lit("DECIMAL"))
    whole = d.isNotNull() & (d == F.floor(d)) & d.between(low, high)
    return (F.when(kind == "BIGINT", F.when(as_long.between(low, high), as_long.cast(cast)))
             .when(fractional, F.when(whole, d.cast(cast))))


# The four event keys, each kept as VARIANT so its JSON type can be checked.
EVENT_FIELDS_SCHEMA = "array<struct<ip: variant, unix_time: variant, category_id: variant, type: variant>>"

# Strict JSON: no single quotes, NaN or Infinity, comments, unquoted names or
# leading zeros.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                       "allowComments": "false", "allowUnquotedFieldNames": "false",
                       "allowNumericLeadingZeros": "false", "allowBackslashEscapingAnyCharacter": "false",
                       "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}


def with_json_fields(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``parsed, ip, unix_time, category_id, type`` read from ``text_col``.

    ``parsed`` says whether the text is one JSON object; a field is null when
    its key is absent or holds another type or range. The text is read once,
    wrapped in brackets, into the four keys as VARIANT values; other keys are
    checked for well-formedness but never materialized.
    """
    text = F.col(text_col)
    # The reader ignores what follows the closing bracket. A second element with a
    # hash of the text shows that the first one was all of it.
    mark = F.hex(F.xxhash64(text))
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(',{"ip":"'), mark, F.lit('"}]')), EVENT_FIELDS_SCHEMA, STRICT_JSON_OPTIONS)
    out = df.withColumns({"_a": wrapped, "_shape": object_shape(text)})
    out = out.withColumn("_ok", F.coalesce(
        F.col("_shape") & (F.size("_a") == 2) & (variant_string(F.col("_a")[1]["ip"]) == mark), F.lit(False)))
    out = out.withColumns({f"_v_{k}": F.when(F.col("_ok"), F.col("_a")[0][k])
                           for k in ("ip", "unix_time", "category_id", "type")}).drop("_a", "_shape")
    out = out.withColumns({
        "parsed": F.col("_ok"),
        "ip": variant_string(F.col("_v_ip")),
        "unix_time": variant_integral(F.col("_v_unix_time"), LONG_MIN, LONG_MAX, "long"),
        "category_id": variant_integral(F.col("_v_category_id"), INT_MIN, INT_MAX, "int"),
        "type": variant_string(F.col("_v_type")),
    })
    return out.drop("_ok", "_v_ip", "_v_unix_time", "_v_category_id", "_v_type")


def epoch_millis_to_timestamp(unix_time: Column) -> Column:
    """Timestamp ``unix_time`` milliseconds after the epoch; null outside years 1 to 9999."""
    ok = unix_time.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return F.when(ok, F.timestamp_millis(F.when(ok, unix_time)))


def epoch_seconds_to_timestamp(unix_time: Column) -> Column:
    """Timestamp ``unix_time`` seconds after the epoch; null outside years 1 to 9999."""
    ok = unix_time.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_seconds(F.when(ok, unix_time)))


def epoch_to_timestamp(unix_time: Column, time_unit: str = "ms") -> Column:
    """Epoch number to timestamp; ``time_unit`` is ``'ms'`` or ``'s'``, never guessed."""
    if time_unit == "ms":
        return epoch_millis_to_timestamp(unix_time)
    if time_unit == "s":
        return epoch_seconds_to_timestamp(unix_time)
    raise ValueError(f"time_unit must be 'ms' or 's', not {time_unit!r}")
