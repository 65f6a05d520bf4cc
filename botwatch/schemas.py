"""Schemas of the raw inputs and of the tables the jobs write."""

from pyspark.sql import types as T

# Records of the message topic, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One line of a landing file.
LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# One write received by the blocked-address store.
BLOCKLIST_WRITE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("request_count", T.IntegerType()),
    T.StructField("click_view_ratio", T.FloatType()),
    T.StructField("categories_count", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ttl_seconds", T.IntegerType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("detector", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# One commit request of a consumer group.
OFFSET_COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

# Decoded event columns, in output order.
EVENT_COLUMNS = ["ip", "event_time", "category_id", "event_type"]
