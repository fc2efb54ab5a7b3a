"""Declared schemas for every table the library reads or writes.

Declaring schemas keeps reads independent of inference: an empty or absent
input still has the right columns, and streaming sources need them anyway.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message topic as Spark's Kafka source exposes them.  A Parquet
# folder with these columns stands in for the topic where no broker exists.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The seven parsed fields of a wire line, in the order tables store them.
EVENT_FIELDS = ["timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product"]

# The legacy archive: parsed fields plus the source topic, partition and the
# offset range of the micro-batch that read the row, offsets kept as text.
LEGACY_ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("prevPage", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("FromOffset", T.StringType()),
        T.StructField("UntilOffset", T.StringType()),
    ]
)

# The archive this library writes: every event keeps its own offset, and the
# micro-batch offset range is numeric.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("prevPage", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("FromOffset", T.LongType()),
        T.StructField("UntilOffset", T.LongType()),
    ]
)

# Lines of log files, one row per line, as a watched folder delivers them.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The write history of the keyed serving tables: every row ever written, with
# the run and micro-batch that wrote it.
COUNTER_WRITES_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("product", T.StringType()),
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("add_to_cart_count", T.LongType()),
        T.StructField("page_view_count", T.LongType()),
        T.StructField("unique_visitors", T.LongType()),
    ]
)

# The log a running speed layer keeps: the offsets each micro-batch read from
# each topic partition, and when it was triggered.
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("triggered_at", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

MASTER_LIST_SCHEMA = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

# Names of the three keyed serving tables.
STREAM_ACTIVITY = "stream_activity_by_product"
BATCH_ACTIVITY = "batch_activity_by_product"
BATCH_VISITORS = "batch_visitors_by_product"

ACTIVITY_COUNTERS = ["purchase_count", "add_to_cart_count", "page_view_count"]
SERVING_KEY = ["product", "timestamp_hour"]
