"""Record types, column names and constants shared by all operators."""

from __future__ import annotations

from pyspark.sql import types as T

#: A typed sensor reading as it is stored: arrival sequence, key, event time in
#: epoch seconds, measurement and processing (arrival) time.
READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

#: A raw line of a landed CSV file.
LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

#: A record of a message topic, as a stream reader delivers it.
TOPIC_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

#: A line of a text file for word counts.
WORD_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

#: The keyed upsert target: latest temperature per sensor id.
SENSOR_TEMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
])

#: Arrival order of readings and landed lines.
ARRIVAL = ("arrived_at", "seq")

#: The lowest finite double; an empty top-k slot holds it.
LOWEST_DOUBLE = -1.7976931348623157e308

#: Event times (epoch seconds) outside [2000-01-01, 2100-01-01) are treated as
#: broken clocks or millisecond values written by mistake and are left out of
#: event-time operators.
EVENT_SECONDS_MIN = 946684800
EVENT_SECONDS_MAX = 4102444800
