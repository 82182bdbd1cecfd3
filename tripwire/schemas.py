"""Declared schemas of the input tables and of detection results.

Reading with a declared schema keeps a job from depending on whatever a file
happens to carry, and lets rule expressions be validated before any data is
read.
"""

from pyspark.sql import types as T

ALERT_LOG_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("alert_uid", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("equipment", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("bytes_out", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("asn", T.IntegerType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("detail", T.StringType()),
])

ALERT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RULE_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("effective_ms", T.LongType()),
    T.StructField("published_ts", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("command", T.StringType()),
])

# Typed alert columns decoded from a JSON alert message.
DECODED_ALERT_SCHEMA = T.StructType([
    T.StructField("event_ms", T.LongType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("equipment", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
])

# One detection result: a closed window, or one match of a windowless rule.
RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("version", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("opener_seq", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("data", T.StringType()),
])

RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]

# Default allowed lateness of the shared event-time watermark, in ms.  The
# watermark trails the highest event time seen by this delay plus one ms.
DEFAULT_DELAY_MS = 3500
