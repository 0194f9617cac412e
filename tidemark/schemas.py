"""Schemas shared by batch and streaming code."""

from pyspark.sql import types as T

# The seventeen click fields, in payload order, with their decoded types.
CLICK_FIELDS = [
    ("session_id", T.StringType()),
    ("event", T.StringType()),
    ("partner_id", T.StringType()),
    ("partner_name", T.StringType()),
    ("cart_amount", T.DoubleType()),
    ("country", T.StringType()),
    ("user_agent", T.StringType()),
    ("user_id", T.StringType()),
    ("version", T.StringType()),
    ("language", T.StringType()),
    ("date", T.LongType()),
    ("search_query", T.StringType()),
    ("current_url", T.StringType()),
    ("category", T.ArrayType(T.StringType())),
    ("referrer", T.StringType()),
    ("init_session", T.BooleanType()),
    ("page_type", T.StringType()),
]
CLICK_COLUMNS = [name for name, _ in CLICK_FIELDS]

POSITION_FIELDS = [
    ("src_topic", T.StringType()),
    ("src_partition", T.IntegerType()),
    ("src_offset", T.LongType()),
]
POSITION_COLUMNS = [name for name, _ in POSITION_FIELDS]

# Records as a message broker hands them over.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = ENVELOPE.fieldNames()

CLICK = T.StructType([T.StructField(n, t) for n, t in CLICK_FIELDS + POSITION_FIELDS])

# Day-partitioned click archive: clicks, their source position and the UTC day.
ARCHIVE = T.StructType(CLICK.fields + [T.StructField("dt", T.DateType())])
ARCHIVE_COLUMNS = ARCHIVE.fieldNames()

# User status with the names used inside the engine.
STATUS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("last_session_id", T.StringType()),
    T.StructField("cart_amount", T.DoubleType()),
    T.StructField("last_visit_time", T.TimestampType()),
])

# User status with the names the serving table stores.
STORED_STATUS = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("lastsessionid", T.StringType()),
    T.StructField("cartamount", T.DoubleType()),
    T.StructField("lastvisittime", T.TimestampType()),
])
STORED_STATUS_COLUMNS = STORED_STATUS.fieldNames()

# Engine name to stored name.
STATUS_TO_STORED = {
    "user_id": "userid",
    "last_session_id": "lastsessionid",
    "cart_amount": "cartamount",
    "last_visit_time": "lastvisittime",
}

# Consumed-range ledger written by the streaming job.
LEDGER = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])

# Records whose payload could not be decoded.
QUARANTINE = T.StructType([
    T.StructField("src_topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
])
