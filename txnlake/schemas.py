"""Column contracts of the lake's tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 transaction fields of the history export and of each event body,
# in export order, with their Spark types.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("trans_date_trans_time", T.StringType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.IntegerType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.IntegerType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
]

TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in TRANSACTION_FIELDS])

# Names an export gives its leftover row-index column.
INDEX_COLUMNS = ["Unnamed: 0", "_c0"]

# Integer and floating fields of a transaction, used to check event bodies.
INTEGER_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, (T.LongType, T.IntegerType))]
DOUBLE_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.DoubleType)]

# Columns the silver enrichment adds.
BATCH_DERIVED = ["trans_ts", "customer_age", "trans_hour", "trans_date", "full_name"]
STREAM_DERIVED = ["trans_ts", "trans_hour", "trans_date", "full_name"]

# Card-holder attributes kept by the card dimension, in order.
CUSTOMER_ATTRIBUTES = ["full_name", "gender", "dob", "customer_age", "job",
                       "street", "city", "state", "zip"]

# The transaction fact, in order.
FACT_COLUMNS = ["trans_num", "customer_key", "merchant_key", "date_key", "trans_ts",
                "trans_hour", "amt", "lat", "long", "merch_lat", "merch_long", "is_fraud"]

FACT_SCHEMA = ("trans_num string, customer_key bigint, merchant_key bigint, date_key int, trans_ts timestamp, "
               "trans_hour int, amt double, lat double, long double, merch_lat double, merch_long double, is_fraud int")

# Envelope columns as the broker delivers them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("body", T.BinaryType(), True),
    T.StructField("partition", T.StringType(), True),
    T.StructField("offset", T.StringType(), True),
    T.StructField("sequenceNumber", T.LongType(), True),
    T.StructField("enqueuedTime", T.TimestampType(), True),
    T.StructField("partitionKey", T.StringType(), True),
])

STREAM_BRONZE_COLUMNS = TRANSACTION_COLUMNS + ["event_enqueued_ts"]
STREAM_SILVER_COLUMNS = STREAM_BRONZE_COLUMNS + STREAM_DERIVED


def stream_bronze_schema() -> T.StructType:
    return T.StructType(list(TRANSACTION_SCHEMA.fields)
                        + [T.StructField("event_enqueued_ts", T.TimestampType(), True)])


def stream_silver_schema() -> T.StructType:
    return T.StructType(list(stream_bronze_schema().fields) + [
        T.StructField("trans_ts", T.TimestampType(), True),
        T.StructField("trans_hour", T.IntegerType(), True),
        T.StructField("trans_date", T.DateType(), True),
        T.StructField("full_name", T.StringType(), True),
    ])
