"""Schemas of the log records, tables and messages the engine reads and writes."""

from pyspark.sql import types as T

# Record schema of a message log: the Kafka source schema.
LOG_SCHEMA = T.StructType(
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
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# The 19 fields of a trip message, as named in the JSON payload, with their parsed types.
# The two times travel as text and are converted after parsing.
TRIP_MESSAGE_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
TRIP_MESSAGE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_MESSAGE_FIELDS])
TRIP_FIELD_NAMES = [n for n, _ in TRIP_MESSAGE_FIELDS]
TRIP_TIME_FIELDS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

# Typed trip columns in silver: the message fields lower-cased, times as zone-less timestamps.
SILVER_TRIP_FIELDS = [
    (n.lower(), T.TimestampNTZType() if n in TRIP_TIME_FIELDS else t) for n, t in TRIP_MESSAGE_FIELDS
]
SILVER_TRIP_COLUMNS = [n for n, _ in SILVER_TRIP_FIELDS]

# Columns of a landed monthly trip file (file names and types as published).
TRIP_FILE_FIELDS = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
TRIP_FILE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FILE_FIELDS])

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("json_data", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_generation", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
POSITION = ["kafka_generation", "kafka_partition", "kafka_offset"]

# Silver as stored: the row id, the typed trip, the log position and the bronze row it came from.
SILVER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in SILVER_TRIP_FIELDS]
    + [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_generation", T.IntegerType()),
        T.StructField("bronze_id", T.LongType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("average_fare", T.DoubleType()),
        T.StructField("average_trip_distance", T.DoubleType()),
        T.StructField("average_tip", T.DoubleType()),
        T.StructField("total_passengers", T.DoubleType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]
GOLD_MEASURES = GOLD_COLUMNS[1:]

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_name", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("last_processed_id", T.LongType()),
        T.StructField("last_processed_offset", T.LongType()),
        T.StructField("kafka_generation", T.IntegerType()),
        T.StructField("last_run", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)
PROGRESS_COLUMNS = [f.name for f in PROGRESS_SCHEMA.fields]

# Counts and sums per pickup day that can be added up; a count per measure, as NULLs are skipped.
TOTAL_MEASURES = ["total_amount", "fare_amount", "trip_distance", "tip_amount", "passenger_count"]
TOTALS_SCHEMA = T.StructType(
    [T.StructField("trip_date", T.DateType()), T.StructField("trips", T.LongType())]
    + [T.StructField(f"{m}_sum", T.DoubleType()) for m in TOTAL_MEASURES]
    + [T.StructField(f"{m}_count", T.LongType()) for m in TOTAL_MEASURES]
    + [T.StructField("counted_to", T.LongType()), T.StructField("correction", T.StringType())]
)

# Fare messages of the lake flow.
FARE_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.IntegerType()), T.StructField("fare", T.DoubleType())]
)
LAKE_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("kafka_value", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)
LAKE_SILVER_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.IntegerType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)
FARE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_trips", T.LongType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)
LAKE_GOLD_SCHEMA = T.StructType([T.StructField("run_id", T.StringType())] + FARE_SUMMARY_SCHEMA.fields)

TICK_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Stage names used as pipeline_name in the progress table.
BRONZE_STAGE = "bronze"
SILVER_STAGE = "silver"
GOLD_STAGE = "gold"
LAKE_SILVER_STAGE = "lake_silver"
# Progress keys holding the highest id reserved for a table's rows.
BRONZE_IDS = "bronze_ids"
SILVER_IDS = "silver_ids"
