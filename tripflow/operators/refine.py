"""Parsing raw payloads into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import bytes_to_text, parse_json, parse_timestamp, strict_double
from tripflow.schemas import (
    FARE_MESSAGE_SCHEMA,
    TRIP_FIELD_NAMES,
    TRIP_MESSAGE_SCHEMA,
    TRIP_TIME_FIELDS,
)

_PARSED = "_parsed"


def flatten(df: DataFrame, struct: str, renames: dict[str, str], keep: list[str]) -> DataFrame:
    """Lift the fields of a struct column to top-level columns under new names.

    ``renames`` maps struct field to output name, in output order; ``keep`` lists columns
    carried through before them.
    """
    return df.select(
        *[F.col(c) for c in keep],
        *[F.col(f"{struct}.{src}").alias(dst) for src, dst in renames.items()],
    )


def require(df: DataFrame, *cols: str) -> DataFrame:
    """Keep only rows in which every named column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def parse_trips(df: DataFrame, payload: str = "json_data", keep_before=(), keep_after=()) -> DataFrame:
    """Typed trips from raw payloads: one row per input row, none dropped.

    The payload is parsed once into a struct, whose 19 fields are flattened under lower-case
    names; the two times are then converted. Malformed payloads give rows of NULL fields, so
    silver keeps one row per bronze row.
    """
    keep = [*keep_before, *keep_after]
    parsed = df.select(*keep, parse_json(F.col(payload), TRIP_MESSAGE_SCHEMA).alias(_PARSED))
    flat = flatten(parsed, _PARSED, {n: n.lower() for n in TRIP_FIELD_NAMES}, keep)
    fields = [
        parse_timestamp(F.col(n.lower())).alias(n.lower()) if n in TRIP_TIME_FIELDS else F.col(n.lower())
        for n in TRIP_FIELD_NAMES
    ]
    return flat.select(*[F.col(c) for c in keep_before], *fields, *[F.col(c) for c in keep_after])


def parse_fares(df: DataFrame, value: str = "kafka_value", timestamp: str = "kafka_timestamp") -> DataFrame:
    """Fare messages as (trip_id, fare, kafka_timestamp), one row per input row."""
    text = F.col(value).alias("_text")
    parsed = df.select(text, parse_json(F.col(value), FARE_MESSAGE_SCHEMA).alias(_PARSED), F.col(timestamp).alias("kafka_timestamp"))
    return parsed.select(f"{_PARSED}.trip_id", strict_double(f"{_PARSED}.fare", "_text", "fare").alias("fare"), "kafka_timestamp")


def refine_fares(raw: DataFrame) -> DataFrame:
    """Lake silver: parsed fare messages that carry a trip id, repeats kept."""
    return require(parse_fares(raw), "trip_id")


def latest_fares(log: DataFrame) -> DataFrame:
    """The current fare of each trip: that of its latest message, and the number of messages.

    The latest has the largest broker time, then partition, then offset; it counts even if its
    fare is missing. Repeated log rows count once. Loading the log in parts gives the same rows.
    """
    fares = log.select("partition", "offset", bytes_to_text("value").alias("value"), "timestamp")
    fares = fares.withColumn(_PARSED, parse_json("value", FARE_MESSAGE_SCHEMA)).where(f"{_PARSED}.trip_id IS NOT NULL")
    fare = strict_double(f"{_PARSED}.fare", "value", "fare").alias("fare")
    fares = fares.select("partition", "offset", "timestamp", f"{_PARSED}.trip_id", fare)
    latest = F.max(F.struct("timestamp", "partition", "offset", "fare")).alias("latest")
    trips = fares.dropDuplicates(["partition", "offset"]).groupBy("trip_id").agg(latest, F.count(F.lit(1)).alias("messages"))
    return trips.select("trip_id", "latest.fare", F.col("latest.timestamp").alias("kafka_timestamp"), "messages")
