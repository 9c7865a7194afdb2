"""How cabs travel: typical times between zones, and working shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import bytes_to_text, nan_to_null, parse_json, parse_timestamp, pickup_day
from tripflow.functions.time import seconds_between
from tripflow.operators.log import distinct_positions
from tripflow.schemas import TRIP_MESSAGE_SCHEMA

SHIFT_BREAK = "INTERVAL 4 HOURS"


def zone_pair_travel_times(trips: DataFrame) -> DataFrame:
    """Trips and their exact median travel time per pickup zone, dropoff zone and hour of pickup.

    Only trips that end after they start, with both zones known, count. Trips of equal length are counted
    first, which spreads a busy pair over many tasks; its median then needs one entry for each different
    length, not one for each trip.
    """
    pair = ["pulocationid", "dolocationid", "pickup_hour"]
    timed = trips.where("pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime").select(
        "pulocationid",
        "dolocationid",
        F.hour("tpep_pickup_datetime").alias("pickup_hour"),
        seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("seconds"),
    )
    lengths = timed.groupBy(*pair, "seconds").agg(F.count(F.lit(1)).alias("trips"))
    return lengths.groupBy(*pair).agg(F.sum("trips").alias("trips"), F.percentile("seconds", 0.5, F.col("trips")).alias("typical_seconds"))


def keyed_trips(log: DataFrame) -> DataFrame:
    """``partition, offset, cab, pickup, dropoff, total_amount`` of each log record with a key that holds a whole trip."""
    trip = parse_json(bytes_to_text("value"), TRIP_MESSAGE_SCHEMA).alias("trip")
    parsed = log.where("key IS NOT NULL").select("partition", "offset", bytes_to_text("key").alias("cab"), trip)
    fields = parsed.select(
        "partition",
        "offset",
        "cab",
        parse_timestamp("trip.tpep_pickup_datetime").alias("pickup"),
        parse_timestamp("trip.tpep_dropoff_datetime").alias("dropoff"),
        nan_to_null("trip.total_amount").alias("total_amount"),
    )
    return distinct_positions(fields).where("dropoff >= pickup")


def cab_shifts(trips: DataFrame) -> DataFrame:
    """Trips, revenue and time with passengers of each shift of a cab.

    A trip starts a shift if its pickup is over four hours after every earlier dropoff of the cab. Trips are
    put in order within each day of a cab, so a cab that sends a large share of all trips is spread over
    its days; only one row per day, and then one per day and shift, is ordered over all days.
    ``trips`` has the columns that ``keyed_trips`` gives.
    """
    days = trips.withColumn("day", pickup_day("pickup"))
    earlier_days = Window.partitionBy("cab").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.groupBy("cab", "day").agg(F.max("dropoff").alias("latest")).select("cab", "day", F.max("latest").over(earlier_days).alias("before_day"))

    in_day = Window.partitionBy("cab", "day").orderBy("pickup", "partition", "offset")
    earlier = F.max("dropoff").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    placed = days.withColumn("in_day", earlier).join(before, ["cab", "day"]).withColumn("free_since", F.greatest("in_day", "before_day"))
    starts = F.col("free_since").isNull() | (F.col("pickup") > F.col("free_since") + F.expr(SHIFT_BREAK))
    placed = placed.withColumn("start", F.when(starts, F.col("pickup")))
    # NULL: the trip belongs to the shift that was under way when the day began.
    placed = placed.withColumn("start", F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    busy = seconds_between(F.greatest("pickup", "free_since"), F.col("dropoff"))
    parts = placed.groupBy("cab", "day", "start").agg(
        F.max("dropoff").alias("end"), F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.sum(F.greatest(busy, F.lit(0.0))).alias("busy")
    )
    so_far = Window.partitionBy("cab").orderBy("day", F.col("start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return parts.withColumn("shift_start", F.max("start").over(so_far)).groupBy("cab", "shift_start").agg(
        F.max("end").alias("shift_end"), F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("busy").alias("busy_seconds")
    )
