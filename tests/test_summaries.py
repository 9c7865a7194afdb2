"""Daily and overall summaries on a small golden input."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tripflow.operators.envelopes import to_bronze
from tripflow.operators.refine import parse_trips
from tripflow.operators.summaries import daily_summary, global_summary

TRIP = (
    '{{"VendorID": 1, "tpep_pickup_datetime": {pickup}, "tpep_dropoff_datetime": null, '
    '"passenger_count": {pax}, "trip_distance": {dist}, "fare_amount": {fare}, "tip_amount": {tip}, '
    '"total_amount": {total}}}'
)


def _golden(spark, with_late: bool):
    # Made-up trips for the test, including a NaT pickup, a bare NaN and a corrupted payload.
    rows = [
        TRIP.format(pickup='"2024-01-01 00:57:55"', pax="1.0", dist="2.0", fare="10.0", tip="2.0", total="13.5"),
        TRIP.format(pickup='"2024-01-01 23:59:59"', pax="2.0", dist="4.0", fare="20.0", tip="null", total="21.5"),
        TRIP.format(pickup='"2024-01-02 00:00:00"', pax="null", dist="1.0", fare="-5.0", tip="0.0", total="-6.5"),
        TRIP.format(pickup='"NaT"', pax="1.0", dist="9.0", fare="99.0", tip="9.0", total="109.5"),
        "garbage",
    ]
    if with_late:
        rows.append(TRIP.format(pickup='"2024-01-01 12:00:00"', pax="NaN", dist="3.0", fare="30.0", tip="4.0", total="35.5"))
    log = spark.createDataFrame([(bytearray(r.encode()), 0, i) for i, r in enumerate(rows)], "value binary, partition int, offset long")
    return parse_trips(to_bronze(log, 1))


def _by_day(df):
    return {r.trip_date: r.asDict() for r in df.collect()}


def test_golden_daily_summary(spark):
    trips = _golden(spark, with_late=False)
    assert trips.count() == 5
    got = _by_day(daily_summary(trips))
    assert set(got) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    d1 = got[dt.date(2024, 1, 1)]
    assert (d1["total_trips"], d1["total_revenue"], d1["average_fare"]) == (2, 35.0, 15.0)
    assert (d1["average_trip_distance"], d1["average_tip"], d1["total_passengers"]) == (3.0, 2.0, 3.0)
    d2 = got[dt.date(2024, 1, 2)]
    assert (d2["total_trips"], d2["total_revenue"], d2["average_fare"], d2["total_passengers"]) == (1, -6.5, -5.0, None)


def test_late_row_and_nan(spark):
    trips = _golden(spark, with_late=True)
    poisoned = _by_day(daily_summary(trips))[dt.date(2024, 1, 1)]
    assert (poisoned["total_trips"], poisoned["total_revenue"], poisoned["average_fare"]) == (3, 70.5, 20.0)
    assert (poisoned["average_trip_distance"], poisoned["average_tip"]) == (3.0, 3.0)
    assert math.isnan(poisoned["total_passengers"])
    clean = _by_day(daily_summary(trips, nan_as_null=True))[dt.date(2024, 1, 1)]
    assert clean["total_passengers"] == 3.0


def test_global_summary_empty_and_nan(spark):
    empty = spark.createDataFrame([], "fare double")
    r = global_summary(empty, "fare").collect()[0]
    assert (r.total_trips, r.total_fare, r.avg_fare) == (0, None, None)
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "fare double")
    r = global_summary(df, "fare").collect()[0]
    assert (r.total_trips, r.total_fare, r.avg_fare) == (3, 4.0, 2.0)
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "fare double")
    r = global_summary(nan, "fare").collect()[0]
    assert math.isnan(r.total_fare) and math.isnan(r.avg_fare)


def test_stray_years_and_null_pickups(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2002, 12, 31, 10), 5.0), (None, 7.0), (dt.datetime(2024, 1, 1), 1.0)],
        "tpep_pickup_datetime timestamp_ntz, total_amount double",
    )
    df = df.select("*", *[F.lit(1.0).alias(c) for c in ("fare_amount", "trip_distance", "tip_amount", "passenger_count")])
    got = _by_day(daily_summary(df))
    assert set(got) == {dt.date(2002, 12, 31), dt.date(2024, 1, 1)}
