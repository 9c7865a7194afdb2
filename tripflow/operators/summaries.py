"""Daily and overall trip summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import nan_to_null, pickup_day
from tripflow.schemas import TOTAL_MEASURES


def _measure(name: str, nan_as_null: bool) -> Column:
    c = F.col(name)
    return nan_to_null(c) if nan_as_null else c


def daily_summary_columns(nan_as_null: bool = False) -> list[Column]:
    """Aggregate expressions of the daily trip summary.

    ``total_trips`` counts every row; the other measures skip NULLs. With ``nan_as_null`` a NaN
    measure is skipped as well instead of turning the day's value into NaN.
    """

    def m(name: str) -> Column:
        return _measure(name, nan_as_null)

    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(m("total_amount")).alias("total_revenue"),
        F.avg(m("fare_amount")).alias("average_fare"),
        F.avg(m("trip_distance")).alias("average_trip_distance"),
        F.avg(m("tip_amount")).alias("average_tip"),
        F.sum(m("passenger_count")).alias("total_passengers"),
    ]


def with_trip_date(trips: DataFrame, ts: str = "tpep_pickup_datetime", name: str = "trip_date") -> DataFrame:
    """Add the pickup day: a trip belongs to the calendar date of its wall-clock pickup."""
    return trips.withColumn(name, pickup_day(ts))


def daily_summary(trips: DataFrame, nan_as_null: bool = False) -> DataFrame:
    """One row per pickup day over trips with a pickup time.

    Aggregation is partial per task before the shuffle, so the shuffle carries one row per
    (task, day) whatever the skew of trips over days.
    """
    days = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    if "trip_date" not in trips.columns:
        days = with_trip_date(days)
    return days.groupBy("trip_date").agg(*daily_summary_columns(nan_as_null))


def day_totals(trips: DataFrame) -> DataFrame:
    """Per pickup day the counts and sums behind its summary, over trips with a pickup time."""
    sums = [F.sum(m).alias(f"{m}_sum") for m in TOTAL_MEASURES]
    counts = [F.count(m).alias(f"{m}_count") for m in TOTAL_MEASURES]
    days = with_trip_date(trips.where(F.col("tpep_pickup_datetime").isNotNull()))
    return days.groupBy("trip_date").agg(F.count(F.lit(1)).alias("trips"), *sums, *counts)


def add_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Day totals of two sets of trips together."""
    both = later.unionByName(earlier.select(*later.columns))
    return both.groupBy("trip_date").agg(*[F.sum(c).alias(c) for c in later.columns if c != "trip_date"])


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """The daily summary that day totals stand for."""

    def mean(measure: str) -> Column:
        return F.when(F.col(f"{measure}_count") > 0, F.col(f"{measure}_sum") / F.col(f"{measure}_count"))

    return totals.select(
        "trip_date",
        F.col("trips").alias("total_trips"),
        F.col("total_amount_sum").alias("total_revenue"),
        mean("fare_amount").alias("average_fare"),
        mean("trip_distance").alias("average_trip_distance"),
        mean("tip_amount").alias("average_tip"),
        F.col("passenger_count_sum").alias("total_passengers"),
    )


def global_summary(df: DataFrame, measure: str = "fare") -> DataFrame:
    """One row over all input rows: row count, sum and mean of a measure (NULLs skipped)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(measure).alias("total_fare"),
        F.avg(measure).alias("avg_fare"),
    )


def zone_daily_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per pickup day and pickup zone (NULL zone kept as a group)."""
    days = with_trip_date(trips.where(F.col("tpep_pickup_datetime").isNotNull()))
    return days.groupBy("trip_date", "pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("average_fare"),
    )
