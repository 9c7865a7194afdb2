"""What a trip should cost, learned from past trips."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import seconds_between

#: Longer trips are taken for wrong readings of the meter or its clock.
MOST_MILES, MOST_MINUTES = 100, 300


def _readings() -> dict[str, Column]:
    """Miles and minutes of a trip, NULL where they can't be right."""
    minutes = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    return {
        "miles": F.when((F.col("trip_distance") > 0) & (F.col("trip_distance") <= MOST_MILES), F.col("trip_distance")),
        "minutes": F.when((minutes > 0) & (minutes <= MOST_MINUTES), minutes),
    }


def fare_model(trips: DataFrame) -> Column | None:
    """An expression for the fare of any trip by its distance and time; None without trips to learn from.

    Fares are fitted to trips with a positive fare and sound readings by least squares, in one pass that sums
    up products per task. A reading that can't be right is replaced by the median of the others.
    """
    paid = trips.where((F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf"))).withColumns(_readings())
    middle = paid.agg(*(F.percentile_approx(c, 0.5).alias(c) for c in ("miles", "minutes", "fare_amount"))).first()
    if middle.fare_amount is None:
        return None
    sound = paid.where("miles IS NOT NULL AND minutes IS NOT NULL").select("miles", "minutes", "fare_amount")
    if sound.isEmpty():
        return F.lit(middle.fare_amount)
    features = VectorAssembler(inputCols=["miles", "minutes"], outputCol="features").transform(sound)
    fitted = LinearRegression(labelCol="fare_amount", solver="normal").fit(features)
    return F.lit(float(fitted.intercept)) + sum(
        F.coalesce(reading, F.lit(middle[name])) * float(rate) for (name, reading), rate in zip(_readings().items(), fitted.coefficients)
    )


def fare_estimates(trips: DataFrame, since: str) -> DataFrame:
    """``id, estimated_fare`` of every trip picked up on or after the date ``since``, learned from earlier ones.

    Amounts and payment of the estimated trips are not looked at. Without earlier fares the estimate is NULL.
    """
    start = F.lit(since).cast("timestamp_ntz")
    estimate = fare_model(trips.where(F.col("tpep_pickup_datetime") < start))
    newer = trips.where(F.col("tpep_pickup_datetime") >= start)
    return newer.select("id", (F.lit(None) if estimate is None else estimate).cast("double").alias("estimated_fare"))
