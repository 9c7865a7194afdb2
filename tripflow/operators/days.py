"""Finding the days a batch touches and the history of those days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import pickup_day


def affected_days(delta: DataFrame, ts: str = "tpep_pickup_datetime", name: str = "trip_date") -> DataFrame:
    """Distinct non-NULL pickup days of a batch (stray years kept)."""
    return delta.select(pickup_day(ts).alias(name)).where(F.col(name).isNotNull()).distinct()


def restrict_to(history: DataFrame, days: DataFrame, key: str = "trip_date") -> DataFrame:
    """All history rows whose day is one of ``days`` (a semi-join).

    On a store partitioned by ``key``, Spark prunes the partitions of other days at run time.
    """
    if key not in history.columns:
        history = history.withColumn(key, pickup_day("tpep_pickup_datetime"))
    return history.join(days.select(key), key, "left_semi").select(*history.columns)
