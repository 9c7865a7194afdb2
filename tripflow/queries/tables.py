"""Access to the input tables of a folder and to working copies of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, PROGRESS_COLUMNS
from tripflow.session import new_workspace
from tripflow.sources.stores import Lake


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def seeded_lake(
    spark: SparkSession,
    root: str,
    name: str,
    bronze: bool = False,
    silver: bool = False,
    gold: bool = False,
    progress: bool = True,
) -> Lake:
    """A fresh lake continuing the folder's tables.

    Bronze and silver read the given tables as their base and append beside them; gold and
    the progress marks, which jobs rewrite, start as copies.
    """
    lake = Lake(
        spark,
        new_workspace(spark, name),
        bronze_base=table(spark, root, "ride_bronze").select(*BRONZE_COLUMNS) if bronze else None,
        silver_base=table(spark, root, "ride_silver") if silver else None,
    )
    if gold:
        lake.gold.upsert(table(spark, root, "daily_gold").select(*GOLD_COLUMNS))
    if progress:
        lake.progress.save(table(spark, root, "progress_marks").select(*PROGRESS_COLUMNS))
    return lake
