"""Writes that break off, logs that are published to twice, and logs with many partitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripflow.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, LOG_SCHEMA
from tripflow.sources.parquet import stream_parquet
from tripflow.sources.stores import Lake, next_version


@pytest.fixture()
def lake(spark, work):
    return Lake(spark, work)


def _broken_off(spark, path):
    """What a write leaves that stopped before its commit."""
    folder = f"{path}/{next_version(spark, path)}/_temporary"
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(location)


def _day(spark, day):
    return spark.createDataFrame([(dt.date(2024, 1, day), 1, 1.0, 1.0, 1.0, 1.0, 1.0)], GOLD_SCHEMA)


def test_gold_survives_a_write_that_broke_off(spark, lake):
    lake.gold.upsert(_day(spark, 1))
    _broken_off(spark, lake.gold.path)
    assert lake.gold.read().count() == 1
    lake.gold.upsert(_day(spark, 2))
    assert lake.gold.read().count() == 2


def test_a_log_with_thousands_of_partitions(spark, lake):
    log = spark.range(5000).select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"{}").alias("value"), F.lit("t").alias("topic"),
        F.col("id").cast("int").alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    # Bronze without a folder for each of the partitions, which would make the test slow.
    from tripflow.operators.log import drop_loaded_in_generation

    held = spark.createDataFrame([(1, "{}", 7, 7, 1)], BRONZE_SCHEMA)
    batch = log.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"))
    assert drop_loaded_in_generation(batch, held, 1, [(i, i, i) for i in range(5000)]).count() == 4999


@pytest.mark.parametrize("name", ["log", "log.parquet"])
def test_streams_read_folders_of_any_name(spark, work, name):
    empty = spark.createDataFrame([(b"a", b"b", "t", 0, 1, dt.datetime(2024, 1, 1), 0)], LOG_SCHEMA)
    empty.union(empty).repartition(2).write.parquet(f"{work}/{name}")
    query = stream_parquet(spark, f"{work}/{name}", LOG_SCHEMA).writeStream.format("parquet").option("checkpointLocation", f"{work}/c").trigger(availableNow=True).start(f"{work}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{work}/out").count() == 2
