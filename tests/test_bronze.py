"""Bronze load: offsets, marks, replays, resets and ids on small built logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators.ids import assign_ids
from tripflow.operators.log import drop_loaded
from tripflow.sources.stores import Lake

TS = dt.datetime(2024, 1, 1)


def _log(spark, spec, tag="a"):
    """spec: {partition: iterable of offsets}; payload text tells the records apart.

    The records are made up for the test.
    """
    rows = [
        (None, bytearray(f'{{"n": "{tag}-{p}-{o}"}}'.encode()), "t", p, o, TS, 0)
        for p, offsets in spec.items()
        for o in offsets
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def _marks(lake, spark):
    cur = lake.progress.current().where(F.col("pipeline_name") == "bronze").collect()
    return {r.log_partition: (r.last_processed_offset, r.kafka_generation) for r in cur}


def _rows(lake):
    return lake.bronze.read().collect()


@pytest.fixture()
def lake(spark, work):
    return Lake(spark, work)


def test_drop_loaded_null_keys_and_batch_repeats(spark):
    batch = spark.createDataFrame(
        [("x", 0, 1, 2), ("x", 0, 1, 2), ("y", 0, 2, 2), ("z", None, None, None)],
        "json_data string, kafka_partition int, kafka_offset long, kafka_generation int",
    )
    existing = spark.createDataFrame(
        [(1, "other", 0, 2, 2), (2, "n", None, None, None)],
        "id long, json_data string, kafka_partition int, kafka_offset long, kafka_generation int",
    )
    got = sorted((r.json_data, r.kafka_offset) for r in drop_loaded(batch, existing).collect())
    assert got == [("x", 1), ("x", 1), ("z", None)]


def test_assign_ids_matches_global_row_number(spark):
    rows = [(p, o) for p in range(3) for o in list(range(0, 40, 3)) + [10**7, 10**7 + 5]]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long")
    got = sorted((r.kafka_partition, r.kafka_offset, r.id) for r in assign_ids(df, 100, bucket_offsets=8).collect())
    want = [(p, o, 101 + i) for i, (p, o) in enumerate(sorted(rows))]
    assert got == want
