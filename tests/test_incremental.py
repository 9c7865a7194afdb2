"""Silver and gold stages: paging, stops between write and mark, batches versus one pass."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators.ids import count_between
from tripflow.operators.summaries import daily_summary
from tripflow.schemas import BRONZE_SCHEMA
from tripflow.sources.stores import Lake


def _bronze(spark, ids, day_of=lambda i: 1 + i % 5):
    # Made-up bronze rows for the test; the last payload is deliberately corrupted.
    rows = []
    for i in ids:
        payload = (
            f'{{"tpep_pickup_datetime": "2024-01-{day_of(i):02d} 10:00:00", "fare_amount": {i % 7}.5, '
            f'"total_amount": {i % 11}.25, "trip_distance": 1.0, "tip_amount": 0.5, "passenger_count": 1.0}}'
        )
        rows.append((i, payload, 0, i, 1))
    rows.append((max(ids) + 1, "garbage", 0, max(ids) + 1, 1))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture()
def lake(spark, work):
    return Lake(spark, work)


def _gold(lake):
    return {r.trip_date: tuple(r)[1:] for r in lake.gold.read().collect()}


def test_gold_upsert_keeps_other_days_and_is_idempotent(spark, lake):
    old = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 9, 1.0, 1.0, 1.0, 1.0, 1.0), (dt.date(2024, 1, 1), 9, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "trip_date date, total_trips long, total_revenue double, average_fare double, "
        "average_trip_distance double, average_tip double, total_passengers double",
    )
    lake.gold.upsert(old)
    new = old.where(F.col("trip_date") == dt.date(2024, 1, 1)).withColumn("total_trips", F.lit(3).cast("long"))
    assert lake.gold.upsert(new)
    assert lake.gold.upsert(new)
    assert not lake.gold.upsert(new.where(F.lit(False)))
    got = {r.trip_date: r.total_trips for r in lake.gold.read().collect()}
    assert got == {dt.date(2023, 1, 1): 9, dt.date(2024, 1, 1): 3}


def test_page_upper_id_matches_sorting(spark):
    from tripflow.operators.ids import page_upper_id

    ids = sorted(set(list(range(5, 300, 7)) + list(range(10_000, 10_050)) + [99_999, 500_000]))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    for after, size in ((0, 10), (4, 1), (40, 100), (290, 40), (10_049, 5), (99_999, 1), (500_000, 3)):
        above = [i for i in ids if i > after]
        want = above[min(size, len(above)) - 1] if above else None
        assert page_upper_id(df, after, size) == want


def test_ids_between_marks_are_counted_in_one_pass(spark):
    df = spark.createDataFrame([(i,) for i in (3, 5, 5, 6, 9, 10, 11, 40, 41)], "id long")
    counts = count_between(df, 3, [6, 8, 10, 40])
    assert sorted(map(tuple, counts.collect())) == [(1, 2), (3, 2), (4, 2)]
    assert count_between(df, 3, []).count() == 0
