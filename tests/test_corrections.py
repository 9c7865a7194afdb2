"""Corrections of stored tables: double loads, rebuilds, replaced days and the removal of old versions."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tripflow.operators.summaries import daily_summary
from tripflow.plans import repair
from tripflow.queries import jobs
from tripflow.schemas import GOLD_STAGE, SILVER_STAGE
from tripflow.sources.stores import Lake, SilverStore

NAN = float("nan")


@pytest.fixture()
def lake(spark, work):
    return Lake(spark, work)


def trips(spark, rows):
    """Trips as (id, pickup day of January or None, passengers, log partition, log offset)."""
    rows = [(i, d and dt.datetime(2024, 1, d, 8), p, part, off) for i, d, p, part, off in rows]
    return SilverStore.conform(spark.createDataFrame(rows, "id long, tpep_pickup_datetime timestamp_ntz, passenger_count double, kafka_partition int, kafka_offset long"))


DOUBLE = [
    (1, 1, 2.0, 0, 10), (2, 1, 2.0, 0, 10),  # a copy
    (3, 2, NAN, 0, 11), (4, 2, NAN, 0, 11), (5, 2, None, 0, 11),  # NaN equals NaN, but not NULL
    (6, 3, 1.0, 0, 12), (7, 3, 3.0, 0, 12),  # one position in two lives of the topic
    (8, 4, 1.0, None, 13), (9, 4, 1.0, None, 13),  # no position
    (10, None, 1.0, 1, 14), (11, None, 1.0, 1, 14),  # no pickup
]


def test_double_loads_are_removed_once(spark, lake):
    lake.silver.append(trips(spark, DOUBLE))
    lake.gold.upsert(daily_summary(lake.silver.read()).withColumn("total_revenue", F.lit(7.0)))
    assert set(repair.remove_double_loads(spark, lake.silver, lake.gold)) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), None}
    assert sorted(r.id for r in lake.silver.read().collect()) == [1, 3, 5, 6, 7, 8, 9, 10]
    gold = {r.trip_date.day: (r.total_trips, r.total_revenue) for r in lake.gold.read().collect()}
    assert gold == {1: (1, None), 2: (2, None), 3: (2, 7.0), 4: (2, 7.0)}
    assert repair.remove_double_loads(spark, lake.silver, lake.gold) == []
    # Later loads of a corrected day are read beside its corrected rows.
    lake.silver.append(trips(spark, [(20, 1, 5.0, 0, 30), (21, None, 5.0, 0, 31)]))
    assert sorted(r.id for r in lake.silver.read().collect()) == [1, 3, 5, 6, 7, 8, 9, 10, 20, 21]
    lake.silver.append(trips(spark, [(22, 1, 5.0, 0, 30)]))
    assert repair.remove_double_loads(spark, lake.silver, lake.gold) == [dt.date(2024, 1, 1)]
    assert sorted(r.id for r in lake.silver.read().collect()) == [1, 3, 5, 6, 7, 8, 9, 10, 20, 21]


def test_a_repair_that_breaks_off_is_finished_by_the_next(spark, lake, monkeypatch):
    lake.silver.append(trips(spark, DOUBLE))
    before = lake.silver.read().count()
    with monkeypatch.context() as broken:
        broken.setattr(type(lake.silver), "commit_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair.remove_double_loads(spark, lake.silver, lake.gold)
    assert lake.silver.read().count() == before
    assert len(repair.remove_double_loads(spark, lake.silver, lake.gold)) == 3
    assert lake.silver.read().count() == before - 3


def test_repair_of_the_given_tables_matches_sql(spark, sf001):
    connection = duckdb.connect()
    for name in ("ride_silver", "daily_gold"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sf001}/{name}.parquet'")

    def plain(rows):
        return sorted(tuple("nan" if v != v else round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)

    got = jobs.silver_double_load_repair(spark, sf001).collect()
    assert plain(got) == plain(connection.execute(jobs.SILVER_DOUBLE_LOAD_REPAIR_SQL).fetchall())


def payload(day):
    return f'{{"tpep_pickup_datetime": "2024-01-{day:02} 08:00:00", "total_amount": {day}}}'


@pytest.mark.parametrize("page", [50_000, 700])
def test_every_page_saves_its_mark(spark, sf0001, monkeypatch, page):
    monkeypatch.setattr(jobs, "PAGE_SIZE", page)
    read = lambda name: duckdb.sql(f"SELECT * FROM '{sf0001}/{name}.parquet'")
    marks = {n: m or 0 for n, m in read("progress_marks").project("pipeline_name, last_processed_id").fetchall()}
    expected = []
    for stage, name, source in (("silver", SILVER_STAGE, "ride_bronze"), ("gold", GOLD_STAGE, "ride_silver")):
        start = marks.get(name, 0)
        ids = sorted({i for (i,) in read(source).project("id").fetchall() if i is not None and i > start})
        groups = {}
        for place, i in enumerate(ids):
            groups.setdefault(place // page if stage == "silver" else (i - start - 1) // page, []).append(i)
        expected += [(stage, step, len(g), g[-1]) for step, g in enumerate(groups.values(), 1)]
    assert expected and sorted(map(tuple, jobs.silver_mark_history(spark, sf0001).collect())) == sorted(expected)
