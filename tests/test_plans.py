"""Physical plans: filters reach the scans, day-partitioned reads prune, no Python in plans."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators.ids import id_range
from tripflow.operators.summaries import daily_summary
from tripflow.queries import reports
from tripflow.queries.tables import table
from tripflow.sources.stores import Lake


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_id_range_pushed_to_parquet(spark, sf001):
    plan = _plan(id_range(table(spark, sf001, "ride_silver"), 10, 20).select("id"))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,10), LessThanOrEqual(id,20)]" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


def test_summary_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.daily_summary(spark, sf001))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:double,trip_distance:double,fare_amount:double,tip_amount:double,total_amount:double>" in plan
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)]" in plan


def test_no_python_in_query_plans(spark, sf001):
    for q in (reports.parse_trip_json, reports.trip_quality_report, reports.load_stats, reports.price_tick_ingest):
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_marks_and_ranges_are_broadcast(spark, sf001):
    plan = _plan(reports.pending_log_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan
    plan = _plan(reports.affected_history(spark, sf001).select(F.col("id")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_replay_lookup_prunes_bronze(spark, sf001, work):
    from tripflow.operators.log import drop_loaded_in_generation

    lake = Lake(spark, work)
    lake.bronze.append(table(spark, sf001, "ride_bronze"))
    batch = spark.createDataFrame(
        [("x", 0, 500, 2), ("y", 3, 900, 2)],
        "json_data string, kafka_partition int, kafka_offset long, kafka_generation int",
    )
    df = drop_loaded_in_generation(batch, lake.bronze.read(), 2, [(0, 500, 500), (3, 900, 900)])
    plan = _plan(df)
    partition_filters = plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "kafka_generation" in partition_filters and "kafka_partition" in partition_filters
    assert "kafka_offset" in plan.split("PushedFilters:")[1].split("\n")[0]
