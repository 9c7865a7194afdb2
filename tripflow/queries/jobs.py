"""Queries that run the jobs: loads, refreshes, upserts, landing, publishing and the lake flow.

Each works on copies of the input tables under a fresh folder and returns what it wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import bytes_to_text, parse_json, parse_timestamp
from tripflow.operators.envelopes import to_keyed
from tripflow.operators.ids import count_between
from tripflow.operators.log import bronze_marks, log_bounds, read_ranges, retention_gaps
from tripflow.operators.publish import to_messages
from tripflow.operators.summaries import daily_summary
from tripflow.plans import lake as lake_plans
from tripflow.plans.bronze import load_bronze, plan_load
from tripflow.plans.flow import run_medallion
from tripflow.plans.gold import refresh_gold
from tripflow.plans.quarantine import load_checked_trips, read_quarantine
from tripflow.plans.repair import rebuild, remove_double_loads
from tripflow.plans.silver import load_silver
from tripflow.queries.reports import PAGE_SIZE, first_trips
from tripflow.queries.tables import seeded_lake, table
from tripflow.schemas import (
    BRONZE_COLUMNS,
    GOLD_COLUMNS,
    GOLD_STAGE,
    SILVER_STAGE,
    SILVER_TRIP_COLUMNS,
    TRIP_FILE_FIELDS,
    TRIP_FILE_SCHEMA,
)
from tripflow.session import new_workspace, stage
from tripflow.sources.log import LogSource, range_options
from tripflow.sources.parquet import read_parquet, write_parquet
from tripflow.sources.stores import Lake

TRIP_FIELDS = [n for n, _ in TRIP_FILE_FIELDS]
APPENDED_SILVER = ["bronze_id", *SILVER_TRIP_COLUMNS]


def _log(root: str, name: str = "ride_log") -> LogSource:
    return LogSource(path=f"{root.rstrip('/')}/{name}.parquet")


def _bronze_after(lake: Lake, before: int) -> DataFrame:
    return lake.bronze.read().where(F.col("id") > F.lit(before))


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).collect()[0]["m"])


# Bronze ------------------------------------------------------------------------------------


def bronze_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after loading the log's new records once each from the per-partition marks."""
    lake = seeded_lake(spark, root, "bronze-load", bronze=True)
    load_bronze(spark, table(spark, root, "ride_log"), lake.bronze, lake.progress)
    return lake.bronze.read()


def bronze_growth_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows that a second scheduled load appends once the topic has grown."""
    lake = seeded_lake(spark, root, "bronze-growth", bronze=True)
    log = table(spark, root, "ride_log")
    load_bronze(spark, log, lake.bronze, lake.progress)
    before = _max_id(lake.bronze.read())
    load_bronze(spark, log.unionByName(table(spark, root, "ride_log_later")), lake.bronze, lake.progress)
    return _bronze_after(lake, before).drop("id")


def forced_generation_reload(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended when the caller declares a reset: the whole log under a new generation."""
    lake = seeded_lake(spark, root, "forced-reload", bronze=True)
    before = _max_id(table(spark, root, "ride_bronze"))
    load_bronze(spark, table(spark, root, "ride_log"), lake.bronze, lake.progress, force_new_generation=True)
    return _bronze_after(lake, before)


def log_retention_gap(spark: SparkSession, root: str) -> DataFrame:
    """Offsets that the topic dropped before bronze could load them, as found by the load of the rest."""
    lake = seeded_lake(spark, root, "retention", bronze=True)
    log = table(spark, root, "ride_log_later")
    gaps = retention_gaps(log_bounds(log), bronze_marks(lake.progress.current()), lake.bronze.read())
    gaps, _ = stage(spark, gaps, "retention-gaps")
    load_bronze(spark, log, lake.bronze, lake.progress)
    return gaps


def broker_read_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The start and end offsets that the next bronze load hands to the topic's broker."""
    log = table(spark, root, "ride_log").unionByName(table(spark, root, "ride_log_later"))
    options = range_options("taxi-rides", read_ranges(plan_load(log, table(spark, root, "progress_marks"))))
    return spark.createDataFrame([(options["startingOffsets"], options["endingOffsets"])], "starting_offsets string, ending_offsets string")


# Silver ------------------------------------------------------------------------------------


def _silver_load(spark: SparkSession, root: str, page_size: int | None, name: str) -> DataFrame:
    lake = seeded_lake(spark, root, name, silver=True)
    load_silver(spark, table(spark, root, "ride_bronze"), lake.silver, lake.progress, page_size=page_size)
    return lake.silver.read().where(F.col("bronze_id").isNotNull())


def silver_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips appended to silver for every bronze row above the silver mark."""
    rows = _silver_load(spark, root, None, "silver-load")
    return rows.select(*APPENDED_SILVER, "kafka_partition", "kafka_offset", "kafka_generation")


def silver_paged_drain(spark: SparkSession, root: str) -> DataFrame:
    """The silver load done in keyset pages of 50,000 bronze ids, each with its own mark."""
    return _silver_load(spark, root, PAGE_SIZE, "silver-pages").select(*APPENDED_SILVER)


def silver_day_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips written to a silver folder with one folder per pickup day, read back."""
    from tripflow.operators.summaries import with_trip_date

    path = new_workspace(spark, "silver-by-day")
    silver = table(spark, root, "ride_silver")
    write_parquet(with_trip_date(silver).hint("rebalance", "trip_date"), path, "append", ["trip_date"])
    schema = T.StructType(silver.schema.fields + [T.StructField("trip_date", T.DateType())])
    return read_parquet(spark, path, schema)


# Gold --------------------------------------------------------------------------------------


def _gold_refresh(spark: SparkSession, root: str, batch_ids: int | None, name: str) -> DataFrame:
    lake = seeded_lake(spark, root, name, gold=True)
    refresh_gold(spark, table(spark, root, "ride_silver"), lake.gold, lake.progress, batch_ids=batch_ids)
    return lake.gold.read()


def gold_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold after recomputing every day touched by silver rows above the gold mark."""
    return _gold_refresh(spark, root, None, "gold-refresh")


def gold_id_batches(spark: SparkSession, root: str) -> DataFrame:
    """The gold refresh done in consecutive ranges of 50,000 silver ids."""
    return _gold_refresh(spark, root, PAGE_SIZE, "gold-batches")


def silver_mark_history(spark: SparkSession, root: str) -> DataFrame:
    """Every mark that a paged silver load and a batched gold refresh save, with the ids it covers.

    Shows that no page is left without a mark, so a job that is stopped repeats one page at most.
    """
    lake = seeded_lake(spark, root, "mark-history", bronze=True, silver=True, gold=True)
    silver = table(spark, root, "ride_silver")
    runs = {
        GOLD_STAGE: ("gold", silver, lambda: refresh_gold(spark, silver, lake.gold, lake.progress, PAGE_SIZE)),
        SILVER_STAGE: ("silver", lake.bronze.read(), lambda: load_silver(spark, lake.bronze.read(), lake.silver, lake.progress, PAGE_SIZE)),
    }
    found = spark.createDataFrame([], "stage string, step int, row_count long, mark long")
    for name, (stage_name, source, run) in runs.items():
        mark = lake.progress.id_mark(name)
        given = len({m["step"] for m in lake.progress.history(name)})
        run()
        saved = [m for m in lake.progress.history(name) if m["step"] >= given and m["pipeline_name"] == name and m["log_partition"] is None]
        marks = [after["last_processed_id"] for after in saved]
        steps = spark.createDataFrame([(stage_name, step, m) for step, m in enumerate(marks, 1)], "stage string, step int, mark long")
        counts = count_between(source, mark, marks)
        found = found.union(steps.join(counts, "step", "left").select("stage", "step", F.coalesce("row_count", F.lit(0)), "mark"))
    return found


def upsert_daily_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold after upserting the daily summary of all silver rows."""
    lake = seeded_lake(spark, root, "gold-upsert", gold=True, progress=False)
    lake.gold.upsert(daily_summary(table(spark, root, "ride_silver")))
    return lake.gold.read()


def silver_double_load_repair(spark: SparkSession, root: str) -> DataFrame:
    """Gold after trips that silver holds twice were removed and their days recomputed."""
    lake = seeded_lake(spark, root, "double-loads", silver=True, gold=True, progress=False)
    remove_double_loads(spark, lake.silver, lake.gold)
    return lake.gold.read()


def bronze_to_gold_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary after silver and gold were built anew from all of bronze."""
    return rebuild(seeded_lake(spark, root, "rebuild", bronze=True)).gold.read()


# Whole flow ------------------------------------------------------------------------------------


def log_to_gold_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Gold after running the three stages on the current bronze, silver, gold and marks."""
    lake = seeded_lake(spark, root, "flow", bronze=True, silver=True, gold=True)
    return run_medallion(spark, table(spark, root, "ride_log"), lake)


def log_to_gold_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary built from the log alone, starting from empty tables and marks."""
    lake = Lake(spark, new_workspace(spark, "backfill"))
    return run_medallion(spark, table(spark, root, "ride_log"), lake)


def quarantine_bad_trips(spark: SparkSession, root: str) -> DataFrame:
    """The records that a checked load kept out of silver and gold, one row per reason."""
    lake = Lake(spark, new_workspace(spark, "checked"))
    load_checked_trips(spark, table(spark, root, "ride_log"), lake)
    return read_quarantine(spark, lake).select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), F.explode("reasons").alias("reason"))


# Files and publishing ------------------------------------------------------------------------


def file_landing(spark: SparkSession, root: str) -> DataFrame:
    """The raw folder after landing the trip files twice: every file once."""
    raw = new_workspace(spark, "landing")
    files = table(spark, root, "trip_files")
    lake_plans.land_files(spark, files, raw)
    lake_plans.land_files(spark, files, raw)
    return lake_plans.read_landed(spark, raw)


def _publish(spark: SparkSession, trips: DataFrame, name: str) -> DataFrame:
    from tripflow.sources.log import read_log, write_log

    target = LogSource(path=new_workspace(spark, name), topic="taxi-rides")
    write_log(to_messages(trips, TRIP_FIELDS), target)
    return read_log(spark, target)


def publish_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every trip row as one keyless JSON message, written to a log and read back as text."""
    log = _publish(spark, table(spark, root, "trip_files"), "publish")
    return log.select(bytes_to_text("value").alias("value"))


# Trip files as messages: the 19 fields under their file names; times travel as text.
_FILE_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(n, T.StringType() if n in ("tpep_pickup_datetime", "tpep_dropoff_datetime") else t)
        for n, t in TRIP_FILE_FIELDS
    ]
)


def publish_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 trips published as messages, read back from the log and parsed."""
    log = _publish(spark, first_trips(spark, root), "roundtrip")
    parsed = log.select(parse_json(bytes_to_text("value"), _FILE_MESSAGE_SCHEMA).alias("m"))
    cols = []
    for f in TRIP_FILE_SCHEMA.fields:
        c = F.col(f"m.{f.name}")
        cols.append((parse_timestamp(c) if f.dataType == T.TimestampNTZType() else c).alias(f.name))
    return parsed.select(*cols)


# Lake flow ---------------------------------------------------------------------------------


def lake_silver_refine(spark: SparkSession, root: str) -> DataFrame:
    """Fare records with a trip id, refined from the raw fare folder into the silver folder."""
    work = new_workspace(spark, "lake-refine")
    to_keyed(table(spark, root, "fare_log")).write.parquet(f"{work}/raw")
    lake_plans.refine_fares_once(spark.read.parquet(f"{work}/raw"), f"{work}/silver")
    return lake_plans.read_folder(spark, f"{work}/silver", lake_plans.LAKE_SILVER_SCHEMA)


def lake_gold_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The overall fare summary row appended for one run over the refined fares."""
    work = new_workspace(spark, "lake-gold")
    lake_plans.refine_fares_once(to_keyed(table(spark, root, "fare_log")), f"{work}/silver")
    return lake_plans.snapshot_summary(spark, f"{work}/silver", f"{work}/gold")


def lake_log_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """The fare flow from topic to raw, refined and summary folders in one call."""
    return lake_plans.run_lake(spark, _log(root, "fare_log"), new_workspace(spark, "lake"))


# Reference SQL (DuckDB) for the jobs whose end state it can state exactly ---------------------

_TOUCHED_DAYS = """(SELECT CAST(tpep_pickup_datetime AS DATE) FROM ride_silver
  WHERE tpep_pickup_datetime IS NOT NULL
    AND id > COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'gold'), 0))"""

_DAILY = """SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS total_trips,
       SUM(total_amount) AS total_revenue, AVG(fare_amount) AS average_fare,
       AVG(trip_distance) AS average_trip_distance, AVG(tip_amount) AS average_tip,
       SUM(passenger_count) AS total_passengers
FROM ride_silver WHERE tpep_pickup_datetime IS NOT NULL"""

GOLD_INCREMENTAL_REFRESH_SQL = f"""
SELECT * FROM daily_gold WHERE trip_date NOT IN {_TOUCHED_DAYS}
UNION ALL
{_DAILY} AND CAST(tpep_pickup_datetime AS DATE) IN {_TOUCHED_DAYS} GROUP BY 1
"""

UPSERT_DAILY_GOLD_SQL = f"""
WITH u AS ({_DAILY} GROUP BY 1)
SELECT * FROM daily_gold WHERE trip_date NOT IN (SELECT trip_date FROM u)
UNION ALL
SELECT * FROM u
"""

# Days with trips that silver holds twice are recomputed without the copies; all others stay.
SILVER_DOUBLE_LOAD_REPAIR_SQL = f"""
WITH t AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date, kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
         AND row_number() OVER (PARTITION BY {", ".join(SILVER_TRIP_COLUMNS)}, kafka_partition, kafka_offset ORDER BY id) > 1 AS copy
  FROM ride_silver
), d AS (SELECT DISTINCT trip_date FROM t WHERE copy AND trip_date IS NOT NULL)
SELECT * FROM daily_gold WHERE trip_date NOT IN (FROM d)
UNION ALL
SELECT trip_date, COUNT(*), SUM(total_amount), AVG(fare_amount), AVG(trip_distance), AVG(tip_amount), SUM(passenger_count)
FROM t WHERE NOT copy AND trip_date IN (FROM d) GROUP BY 1
"""

FILE_LANDING_SQL = """
SELECT DISTINCT * FROM trip_files
"""

SILVER_DAY_PARTITIONED_WRITE_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM ride_silver
"""

