"""Read-only queries: parsing, envelopes, summaries, log and mark views, quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import pickup_day
from tripflow.operators import envelopes, fares, ids, log, quality, refine, summaries, travel
from tripflow.operators.days import affected_days as days_of
from tripflow.operators.days import restrict_to
from tripflow.operators.ticks import candles, normalize_ticks
from tripflow.operators.upsert import upsert
from tripflow.queries.tables import table
from tripflow.schemas import BRONZE_STAGE, GOLD_STAGE, SILVER_STAGE

PAGE_SIZE = 50_000
LOAD_GENERATION = 2
ESTIMATED_SINCE = "2024-03-01"


def _marks(spark, root):
    return log.bronze_marks(table(spark, root, "progress_marks"))


def _scalar(df: DataFrame, col: str):
    return df.collect()[0][col]


def _id_mark(spark, root, stage) -> int:
    return int(_scalar(log.id_mark(table(spark, root, "progress_marks"), stage), "mark"))


def _generation(spark, root) -> int:
    return int(_scalar(log.current_generation(table(spark, root, "progress_marks")), "generation"))


# Summaries -------------------------------------------------------------------------------

DAILY_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       COUNT(*) AS total_trips,
       SUM(total_amount) AS total_revenue,
       AVG(fare_amount) AS average_fare,
       AVG(trip_distance) AS average_trip_distance,
       AVG(tip_amount) AS average_tip,
       SUM(passenger_count) AS total_passengers
FROM ride_silver
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
"""


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, mean fare, distance and tip, and passengers per pickup day."""
    return summaries.daily_summary(table(spark, root, "ride_silver"))


DAILY_SUMMARY_NAN_AS_NULL_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date,
       COUNT(*) AS total_trips,
       SUM(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS total_revenue,
       AVG(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS average_fare,
       AVG(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS average_trip_distance,
       AVG(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) AS average_tip,
       SUM(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS total_passengers
FROM ride_silver
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1
"""


def daily_summary_nan_as_null(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary with NaN measures treated as missing instead of poisoning the day."""
    return summaries.daily_summary(table(spark, root, "ride_silver"), nan_as_null=True)


GLOBAL_FARE_SUMMARY_SQL = """
SELECT COUNT(*) AS total_trips, SUM(fare_amount) AS total_fare, AVG(fare_amount) AS avg_fare
FROM ride_silver
"""


def global_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row over all typed trips: trip count, fare total and fare mean."""
    return summaries.global_summary(table(spark, root, "ride_silver"), "fare_amount")


# Parsing and envelopes ---------------------------------------------------------------------


def parse_trip_json(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze payload as the 19 typed trip fields, with its id and log position."""
    return refine.parse_trips(
        table(spark, root, "ride_bronze"),
        keep_before=["id"],
        keep_after=["kafka_partition", "kafka_offset", "kafka_generation"],
    )


def parse_fare_json(spark: SparkSession, root: str) -> DataFrame:
    """Every fare message as (trip_id, fare, kafka_timestamp), nothing filtered."""
    return refine.parse_fares(envelopes.to_keyed(table(spark, root, "fare_log")))


def bronze_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Log records as raw bronze rows under generation 2."""
    return envelopes.to_bronze(table(spark, root, "ride_log"), LOAD_GENERATION)


def payload_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Only the payload text of each log record."""
    return envelopes.to_payload(table(spark, root, "ride_log"))


def keyed_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Key, payload and broker time of each fare record."""
    return envelopes.to_keyed(table(spark, root, "fare_log"))


def price_tick_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Price-service responses as (fetched_at, symbol, price) ticks; failed responses skipped."""
    return normalize_ticks(table(spark, root, "price_feed"))


def price_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close price of each symbol; repeated responses count once."""
    return candles(normalize_ticks(table(spark, root, "price_feed").distinct()))


def fare_latest_by_trip(spark: SparkSession, root: str) -> DataFrame:
    """One current fare per trip from a topic that resends and corrects fares."""
    return refine.latest_fares(table(spark, root, "fare_log"))


# Log views -------------------------------------------------------------------------------

LOG_BOUNDS_SQL = """
SELECT "partition", MIN("offset") AS start_offset, MAX("offset") + 1 AS end_offset,
       COUNT(DISTINCT "offset") AS records
FROM ride_log GROUP BY 1
"""


def log_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each log partition's first offset, exclusive end offset and distinct record count."""
    return log.log_bounds(table(spark, root, "ride_log"))


def pending_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log records at or past their partition's bronze mark, with the mark applied."""
    return log.pending_log_rows(table(spark, root, "ride_log"), _marks(spark, root))


def offset_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Log records from each partition's bronze mark (or its earliest record) to the end."""
    return pending_log_rows(spark, root).drop("mark")


def payload_field_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per payload field of the trip topic: how often it is given, kept and lost by typed trips."""
    return quality.payload_field_audit(table(spark, root, "ride_log"))


def reset_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: where the next load starts, under which generation, and if reset."""
    lg = table(spark, root, "ride_log")
    bounds = log.log_bounds(lg).select("partition", "start_offset", "end_offset")
    plan = log.resume_points(bounds, _marks(spark, root))
    return plan.where(F.col("end_offset").isNotNull()).select("partition", "start_offset", "generation", "reset")


def loaded_keys(spark: SparkSession, root: str) -> DataFrame:
    """Bronze positions of the current generation inside each partition's new-batch window."""
    lg = table(spark, root, "ride_log")
    ends = lg.groupBy("partition").agg(F.max("offset").alias("hi"))
    windows = ends.join(F.broadcast(_marks(spark, root)), "partition", "left").select(
        "partition", F.coalesce(F.col("mark"), F.lit(0)).alias("lo"), "hi"
    )
    return log.loaded_keys(table(spark, root, "ride_bronze"), _generation(spark, root), windows)


def drop_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Log records (as generation-2 bronze rows) whose position bronze does not hold."""
    batch = bronze_envelope(spark, root)
    return log.drop_loaded(batch, table(spark, root, "ride_bronze"))


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records available, received past the marks, new after replay removal, days touched."""
    return log.load_stats(
        table(spark, root, "ride_log"), _marks(spark, root), table(spark, root, "ride_bronze"), _generation(spark, root)
    )


def replayed_positions(spark: SparkSession, root: str) -> DataFrame:
    """Log positions that bronze holds more than once."""
    return quality.replayed_positions(table(spark, root, "ride_bronze"))


REPLAYED_POSITIONS_SQL = """
SELECT kafka_generation, kafka_partition, kafka_offset, COUNT(*) AS copies, MIN(id) AS first_id
FROM ride_bronze
WHERE kafka_generation IS NOT NULL AND kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""


def trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: records, tombstones, unreadable, missing pickup, negative total."""
    return quality.trip_quality_report(table(spark, root, "ride_log"))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day: trips, trips logged after the day ended, and the largest delay."""
    return quality.late_arrivals_by_day(table(spark, root, "ride_log"))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily gold against a fresh recomputation: same, differs, missing or orphan."""
    computed = summaries.daily_summary(table(spark, root, "ride_silver"))
    return quality.reconcile(table(spark, root, "daily_gold"), computed)


def approx_daily_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day: fare count and approximate median and 90th percentile fare."""
    return quality.approx_daily_fare_quantiles(table(spark, root, "ride_silver"))


def approx_daily_distinct_cabs(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC log day: records and an estimate of the distinct cabs sending them."""
    return quality.approx_daily_distinct_cabs(table(spark, root, "ride_log"))


# Ids and marks ---------------------------------------------------------------------------


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids each downstream stage has still to process: bronze for silver, silver for gold."""
    s_mark = _id_mark(spark, root, SILVER_STAGE)
    g_mark = _id_mark(spark, root, GOLD_STAGE)
    b = ids.above_mark(table(spark, root, "ride_bronze"), s_mark).select(F.lit("silver").alias("stage"), "id")
    s = ids.above_mark(table(spark, root, "ride_silver"), g_mark).select(F.lit("gold").alias("stage"), "id")
    return b.unionByName(s)


PENDING_IDS_SQL = """
WITH m AS (
  SELECT COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'silver'), 0) AS s,
         COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'gold'), 0) AS g)
SELECT 'silver' AS stage, id FROM ride_bronze, m WHERE id > m.s
UNION ALL
SELECT 'gold' AS stage, id FROM ride_silver, m WHERE id > m.g
"""


def advance_marks(spark: SparkSession, root: str) -> DataFrame:
    """The progress table after loading all of the log without a reset."""
    progress = table(spark, root, "progress_marks")
    bounds = log.log_bounds(table(spark, root, "ride_log"))
    new = bounds.select(
        F.lit(BRONZE_STAGE).alias("pipeline_name"),
        F.col("partition").alias("log_partition"),
        F.lit(None).cast("long").alias("last_processed_id"),
        F.col("end_offset").alias("last_processed_offset"),
        F.lit(_generation(spark, root)).cast("int").alias("kafka_generation"),
        F.current_timestamp().alias("last_run"),
        F.lit("SUCCESS").alias("status"),
    )
    return upsert(progress, new, ["pipeline_name", "log_partition"])


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the new bronze batch: consecutive above the largest bronze id, in position order."""
    batch = drop_loaded(spark, root)
    base = _scalar(ids.high_water_id(table(spark, root, "ride_bronze")), "max_id")
    return ids.assign_ids(batch, base).select("id", "kafka_partition", "kafka_offset")


def high_water_id(spark: SparkSession, root: str) -> DataFrame:
    """The largest id of bronze and of silver (0 when empty)."""
    b = ids.high_water_id(table(spark, root, "ride_bronze")).select(F.lit("ride_bronze").alias("table_name"), "max_id")
    s = ids.high_water_id(table(spark, root, "ride_silver")).select(F.lit("ride_silver").alias("table_name"), "max_id")
    return b.unionByName(s)


HIGH_WATER_ID_SQL = """
SELECT 'ride_bronze' AS table_name, COALESCE(MAX(id), 0) AS max_id FROM ride_bronze
UNION ALL
SELECT 'ride_silver' AS table_name, COALESCE(MAX(id), 0) AS max_id FROM ride_silver
"""


def keyset_page(spark: SparkSession, root: str) -> DataFrame:
    """The next page for silver: the 50,000 smallest bronze ids above the silver mark."""
    return ids.keyset_page(table(spark, root, "ride_bronze"), _id_mark(spark, root, SILVER_STAGE), PAGE_SIZE)


def id_range_slice(spark: SparkSession, root: str) -> DataFrame:
    """Silver ids in (m, m + 50,000] above the gold mark m, with the slice's largest id."""
    m = _id_mark(spark, root, GOLD_STAGE)
    sl = ids.id_range(table(spark, root, "ride_silver"), m, m + PAGE_SIZE).select("id", "tpep_pickup_datetime")
    return ids.with_range_max(sl)


def affected_days(spark: SparkSession, root: str) -> DataFrame:
    """Pickup days touched by silver rows above the gold mark."""
    m = _id_mark(spark, root, GOLD_STAGE)
    return days_of(ids.above_mark(table(spark, root, "ride_silver"), m))


AFFECTED_DAYS_SQL = """
SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM ride_silver
WHERE tpep_pickup_datetime IS NOT NULL
  AND id > COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'gold'), 0)
"""


def affected_history(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row, old or new, whose pickup day is touched by rows above the gold mark."""
    silver = table(spark, root, "ride_silver")
    hist = silver.where(F.col("tpep_pickup_datetime").isNotNull()).withColumn("trip_date", pickup_day("tpep_pickup_datetime"))
    return restrict_to(hist, affected_days(spark, root))


def first_trips(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 distinct trips in file order (source_file, then row_in_file)."""
    from tripflow.operators.publish import first_rows

    # The first keys are found alone; only their rows are then read whole and freed of copies.
    keys, files = ["source_file", "row_in_file"], table(spark, root, "trip_files")
    first = first_rows(files.select(*keys).distinct(), 1000, keys)
    return files.join(first, keys, "left_semi").select(*files.columns).dropDuplicates(keys).orderBy(*keys)


# Reference SQL (DuckDB) for the queries above that it can state exactly ----------------------

_BRONZE_MARKS = "(SELECT log_partition, last_processed_offset, kafka_generation FROM progress_marks WHERE pipeline_name = 'bronze' AND log_partition IS NOT NULL)"
_GOLD_MARK = "COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'gold'), 0)"
_SILVER_MARK = "COALESCE((SELECT MAX(last_processed_id) FROM progress_marks WHERE pipeline_name = 'silver'), 0)"

PENDING_LOG_ROWS_SQL = f"""
SELECT l.*, COALESCE(m.last_processed_offset, 0) AS mark
FROM ride_log l LEFT JOIN {_BRONZE_MARKS} m ON m.log_partition = l."partition"
WHERE l."offset" >= COALESCE(m.last_processed_offset, 0)
"""

OFFSET_RANGE_SCAN_SQL = f"""
SELECT l.*
FROM ride_log l LEFT JOIN {_BRONZE_MARKS} m ON m.log_partition = l."partition"
WHERE l."offset" >= COALESCE(m.last_processed_offset, 0)
"""

RESET_DETECTION_SQL = f"""
WITH b AS (SELECT "partition", MIN("offset") AS first_offset, MAX("offset") + 1 AS end_offset FROM ride_log GROUP BY 1),
j AS (
  SELECT COALESCE(b."partition", m.log_partition) AS "partition", b.first_offset, b.end_offset,
         COALESCE(m.last_processed_offset, 0) AS mark, COALESCE(m.kafka_generation, 1) AS g
  FROM b FULL OUTER JOIN {_BRONZE_MARKS} m ON b."partition" = m.log_partition),
s AS (SELECT MAX(g) AS g, BOOL_OR(mark > 0 AND end_offset IS NOT NULL AND end_offset < mark) AS r FROM j)
SELECT j."partition",
       CASE WHEN s.r THEN j.first_offset WHEN j.mark > 0 THEN j.mark ELSE j.first_offset END AS start_offset,
       CAST(CASE WHEN s.r THEN s.g + 1 ELSE s.g END AS INTEGER) AS generation,
       s.r AS reset
FROM j, s WHERE j.end_offset IS NOT NULL
"""

LOADED_KEYS_SQL = f"""
WITH g AS (SELECT COALESCE(MAX(kafka_generation), 1) AS g FROM {_BRONZE_MARKS} x),
w AS (SELECT l."partition", COALESCE(MAX(m.last_processed_offset), 0) AS lo, MAX(l."offset") AS hi
      FROM ride_log l LEFT JOIN {_BRONZE_MARKS} m ON m.log_partition = l."partition" GROUP BY 1)
SELECT DISTINCT b.kafka_generation, b.kafka_partition, b.kafka_offset
FROM ride_bronze b JOIN w ON b.kafka_partition = w."partition", g
WHERE b.kafka_generation = g.g AND b.kafka_offset BETWEEN w.lo AND w.hi
"""

KEYSET_PAGE_SQL = f"""
SELECT * FROM ride_bronze WHERE id > {_SILVER_MARK} ORDER BY id LIMIT 50000
"""

ID_RANGE_SLICE_SQL = f"""
WITH s AS (SELECT id, tpep_pickup_datetime FROM ride_silver
           WHERE id > {_GOLD_MARK} AND id <= {_GOLD_MARK} + 50000)
SELECT id, tpep_pickup_datetime, (SELECT MAX(id) FROM s) AS range_max FROM s
"""

AFFECTED_HISTORY_SQL = f"""
SELECT s.*, CAST(s.tpep_pickup_datetime AS DATE) AS trip_date
FROM ride_silver s
WHERE s.tpep_pickup_datetime IS NOT NULL
  AND CAST(s.tpep_pickup_datetime AS DATE) IN (
      SELECT CAST(tpep_pickup_datetime AS DATE) FROM ride_silver
      WHERE tpep_pickup_datetime IS NOT NULL AND id > {_GOLD_MARK})
"""

GOLD_RECONCILIATION_SQL = f"""
WITH c AS ({DAILY_SUMMARY_SQL})
SELECT COALESCE(g.trip_date, c.trip_date) AS trip_date,
       g.total_trips AS stored_trips, c.total_trips AS computed_trips,
       g.total_revenue AS stored_revenue, c.total_revenue AS computed_revenue,
       CASE WHEN g.trip_date IS NULL THEN 'missing'
            WHEN c.trip_date IS NULL THEN 'orphan'
            WHEN g.total_trips = c.total_trips AND (
                 (g.total_revenue IS NULL AND c.total_revenue IS NULL)
              OR (isnan(g.total_revenue) AND isnan(c.total_revenue))
              OR (NOT isnan(g.total_revenue) AND NOT isnan(c.total_revenue)
                  AND abs(g.total_revenue - c.total_revenue) <= 1e-9 * greatest(abs(g.total_revenue), abs(c.total_revenue))))
            THEN 'same' ELSE 'differs' END AS status
FROM daily_gold g FULL OUTER JOIN c ON g.trip_date = c.trip_date
"""

FIRST_TRIPS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM trip_files) ORDER BY source_file, row_in_file LIMIT 1000
"""



# Monitoring ------------------------------------------------------------------------------


def partition_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: end offset, bronze mark, records not yet loaded, oldest waiting time.

    The load's backlog: distinct offsets at or past the partition's mark (missing or NULL: 0)
    and the earliest broker time among them (NULL when nothing waits).
    """
    return log.partition_lag(table(spark, root, "ride_log"), _marks(spark, root))


PARTITION_LAG_SQL = f"""
WITH l AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM ride_log),
m AS (SELECT log_partition, MAX(last_processed_offset) AS mark FROM {_BRONZE_MARKS} x GROUP BY 1)
SELECT l."partition", MAX(l."offset") + 1 AS end_offset, COALESCE(MAX(m.mark), 0) AS mark,
       COUNT(DISTINCT CASE WHEN l."offset" >= COALESCE(m.mark, 0) THEN l."offset" END) AS pending_records,
       MIN(CASE WHEN l."offset" >= COALESCE(m.mark, 0) THEN l."timestamp" END) AS oldest_pending
FROM l LEFT JOIN m ON m.log_partition = l."partition"
GROUP BY 1
"""


def zone_daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup day and pickup zone: trips, revenue and mean fare of the typed trips.

    One zone takes a large share of all trips; the aggregation is partial per task before the
    shuffle, so that zone costs one row per task and day, not one task for all its trips.
    """
    return summaries.zone_daily_demand(table(spark, root, "ride_silver"))


ZONE_DAILY_DEMAND_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, pulocationid,
       COUNT(*) AS trips, SUM(total_amount) AS revenue, AVG(fare_amount) AS average_fare
FROM ride_silver
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def zone_pair_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """The typical travel time between zones for each hour of the day, unmoved by absurd trips."""
    return travel.zone_pair_travel_times(table(spark, root, "ride_silver"))


ZONE_PAIR_TRAVEL_TIMES_SQL = """
SELECT pulocationid, dolocationid, CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour, COUNT(*) AS trips,
       median(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS typical_seconds
FROM ride_silver
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1, 2, 3
"""


def cab_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Each cab's working shifts: trips, revenue and time with passengers."""
    return travel.cab_shifts(travel.keyed_trips(table(spark, root, "ride_log")))


def fare_estimates(spark: SparkSession, root: str) -> DataFrame:
    """What each newer trip should have cost, going by the distance, time and fare of earlier trips."""
    return fares.fare_estimates(table(spark, root, "ride_silver"), ESTIMATED_SINCE)
