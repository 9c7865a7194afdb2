"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from tripflow.queries import jobs, reports

TABLES = ["ride_log", "ride_bronze", "ride_silver", "daily_gold", "progress_marks", "fare_log", "price_feed", "trip_files"]

CASES = {
    "daily_summary": (reports.daily_summary, reports.DAILY_SUMMARY_SQL),
    "partition_lag": (reports.partition_lag, reports.PARTITION_LAG_SQL),
    "zone_daily_demand": (reports.zone_daily_demand, reports.ZONE_DAILY_DEMAND_SQL),
    "zone_pair_travel_times": (reports.zone_pair_travel_times, reports.ZONE_PAIR_TRAVEL_TIMES_SQL),
    "daily_summary_nan_as_null": (reports.daily_summary_nan_as_null, reports.DAILY_SUMMARY_NAN_AS_NULL_SQL),
    "global_fare_summary": (reports.global_fare_summary, reports.GLOBAL_FARE_SUMMARY_SQL),
    "log_bounds": (reports.log_bounds, reports.LOG_BOUNDS_SQL),
    "replayed_positions": (reports.replayed_positions, reports.REPLAYED_POSITIONS_SQL),
    "pending_ids": (reports.pending_ids, reports.PENDING_IDS_SQL),
    "high_water_id": (reports.high_water_id, reports.HIGH_WATER_ID_SQL),
    "affected_days": (reports.affected_days, reports.AFFECTED_DAYS_SQL),
    "pending_log_rows": (reports.pending_log_rows, reports.PENDING_LOG_ROWS_SQL),
    "offset_range_scan": (reports.offset_range_scan, reports.OFFSET_RANGE_SCAN_SQL),
    "reset_detection": (reports.reset_detection, reports.RESET_DETECTION_SQL),
    "loaded_keys": (reports.loaded_keys, reports.LOADED_KEYS_SQL),
    "keyset_page": (reports.keyset_page, reports.KEYSET_PAGE_SQL),
    "id_range_slice": (reports.id_range_slice, reports.ID_RANGE_SLICE_SQL),
    "affected_history": (reports.affected_history, reports.AFFECTED_HISTORY_SQL),
    "gold_reconciliation": (reports.gold_reconciliation, reports.GOLD_RECONCILIATION_SQL),
    "first_trips": (reports.first_trips, reports.FIRST_TRIPS_SQL),
    "gold_incremental_refresh": (jobs.gold_incremental_refresh, jobs.GOLD_INCREMENTAL_REFRESH_SQL),
    "gold_id_batches": (jobs.gold_id_batches, jobs.GOLD_INCREMENTAL_REFRESH_SQL),
    "upsert_daily_gold": (jobs.upsert_daily_gold, jobs.UPSERT_DAILY_GOLD_SQL),
    "file_landing": (jobs.file_landing, jobs.FILE_LANDING_SQL),
    "silver_day_partitioned_write": (jobs.silver_day_partitioned_write, jobs.SILVER_DAY_PARTITIONED_WRITE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, name):
    root, con = duck
    query, sql = CASES[name]
    df = query(spark, root)
    got = _rows(df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
    assert len(df.columns) == len(con.execute(sql).description)
