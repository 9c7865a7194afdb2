"""Candles and current fares against plain Python over the given tables."""

import json
from collections import defaultdict

import pytest
from tripflow.queries import jobs, reports
from tripflow.queries.tables import table


def test_latest_fares(spark, sf0001):
    latest, seen = {}, {(r.partition, r.offset): r for r in table(spark, sf0001, "fare_log").collect()}
    counts = defaultdict(int)
    for r in seen.values():
        try:
            message = json.loads(bytes(r.value or b""))
        except ValueError:
            continue
        trip = message.get("trip_id") if isinstance(message, dict) else None
        if type(trip) is int and abs(trip) < 2**31:
            counts[trip] += 1
            latest[trip] = max(latest.get(trip, (r.timestamp, -1, -1)), (r.timestamp, r.partition, r.offset))
    got = {r.trip_id: (r.kafka_timestamp, r.messages) for r in reports.fare_latest_by_trip(spark, sf0001).collect()}
    assert got == {t: (latest[t][0], n) for t, n in counts.items()}


def test_growth_load_appends_only_records_past_the_first_run(spark, sf0001):
    log, later = (table(spark, sf0001, name).collect() for name in ("ride_log", "ride_log_later"))
    ends = defaultdict(int)
    for r in log:
        ends[r.partition] = max(ends[r.partition], r.offset + 1)
    expected = {(r.partition, r.offset): r.value for r in later if r.offset >= ends[r.partition]}
    got = jobs.bronze_growth_load(spark, sf0001).collect()
    assert {(r.kafka_partition, r.kafka_offset) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        value = expected[r.kafka_partition, r.kafka_offset]
        assert r.json_data == (None if value is None else bytes(value).decode(errors="replace"))
