"""Shifts of cabs and checked loads, compared with plain loops over the same records."""

import datetime as dt
import math

import pytest

from tests import expected as ref
from tripflow.operators.travel import cab_shifts
from tripflow.queries import reports


def plain_shifts(trips):
    """``trips``: (cab, pickup, dropoff, total) in any order."""
    shifts, free = {}, {}
    for cab, pickup, dropoff, total in sorted(trips, key=lambda t: t[:3]):
        own = shifts.setdefault(cab, [])
        if not own or pickup > free[cab] + dt.timedelta(hours=4):
            own.append([pickup, dropoff, 0, None, 0.0])
            free[cab] = max(free.get(cab, pickup), pickup)
        shift = own[-1]
        shift[1], shift[2] = max(shift[1], dropoff), shift[2] + 1
        if total is not None and not math.isnan(total):
            shift[3] = (shift[3] or 0.0) + total
        shift[4] += max(0.0, (dropoff - max(pickup, free[cab])).total_seconds())
        free[cab] = max(free[cab], dropoff)
    return {(cab, s[0]): tuple(s[1:]) for cab, own in shifts.items() for s in own}


def assert_shifts(rows, want):
    got = {(r.cab, r.shift_start): (r.shift_end, r.trips, r.revenue, r.busy_seconds) for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(got)
    assert all(ref.same(a, b, 1e-6) for key in want for a, b in zip(got[key], want[key]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shifts_of_the_log(spark, data_dir, folder):
    records = [r for r in ref.distinct_positions(ref.read(f"{data_dir}/{folder}", "ride_log")) if r["key"] is not None]
    trips = [(ref.text(r["key"]), ref.parse_trip(ref.text(r["value"]))) for r in records]
    times = [(cab, t["tpep_pickup_datetime"], t["tpep_dropoff_datetime"], t["total_amount"]) for cab, t in trips]
    want = plain_shifts([t for t in times if t[1] and t[2] and t[2] >= t[1]])
    assert_shifts(reports.cab_shifts(spark, f"{data_dir}/{folder}").collect(), want)


def test_shifts_over_midnight_with_overlaps_and_ties(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    trips = [
        ("a", at(1, 23), at(2, 1), 5.0), ("a", at(1, 23), at(1, 23), None), ("a", at(1, 23), at(2, 1), 5.0), ("a", at(2, 0), at(2, 0, 30), math.nan),
        ("a", at(2, 5), at(2, 6), 1.0), ("a", at(2, 10, 1), at(5, 0), 2.0), ("a", at(4, 0), at(4, 1), 2.0), ("a", at(5, 4), at(5, 5), 2.0), ("b", at(2, 0), at(2, 0), None),
    ]
    rows = [(0, i, cab, a, b, None if t is None or math.isnan(t) else t) for i, (cab, a, b, t) in enumerate(trips)]
    frame = spark.createDataFrame(rows, "partition int, offset long, cab string, pickup timestamp_ntz, dropoff timestamp_ntz, total_amount double")
    assert_shifts(cab_shifts(frame).collect(), plain_shifts(trips))


def reasons(record):
    payload = ref.text(record["value"])
    if ref.load_object(payload) is None:
        return {"unreadable"}
    trip, sent = ref.parse_trip(payload), record["timestamp"].replace(tzinfo=None)
    pickup, dropoff, total = (trip[c] for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount"))
    found = {
        "no_pickup": pickup is None,
        "stray_pickup": pickup and (pickup > sent + dt.timedelta(days=1) or pickup < sent - dt.timedelta(days=365)),
        "dropoff_before_pickup": pickup and dropoff and dropoff < pickup,
        "no_total": total is None or not math.isfinite(total),
    }
    return {reason for reason, bad in found.items() if bad}
