"""Queries over the given tables, checked against plain-Python statements of their results."""

import collections
import datetime as dt
import math

import pytest

from tests import expected as ref
from tripflow.queries import jobs, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_parse_trip_json_field_by_field(spark, root):
    got = {r["id"]: r.asDict() for r in reports.parse_trip_json(spark, root).collect()}
    bronze = ref.read(root, "ride_bronze")
    assert len(got) == len(bronze)
    for b in bronze:
        want = ref.parse_trip(b["json_data"])
        row = got[b["id"]]
        for k, v in want.items():
            assert ref.same(row[k], v), (b["id"], k, row[k], v, b["json_data"])
        assert (row["kafka_partition"], row["kafka_offset"], row["kafka_generation"]) == (
            b["kafka_partition"], b["kafka_offset"], b["kafka_generation"])


def test_trip_quality_report(spark, root):
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in ref.distinct_positions(ref.read(root, "ride_log")):
        t = ref.text(r["value"])
        obj = ref.load_object(t)
        fields = ref.parse_trip(t)
        w = want[r["partition"]]
        w[0] += 1
        w[1] += t is None
        w[2] += t is not None and obj is None
        w[3] += obj is not None and fields["tpep_pickup_datetime"] is None
        total = fields["total_amount"]
        w[4] += total is not None and not math.isnan(total) and total < 0
    got = {r["partition"]: list(r)[1:] for r in reports.trip_quality_report(spark, root).collect()}
    assert got == dict(want)


def test_late_arrivals_by_day(spark, root):
    want = {}
    for r in ref.distinct_positions(ref.read(root, "ride_log")):
        p = ref.parse_trip(ref.text(r["value"]))["tpep_pickup_datetime"]
        if p is None:
            continue
        day = p.date()
        lag = (r["timestamp"].astimezone(dt.timezone.utc).date() - day).days
        w = want.setdefault(day, [0, 0, 0])
        w[0] += 1
        if lag > 0:
            w[1] += 1
            w[2] = max(w[2], lag)
    got = {r["trip_date"]: list(r)[1:] for r in reports.late_arrivals_by_day(spark, root).collect()}
    assert got == want


def test_load_stats(spark, root):
    log = ref.read(root, "ride_log")
    progress = ref.read(root, "progress_marks")
    marks = ref.bronze_marks(progress)
    g = ref.generation(progress)
    held = {(b["kafka_partition"], b["kafka_offset"]) for b in ref.read(root, "ride_bronze") if b["kafka_generation"] == g}
    received = [r for r in log if r["offset"] >= marks.get(r["partition"], (0, None))[0]]
    new = [r for r in received if (r["partition"], r["offset"]) not in held]
    days = {ref.parse_trip(ref.text(r["value"]))["tpep_pickup_datetime"] for r in new}
    want = (len(log), len(received), len(new), len({d.date() for d in days if d is not None}))
    assert tuple(reports.load_stats(spark, root).collect()[0]) == want


def _summary(trips):
    by_day = {}
    for t in trips:
        if t["tpep_pickup_datetime"] is None:
            continue
        by_day.setdefault(t["tpep_pickup_datetime"].date(), []).append(t)

    def total(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) if vals else None

    def mean(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) / len(vals) if vals else None

    return {
        d: (len(ts), total([t["total_amount"] for t in ts]), mean([t["fare_amount"] for t in ts]),
            mean([t["trip_distance"] for t in ts]), mean([t["tip_amount"] for t in ts]),
            total([t["passenger_count"] for t in ts]))
        for d, ts in by_day.items()
    }


def _check_gold(rows, want):
    got = {r["trip_date"]: tuple(r)[1:] for r in rows}
    assert set(got) == set(want)
    for d, w in want.items():
        assert got[d][0] == w[0]
        for a, b in zip(got[d][1:], w[1:]):
            assert ref.same(a, b, 1e-9), (d, got[d], w)


def test_bronze_batch_load(spark, root):
    log = ref.read(root, "ride_log")
    progress = ref.read(root, "progress_marks")
    bronze = ref.read(root, "ride_bronze")
    marks, g = ref.bronze_marks(progress), ref.generation(progress)
    held = {(b["kafka_partition"], b["kafka_offset"]) for b in bronze if b["kafka_generation"] == g}
    expect = {
        (r["partition"], r["offset"]): ref.text(r["value"])
        for r in ref.distinct_positions(log)
        if r["offset"] >= marks.get(r["partition"], (0, None))[0] and (r["partition"], r["offset"]) not in held
    }
    out = jobs.bronze_batch_load(spark, root).collect()
    old_max = max(b["id"] for b in bronze)
    old = sorted((r.id, r.json_data, r.kafka_partition, r.kafka_offset, r.kafka_generation) for r in out if r.id <= old_max)
    assert old == sorted(tuple(b.values()) for b in bronze)
    new = [r for r in out if r.id > old_max]
    assert len({r.id for r in new}) == len(new) == len(expect)
    assert {(r.kafka_partition, r.kafka_offset) for r in new} == set(expect)
    assert all(r.kafka_generation == g for r in new)


def _fares(root):
    out = []
    for r in ref.read(root, "fare_log"):
        d = ref.load_object(ref.text(r["value"])) or {}
        out.append((ref.as_int(d.get("trip_id")), ref.as_double(d.get("fare")), r["timestamp"]))
    return out


def _fare_key(rows):
    return sorted(
        ((t, "nan" if f is not None and math.isnan(f) else f, ts.replace(tzinfo=None)) for t, f, ts in rows), key=repr
    )


def test_publish_roundtrip_returns_the_trips(spark, root):
    first = reports.first_trips(spark, root).drop("source_file", "row_in_file")
    back = jobs.publish_roundtrip(spark, root)
    assert back.schema == first.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, first.collect()))


def test_approximate_reports_within_bounds(spark, root):
    fares = collections.defaultdict(list)
    for r in ref.read(root, "ride_silver"):
        f = r["fare_amount"]
        if r["tpep_pickup_datetime"] is not None and f is not None and not math.isnan(f):
            fares[r["tpep_pickup_datetime"].date()].append(f)
    got = {r.trip_date: r for r in reports.approx_daily_fare_quantiles(spark, root).collect()}
    assert set(got) == set(fares)
    for d, vals in fares.items():
        vals.sort()
        n = len(vals)
        assert got[d].trips == n
        for q, v in ((0.5, got[d].fare_p50), (0.9, got[d].fare_p90)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)
    cabs = collections.defaultdict(set)
    records = collections.Counter()
    for r in ref.read(root, "ride_log"):
        day = r["timestamp"].astimezone(dt.timezone.utc).date()
        records[day] += 1
        if r["key"] is not None:
            cabs[day].add(bytes(r["key"]))
    for r in reports.approx_daily_distinct_cabs(spark, root).collect():
        assert r.records == records[r.log_date]
        exact = len(cabs[r.log_date])
        assert abs(r.cabs_estimate - exact) <= 0.05 * exact


def test_file_landing_lands_each_file_once(spark, root):
    files = ref.read(root, "trip_files")
    want = {(r["source_file"], r["row_in_file"]) for r in files}
    got = jobs.file_landing(spark, root).collect()
    assert len(got) == len(want) and {(r.source_file, r.row_in_file) for r in got} == want
