"""Data that arrives while jobs run, again, or too late: trip files, running streams, expired logs."""

import datetime as dt

import pytest

from tests import expected as ref
from tripflow.operators.log import bronze_marks, log_bounds
from tripflow.plans.repair import remove_double_loads
from tripflow.queries import reports
from tripflow.schemas import LOG_SCHEMA
from tripflow.sources.stores import Lake


@pytest.fixture()
def lake(spark, work):
    return Lake(spark, work)


def log_rows(spark, positions):
    rows = [(None, b'{"tpep_pickup_datetime": "2024-01-02 08:00:00"}', "trips", p, o, dt.datetime(2024, 1, 2), 0) for p, o in positions]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_payload_field_audit(spark, sf0001):
    found = {}
    for r in ref.distinct_positions(ref.read(sf0001, "ride_log")):
        text = ref.text(r["value"])
        typed = ref.parse_trip(text)
        for name, value in (ref.load_object(text) or {}).items():
            counts = found.setdefault(name, [0, 0])
            counts[0] += value is not None
            counts[1] += value is not None and name in ref.FIELDS and typed[name.lower()] is not None
    got = {r.field: [r.given, r.kept] for r in reports.payload_field_audit(spark, sf0001).collect()}
    assert got == {n: [0, 0] for n in ref.FIELDS} | found
