"""Plain-Python statements of what the queries compute, for brute-force comparison."""

import ast
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

INT_FIELDS = {"VendorID", "PULocationID", "DOLocationID", "payment_type"}
STR_FIELDS = {"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"}
TIME_RE = re.compile(r"^\s*(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?\s*$")


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def load_object(t):
    """The JSON object in the text, or None when it is not one."""
    if t is None or t.strip() == "":
        return None
    try:
        d = json.loads(t)
    except ValueError:
        try:
            d = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            return None
    return d if isinstance(d, dict) else None


def as_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
        return v
    return None


def as_double(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def as_time(v):
    if not isinstance(v, str):
        return None
    m = TIME_RE.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micro = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    except ValueError:
        return None


FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]


def parse_trip(t):
    """Lower-cased trip fields of a payload; all None when it is not a JSON object."""
    d = load_object(t) or {}
    out = {}
    for f in FIELDS:
        v = d.get(f)
        if f in INT_FIELDS:
            out[f.lower()] = as_int(v)
        elif f in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            out[f.lower()] = as_time(v)
        elif f in STR_FIELDS:
            out[f.lower()] = v if isinstance(v, str) else None
        else:
            out[f.lower()] = as_double(v)
    return out


def same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or a == b
    return a == b


def distinct_positions(log):
    seen = {}
    for r in log:
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def bronze_marks(progress):
    return {
        r["log_partition"]: (r["last_processed_offset"] or 0, r["kafka_generation"])
        for r in progress
        if r["pipeline_name"] == "bronze" and r["log_partition"] is not None
    }


def generation(progress):
    gens = [g for _, g in bronze_marks(progress).values() if g is not None]
    return max(gens) if gens else 1
