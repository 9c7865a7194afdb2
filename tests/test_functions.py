"""Column functions: JSON parsing, timestamps, payload text, message rendering, ticks."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import bytes_to_text, is_json_object, parse_json, parse_timestamp, to_json_message
from tripflow.operators.refine import parse_fares

AB = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", parse_json(F.col("s"), AB).alias("p"), is_json_object("s").alias("o")).orderBy("i").collect()
    return [(None if r.p is None else (r.p.a, r.p.b), r.o) for r in rows]


def test_parse_json_field_rules(spark):
    texts = [
        '{"a":1,"b":2}',
        '{"a":1,"b":NaN}',
        '{"a":1.0,"b":2.5}',
        '{"a":"1","b":"2.5"}',
        '{"A":1,"b":2.5}',
        '{"a":3000000000,"b":1}',
        '{"a":1,"b":2,"z":{"nested":[1,2]}}',
        "{'a': 7, 'b': 1.5}",
        '{\n  "a": 4,\n  "b": -0.5\n}',
    ]
    got = _parse(spark, texts)
    assert got[0] == ((1, 2.0), True)
    assert got[1][0][0] == 1 and math.isnan(got[1][0][1])
    assert got[2] == ((None, 2.5), True)
    assert got[3] == ((None, None), True)
    assert got[4] == ((None, 2.5), True)
    assert got[5] == ((None, 1.0), True)
    assert got[6] == ((1, 2.0), True)
    assert got[7] == ((7, 1.5), True)
    assert got[8] == ((4, -0.5), True)


def test_fares_are_json_numbers_or_bare_nan(spark):
    fares = ["1.5", "NaN", '"NaN"', "Infinity", '"-Infinity"', '"1.5"', "null", "1e999"]
    rows = [(i, f'{{"trip_id": 1, "fare": {f}}}') for i, f in enumerate(fares)] + [(8, "{'trip_id': 1, 'fare': 'NaN'}")]
    df = spark.createDataFrame(rows, "kafka_timestamp int, kafka_value string")
    got = {r.kafka_timestamp: r.fare for r in parse_fares(df).collect()}
    assert got.pop(0) == 1.5 and math.isnan(got.pop(1))
    assert set(got.values()) == {None}


def test_parse_json_unreadable_payloads(spark):
    # Deliberately corrupted payloads, made up for the test.
    texts = ['{"a":1,"b":', "garbage", "null", '[{"a":1}]', '"text"', "42", "{}", "", None]
    got = _parse(spark, texts)
    for fields, obj in got[:6]:
        assert fields in (None, (None, None))
        assert obj is False
    assert got[6] == ((None, None), True)
    assert got[7][1] is False
    assert got[8] == (None, None)


def test_parse_timestamp_forms(spark):
    cases = {
        "2024-01-01 00:57:55\n": None,
        "2024-01-01 00:57:55": dt.datetime(2024, 1, 1, 0, 57, 55),
        "2024-01-01T00:57:55.123456": dt.datetime(2024, 1, 1, 0, 57, 55, 123456),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-01-01T23:30:00-05:00": dt.datetime(2024, 1, 1, 23, 30),
        "NaT": None,
        "": None,
        "2024-02-30 00:00:00": None,
        "2024-1-1 1:2:3": None,
        "not a time": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_bytes_to_text_repairs_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b'{"a":1}'),), (bytearray(b"ab\xffcd"),), (None,)], "v binary")
    got = [r.t for r in df.select(bytes_to_text("v").alias("t")).collect()]
    assert got[0] == '{"a":1}'
    assert got[1] == "ab�cd"
    assert got[2] is None


def test_json_message_keeps_nulls_and_formats_times(spark):
    df = spark.createDataFrame(
        [(1, None, dt.datetime(2024, 1, 2, 3, 4, 5), 2.25)],
        "VendorID int, flag string, t timestamp_ntz, x double",
    )
    msg = df.select(to_json_message(["VendorID", "flag", "t", "x"], ("t",)).alias("m")).collect()[0].m
    assert json.loads(msg) == {"VendorID": 1, "flag": None, "t": "2024-01-02 03:04:05", "x": 2.25}
    frac = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 800000),)], "t timestamp_ntz")
    msg = frac.select(to_json_message(["t"], ("t",)).alias("m")).collect()[0].m
    assert json.loads(msg) == {"t": "2024-01-02 03:04:05.8"}
