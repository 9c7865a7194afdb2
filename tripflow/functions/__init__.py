"""Column expressions: payload text, JSON parsing, timestamps, dates and JSON messages.

Every function here returns a :class:`pyspark.sql.Column` built from built-in Spark
expressions, so it runs inside whole-stage code generation and works unchanged on streams.
"""

from tripflow.functions.json import (
    is_json_object,
    nan_to_null,
    parse_json,
    strict_double,
    to_json_message,
)
from tripflow.functions.text import bytes_to_text
from tripflow.functions.time import parse_timestamp, pickup_day, utc_day

__all__ = [
    "bytes_to_text",
    "is_json_object",
    "nan_to_null",
    "parse_json",
    "parse_timestamp",
    "pickup_day",
    "strict_double",
    "to_json_message",
    "utc_day",
]
