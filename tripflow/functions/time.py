"""Timestamps and calendar days."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted trip time text: yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss with an
# optional fraction, optionally followed by a zone designator that is ignored.
TRIP_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Zone-less timestamp from trip time text; anything unparseable gives NULL.

    The wall-clock reading is kept as written: a trailing zone offset is dropped, not applied,
    because trip times are local clock readings. ``NaT``, empty text and impossible dates
    (such as February 30) give NULL instead of failing the job under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(TRIP_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def pickup_day(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp (the trip's local day)."""
    return F.to_date(_col(ts))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def time_text(ts: Column | str) -> Column:
    """Zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text, keeping a fraction only if present.

    Whole seconds are written exactly in that form; a time with a fractional second gets
    ``.f`` to ``.ffffff`` appended (trailing zeros dropped), so parsing the text back gives the
    same value.
    """
    t = _col(ts)
    whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(t, "SSSSSS"), "0+$", "")
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def utc_clock(ts: Column | str) -> Column:
    """UTC wall-clock reading of an instant as a zone-less timestamp, whatever the session time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zone-less timestamp to another, fractions kept; no zone's clock changes apply."""
    gap = _col(end) - _col(start)
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("double")
