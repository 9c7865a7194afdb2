"""JSON payloads: parsing against a fixed schema, validity checks and message rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by every payload parse: bad records never fail the job, and both bare NaN and
# single-quoted names and strings are accepted, as producers emit them.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "true",
}

_CORRUPT = "_malformed_payload"
_PROBE_SCHEMA = T.StructType(
    [T.StructField("_probe", T.StringType()), T.StructField(_CORRUPT, T.StringType())]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text against a fixed struct schema.

    Names match exactly (case matters) and unknown fields are ignored. A field whose value
    does not fit its type (a float or quoted number for an int, a quoted number for a double,
    an int beyond 32 bits) is NULL on its own; the other fields survive. Text that is not a
    JSON object (truncated, an array, a scalar, ``garbage``) gives a struct of NULLs, and NULL
    or empty text gives a NULL struct. Flattening either gives NULL fields.
    """
    return F.from_json(_col(text), schema, PARSE_OPTIONS)


def strict_double(value: Column | str, text: Column | str, field: str) -> Column:
    """A parsed number that keeps NaN only where the payload holds it bare; infinities are NULL.

    Spark also reads the quoted texts of NaN and infinity as numbers. The payload is looked at
    again only where the value is NaN: read as text, a bare NaN is given in quotes, a quoted one
    without.
    """
    v = _col(value)
    written = F.from_json(_col(text), T.StructType([T.StructField(field, T.StringType())]), PARSE_OPTIONS)[field]
    return F.when(F.isnan(v), F.when(written == '"NaN"', v)).when(F.abs(v) < float("inf"), v)


def json_probe(text: Column | str) -> Column:
    """A small struct telling whether the text is one JSON object; read it with ``probe_is_object``.

    Keep it in a column of its own when it is tested more than once, so the text is parsed once.
    """
    return F.from_json(_col(text), _PROBE_SCHEMA, {**PARSE_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})


def probe_is_object(probe: Column | str) -> Column:
    """True when the probed text was one JSON object (empty or NULL text gives a NULL probe)."""
    p = _col(probe)
    return p.isNotNull() & p[_CORRUPT].isNull()


def is_json_object(text: Column | str) -> Column:
    """True when the text parses as one JSON object, False otherwise, NULL for NULL text.

    Used to tell unreadable payloads from readable ones whose fields are all missing.
    """
    t = _col(text)
    return F.when(t.isNull(), F.lit(None)).otherwise(probe_is_object(json_probe(t)))


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, every other value passes through."""
    c = _col(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def to_json_message(cols: list, time_cols: tuple = ()) -> Column:
    """Render the given columns as one JSON object per row.

    Every column keeps its key even when NULL. Zone-less times named in ``time_cols`` are
    written as ``yyyy-MM-dd HH:mm:ss`` text (with a fraction only when one is present), so a
    consumer that parses them back gets the same values.
    """
    from tripflow.functions.time import time_text

    fields = [time_text(c).alias(c) if c in time_cols else F.col(c) for c in cols]
    return F.to_json(
        F.struct(*fields),
        {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        },
    )
