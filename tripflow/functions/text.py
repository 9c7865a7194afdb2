"""Bytes to text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bytes_to_text(col: Column | str) -> Column:
    """Decode a binary log field as UTF-8 text.

    NULL stays NULL. Invalid byte sequences never raise: each is replaced by U+FFFD so that the
    stored text is always valid UTF-8 (Parquet and JDBC sinks expect that).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
