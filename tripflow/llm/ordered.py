"""Helpers for operators that need rows in order: ranks within groups, and sorted rows in tasks."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import stage

_ROW_IN_PARTITION = (1 << 33) - 1  # the bits of a monotonic id that count rows


def ranked(rows: DataFrame, group: str, order: list[Column | str], name: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of all rows with their ``rank`` in their group, from 0, and ``group_size``.

    Rows are sorted over all tasks at once, so a group that holds a large part of the table is
    spread over many of them. A rank is the row's place in its partition plus the group's rows in
    the partitions before. NULL groups are one group.
    """
    keys = [F.col(group), *(F.col(c) if isinstance(c, str) else c for c in order)]
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed, _ = stage(rows.sparkSession, placed.select(*keep, F.spark_partition_id().alias("_part"), row.alias("_row")), name)
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    earlier = F.coalesce(F.sum("_n").over(whole.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_group", "_at", (earlier - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("group_size"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at"))
    return placed.join(parts, same).select(*keep, (F.col("_row") + F.col("_shift")).alias("rank"), "group_size")


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of sorted batches, as one iterator for each value of their first ``keys`` columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, key=itemgetter(*range(keys)) if keys > 1 else lambda row: row[:1])


def to_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*chunk, strict=True), schema, strict=True)], schema=schema)
