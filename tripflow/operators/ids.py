"""Row ids and id-based slicing: numbering new rows, high-water ids, keyset pages, id ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Offsets per numbering bucket in ``assign_ids``: bounds the rows one window task numbers.
ID_BUCKET_OFFSETS = 1 << 20


def high_water_id(df: DataFrame, col: str = "id") -> DataFrame:
    """One row: the largest id, or 0 when the table is empty."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("max_id"))


def _id_state(progress, key: str) -> tuple[int, int] | None:
    """A table's highest reserved and highest committed id, or None if no load has reserved any."""
    return next(((r["last_processed_id"], r["last_processed_offset"]) for r in progress.stage_rows(key) if r["pipeline_name"] == key), None)


def _save_id_state(progress, key: str, reserved: int, committed: int, status: str) -> None:
    progress.save([{"pipeline_name": key, "last_processed_id": reserved, "last_processed_offset": committed, "status": status}])


def reserve_ids(progress, key: str, table: DataFrame, n: int) -> int:
    """Reserve ``n`` new ids for a table and return the base above which they lie.

    The reservation is saved before the rows are written, so a stop between the two leaves a gap,
    never a repeated id. ``commit_ids`` follows once the rows are in place. Without a stored state
    (a table seeded from elsewhere) the largest id is found once by a scan.
    """
    base, committed = _id_state(progress, key) or (high_water_id(table).first()["max_id"],) * 2
    _save_id_state(progress, key, base + n, committed, "RESERVED")
    return base


def commit_ids(progress, key: str, top: int) -> None:
    """Record that all rows up to id ``top`` can be read."""
    _save_id_state(progress, key, top, top, "SUCCESS")


def readable_top(table: DataFrame, progress, key: str, after: int) -> int | None:
    """The largest id above ``after`` that readers may take as done, or None.

    While a load is still moving its files into place, some of its rows are visible before others
    with smaller ids. Readers therefore stop at the last committed id, where the table has one.
    """
    state = _id_state(progress, key)
    if state is not None and state[1] <= after:
        return None
    top = above_mark(table, after).agg(F.max("id")).first()[0]
    return top if top is None or state is None else min(top, state[1])


def assign_ids(
    df: DataFrame,
    base: Column | int,
    partition_col: str = "kafka_partition",
    offset_col: str = "kafka_offset",
    bucket_offsets: int = ID_BUCKET_OFFSETS,
    name: str = "id",
) -> DataFrame:
    """Number rows base+1, base+2, ... without gaps, in (partition, offset) order.

    No global window: rows are grouped into buckets of ``bucket_offsets`` consecutive offsets
    of one partition. The counts per bucket are summed up within each partition, and the totals
    per partition over all partitions; then each bucket numbers its own rows. A bucket never holds
    more than ``bucket_offsets`` positions, so a hot log partition is spread over many tasks.
    Rows at the same position take consecutive ids in either order.
    """
    base_col = base if isinstance(base, Column) else F.lit(base)
    bucket = F.floor(F.col(offset_col) / F.lit(bucket_offsets)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(partition_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    totals = counts.groupBy(partition_col).agg(F.sum("_n").alias("_total"))  # one row per log partition
    totals = totals.withColumn("_others", F.coalesce(F.sum("_total").over(Window.orderBy(partition_col).rowsBetween(*earlier)), F.lit(0)))
    own = F.coalesce(F.sum("_n").over(Window.partitionBy(partition_col).orderBy("_bucket").rowsBetween(*earlier)), F.lit(0))
    starts = counts.withColumn("_own", own).join(totals, partition_col)
    starts = starts.select(partition_col, "_bucket", (F.col("_own") + F.col("_others")).alias("_before"))
    within = Window.partitionBy(partition_col, "_bucket").orderBy(offset_col)
    numbered = keyed.join(starts, [partition_col, "_bucket"]).withColumn(
        name, (base_col + F.col("_before") + F.row_number().over(within)).cast("long")
    )
    return numbered.select(*df.columns, name)


def above_mark(df: DataFrame, mark: Column | int, col: str = "id") -> DataFrame:
    """Rows whose id is above a stage's mark (the mark is the last id done)."""
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return df.where(F.col(col) > m)


def page_upper_id(df: DataFrame, after: int, size: int, col: str = "id") -> int | None:
    """The largest id of the next keyset page: the ``size`` smallest ids above ``after``.

    The search goes outwards from ``after`` in slices, each four times as wide as the last, until
    they hold a page; only the last slice is sorted. Bounds reach the scan, so a page costs what
    lies near it, not all that still waits. Returns None when no id lies above ``after``.
    """
    top = above_mark(df, after, col).agg(F.max(col)).first()[0]
    low, width, missing = after, size, size
    while top is not None and low + width < top:
        count = id_range(df, low, low + width, col).count()
        if count >= missing:
            page = id_range(df, low, low + width, col).select(col).orderBy(col).limit(missing)
            return page.agg(F.max(col)).first()[0]
        low, width, missing = low + width, width * 4, missing - count
    if top is None:
        return None
    return id_range(df, low, top, col).select(col).orderBy(col).limit(missing).agg(F.max(col)).first()[0]


def keyset_page(df: DataFrame, after: int, size: int, col: str = "id") -> DataFrame:
    """The rows of the next keyset page (gaps in ids do not matter)."""
    hi = page_upper_id(df, after, size, col)
    if hi is None:
        return df.limit(0)
    return id_range(df, after, hi, col)


def with_page(df: DataFrame, size: int, col: str = "id") -> DataFrame:
    """Add ``page``: the number, from 0, of the keyset page a row lies in, for all pages in one pass."""
    placed = assign_ids(df.withColumn("_all", F.lit(0)), -1, "_all", col, bucket_offsets=size, name="_place")
    return placed.withColumn("page", F.floor(F.col("_place") / F.lit(size))).drop("_all", "_place")


def id_range(df: DataFrame, lo: int, hi: int, col: str = "id") -> DataFrame:
    """Rows with lo < id <= hi; both bounds are literals, so Parquet pushes them down."""
    return df.where((F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi)))


def count_between(df: DataFrame, after: int, marks: list[int], col: str = "id") -> DataFrame:
    """Count the distinct ids between rising marks, all in one pass: (step, row_count), where step 1 is (after, marks[0]].

    Steps without ids have no row.
    """
    def steps(batches):
        for batch in batches:
            yield pa.record_batch([np.searchsorted(marks, batch[0].to_numpy()) + 1, batch[0]], ["step", "id"])

    ids = id_range(df, after, max(marks, default=after), col).select(F.col(col).cast("long").alias("id"))
    return ids.distinct().mapInArrow(steps, "step long, id long").groupBy("step").agg(F.count("id").alias("row_count"))


def with_range_max(df: DataFrame, col: str = "id") -> DataFrame:
    """Add the largest id of the slice to every row.

    The maximum is computed as a one-row aggregate and joined back on a constant key.
    """
    top = df.agg(F.max(col).alias("range_max")).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one").select(*df.columns, "range_max")
