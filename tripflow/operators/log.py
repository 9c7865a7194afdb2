"""Operators over message logs: bounds, marks, reset detection and replay removal.

A log is any DataFrame with the Kafka record schema. A position is (partition, offset) within
one life of a topic; ``kafka_generation`` tells lives apart when a recreated topic restarts
its offsets. Per-partition tables (bounds, marks, load plans) have one row per log partition,
so they stay small however large the log grows, and are the only things broadcast here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import bytes_to_text
from tripflow.functions import parse_json, parse_timestamp, pickup_day
from tripflow.schemas import BRONZE_STAGE, TRIP_MESSAGE_SCHEMA


def log_bounds(log: DataFrame) -> DataFrame:
    """Per partition: first offset, exclusive end offset and number of distinct offsets."""
    return log.groupBy("partition").agg(
        F.min("offset").alias("start_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.countDistinct("offset").alias("records"),
    )


def stage_rows(progress: DataFrame, stage: str) -> DataFrame:
    """Progress rows of one stage. Names are compared trimmed and case-insensitively."""
    return progress.where(F.lower(F.trim(F.col("pipeline_name"))) == F.lit(stage))


def bronze_marks(progress: DataFrame) -> DataFrame:
    """Per log partition: the next offset to read and the generation it belongs to."""
    return stage_rows(progress, BRONZE_STAGE).select(
        F.col("log_partition").alias("partition"),
        F.col("last_processed_offset").alias("mark"),
        F.col("kafka_generation").alias("mark_generation"),
    ).where(F.col("partition").isNotNull())


def id_mark(progress: DataFrame, stage: str) -> DataFrame:
    """One row holding the stage's last processed id (0 when missing or NULL)."""
    rows = stage_rows(progress, stage).agg(F.max("last_processed_id").alias("mark"))
    return rows.select(F.coalesce(F.col("mark"), F.lit(0)).cast("long").alias("mark"))


def current_generation_of(marks: DataFrame) -> int:
    """The largest generation of per-partition marks (1 when there is none)."""
    return marks.agg(F.max("mark_generation")).first()[0] or 1


def current_generation(progress: DataFrame) -> DataFrame:
    """One row: the largest bronze mark generation (1 when there is none)."""
    g = bronze_marks(progress).agg(F.max("mark_generation").alias("generation"))
    return g.select(F.coalesce(F.col("generation"), F.lit(1)).cast("int").alias("generation"))


def resume_points(bounds: DataFrame, marks: DataFrame, force_new_generation: bool = False) -> DataFrame:
    """Decide per partition where the next load starts and under which generation.

    A log was reset when some partition's end lies below a positive mark (end equal to the mark
    is no reset; a partition with no records cannot cause one). After a reset, or when the
    caller forces a new generation, every partition starts at its first offset under
    generation + 1; otherwise each starts at its mark (no mark: its first offset).

    Returns one row per partition present in the log or in the marks with ``start_offset``,
    ``end_offset`` (NULL when the log has no records there), ``mark``, ``generation``,
    ``reset`` and ``first_offset``. Both inputs have one row per log partition; the window below runs over that
    small table only.
    """
    everything = Window.partitionBy()
    j = bounds.join(marks, "partition", "full_outer")
    mark = F.coalesce(F.col("mark"), F.lit(0)).cast("long")
    regressed = (mark > 0) & F.col("end_offset").isNotNull() & (F.col("end_offset") < mark)
    j = j.select(
        "partition",
        F.col("start_offset").alias("first_offset"),
        "end_offset",
        mark.alias("mark"),
        F.max(F.coalesce(F.col("mark_generation"), F.lit(1))).over(everything).alias("g"),
        F.max(regressed.cast("int")).over(everything).alias("any_reset"),
    )
    reset = (F.col("any_reset") == 1) | F.lit(bool(force_new_generation))
    new_start = F.coalesce(F.col("first_offset"), F.lit(0)).cast("long")
    start = F.when(reset, new_start).otherwise(
        F.when(F.col("mark") > 0, F.col("mark")).otherwise(new_start)
    )
    return j.select(
        "partition",
        start.alias("start_offset"),
        F.col("end_offset"),
        F.col("mark"),
        F.when(reset, F.col("g") + 1).otherwise(F.col("g")).cast("int").alias("generation"),
        (F.col("any_reset") == 1).alias("reset"),
        "first_offset",
    )


def retention_gaps(bounds: DataFrame, marks: DataFrame, bronze: DataFrame) -> DataFrame:
    """Offsets that a log dropped before bronze loaded them, one row per partition that has lost some.

    A gap reaches from the partition's mark to its first retained record. Records in it that bronze
    holds, from a load that didn't save its mark, aren't lost. Offsets that never carried a record can't
    be told apart and count as lost. After a reset the offsets are new ones, and nothing is reported.
    """
    plan = resume_points(bounds, marks).where("NOT reset AND mark > 0 AND mark < first_offset")
    gaps = plan.select("partition", "mark", F.col("first_offset").alias("first_retained"))
    windows = gaps.select("partition", F.col("mark").alias("lo"), (F.col("first_retained") - 1).alias("hi"))
    held = loaded_keys(bronze, current_generation_of(marks), windows).groupBy(F.col("kafka_partition").alias("partition")).agg(F.count(F.lit(1)).alias("held"))
    lost = F.col("first_retained") - F.col("mark") - F.coalesce("held", F.lit(0))
    return gaps.join(held, "partition", "left").select("partition", F.col("mark").alias("mark_offset"), "first_retained", lost.alias("offsets_lost"))


def read_ranges(plan: list) -> list[tuple[int, int, int]]:
    """Per partition (partition, first offset to read, end), in order, for a source that reads ranges.

    ``plan`` is that of a bronze load. With nothing new a range is empty. A partition without records
    stands at its mark, after a reset at 0.
    """
    ranges = []
    for partition, start, end, mark, _, reset in plan:
        end = (0 if reset else mark) if end is None else end
        ranges.append((partition, min(start, end), end))
    return sorted(ranges)


def in_range(
    log: DataFrame, ranges: DataFrame, start: str = "start_offset", end: str | None = "end_offset", min_offset: int | None = None
) -> DataFrame:
    """Log rows whose offset lies in their partition's [start, end) range; end NULL: open.

    ``ranges`` has one row per partition and is broadcast. ``min_offset``, the lowest start
    when the caller knows it, is also applied as a plain filter that reaches the Parquet
    scan, so row groups below it are skipped.
    """
    if min_offset is not None:
        log = log.where(F.col("offset") >= F.lit(min_offset))
    cols = ["partition", start] + ([end] if end else [])
    r = ranges.select(*cols).withColumnRenamed(start, "_lo")
    if end:
        r = r.withColumnRenamed(end, "_hi")
    cond = F.col("offset") >= F.col("_lo")
    if end:
        cond = cond & (F.col("_hi").isNull() | (F.col("offset") < F.col("_hi")))
    return log.join(F.broadcast(r), "partition", "inner").where(cond).select(*log.columns)


def pending_log_rows(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Log rows at or past their partition's mark (missing or NULL mark: 0), with the mark."""
    m = marks.select("partition", F.coalesce(F.col("mark"), F.lit(0)).cast("long").alias("mark"))
    return log.join(F.broadcast(m), "partition", "left").select(
        *log.columns, F.coalesce(F.col("mark"), F.lit(0)).cast("long").alias("mark")
    ).where(F.col("offset") >= F.col("mark"))


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per (partition, offset): repeated captures of a record are copies."""
    return log.dropDuplicates(["partition", "offset"])


def loaded_keys(bronze: DataFrame, generation: Column | int, windows: DataFrame) -> DataFrame:
    """Distinct bronze positions of one generation inside each partition's [lo, hi] window.

    Bounding both ends keeps the lookup proportional to the new batch, not to all history.
    """
    gen = generation if isinstance(generation, Column) else F.lit(generation)
    w = windows.select(
        F.col("partition").alias("kafka_partition"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi")
    )
    b = bronze.where(F.col("kafka_generation") == gen).select("kafka_generation", "kafka_partition", "kafka_offset")
    return (
        b.join(F.broadcast(w), "kafka_partition")
        .where((F.col("kafka_offset") >= F.col("_lo")) & (F.col("kafka_offset") <= F.col("_hi")))
        .select("kafka_generation", "kafka_partition", "kafka_offset")
        .distinct()
    )


def drop_loaded(batch: DataFrame, existing: DataFrame, keys=("kafka_generation", "kafka_partition", "kafka_offset")) -> DataFrame:
    """Batch rows whose position the existing table does not hold (an anti equi-join).

    Payloads are not compared. NULL keys never match, and repeats inside the batch are all kept.
    """
    keys = list(keys)
    held = existing.select(*keys).where(F.col(keys[-1]).isNotNull())
    return batch.join(held, keys, "left_anti").select(*batch.columns)


def offset_windows_filter(windows: list) -> Column | None:
    """A filter that narrows a bronze scan to the partitions and offsets of a batch.

    ``windows`` has (partition, lowest offset, highest offset). The partition list prunes the
    folders of a store partitioned by kafka_partition, and the overall offset bounds skip row
    groups. The filter only saves reading; the join that follows compares exact positions.
    """
    if not windows:
        return None
    partitions, lows, highs = zip(*windows)
    return F.col("kafka_partition").isin(*partitions) & F.col("kafka_offset").between(min(lows), max(highs))


def drop_loaded_in_generation(batch: DataFrame, bronze: DataFrame, generation: int, windows: list | None = None) -> DataFrame:
    """``drop_loaded`` for a batch that all carries one generation.

    The existing side is narrowed to that generation (a partition filter on a bronze store
    partitioned by generation) and, given the batch's per-partition (partition, lo, hi)
    offset windows, to the partitions and offsets they span. The join then runs on (partition, offset) only, which a batch already
    de-duplicated by position is partitioned by, so the batch side is not shuffled again.
    """
    existing = bronze.where(F.col("kafka_generation") == F.lit(generation))
    window_filter = offset_windows_filter(windows or [])
    if window_filter is not None:
        existing = existing.where(window_filter)
    existing = existing.select("kafka_partition", "kafka_offset").where(
        F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
    )
    return batch.join(existing, ["kafka_partition", "kafka_offset"], "left_anti").select(*batch.columns)


def load_stats(log: DataFrame, marks: DataFrame, bronze: DataFrame, generation: int) -> DataFrame:
    """One row of what a bronze load sees: available, received, new rows and days touched.

    One pass over the log: each row is flagged as received (at or past its partition's mark)
    and as held (its position already in bronze under ``generation``, found by one left join
    against bronze's distinct positions), then a single aggregation counts all four figures.
    Only the new rows' payloads are parsed for their pickup day.
    """
    m = marks.select("partition", F.coalesce(F.col("mark"), F.lit(0)).cast("long").alias("mark"))
    existing = (
        bronze.where(F.col("kafka_generation") == F.lit(generation))
        .select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        .where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    flagged = (
        log.select("partition", "offset", "value")
        .join(F.broadcast(m), "partition", "left")
        .withColumn("_received", F.col("offset") >= F.coalesce(F.col("mark"), F.lit(0)))
        .join(existing, ["partition", "offset"], "left")
    )
    is_new = F.col("_received") & F.col("_held").isNull()
    pickup = F.col("_trip.tpep_pickup_datetime")
    day = F.when(is_new, pickup_day(parse_timestamp(pickup)))
    payloads = flagged.withColumn(
        "_trip", F.when(is_new, parse_json(bytes_to_text("value"), TRIP_MESSAGE_SCHEMA))
    )
    return payloads.agg(
        F.count(F.lit(1)).alias("rows_available"),
        F.count(F.when(F.col("_received"), 1)).alias("rows_received"),
        F.count(F.when(is_new, 1)).alias("rows_new"),
        F.countDistinct(day).alias("days_touched"),
    )


def partition_lag(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Per log partition: end offset, mark, distinct records at or past it, oldest such time."""
    m = marks.groupBy("partition").agg(F.max("mark").alias("mark"))
    d = log.select("partition", "offset", "timestamp").dropDuplicates(["partition", "offset"])
    j = d.join(F.broadcast(m), "partition", "left").withColumn("mark", F.coalesce(F.col("mark"), F.lit(0)).cast("long"))
    waiting = F.col("offset") >= F.col("mark")
    return j.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.max("mark").alias("mark"),
        F.count(F.when(waiting, 1)).alias("pending_records"),
        F.min(F.when(waiting, F.col("timestamp"))).alias("oldest_pending"),
    )
