"""Message logs: a Kafka topic, or a Parquet folder of records with the Kafka source schema."""

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.log import in_range
from tripflow.schemas import LOG_COLUMNS, LOG_SCHEMA
from tripflow.sources.parquet import path_exists, stream_parquet


@dataclass
class LogSource:
    """Where a log lives.

    ``kafka`` holds options for Spark's Kafka source (``kafka.bootstrap.servers`` and
    ``subscribe``/``topic``). Otherwise ``path`` is a Parquet file or folder of log records,
    which is how logs are captured for replay and how tests provide them.
    """

    path: str | None = None
    kafka: dict = field(default_factory=dict)
    topic: str | None = None

    @property
    def is_kafka(self) -> bool:
        return bool(self.kafka)


def _offsets_json(topic: str, offsets: dict[int, int]) -> str:
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}}, separators=(",", ":"))


def range_options(topic: str, ranges: list) -> dict[str, str]:
    """The options that make Spark's Kafka source read (partition, start, end) ranges; end None: open."""
    options = {"startingOffsets": _offsets_json(topic, {p: start for p, start, _ in ranges})}
    # The source wants every partition in both texts; -1 stands for the latest offset.
    if any(end is not None for *_, end in ranges):
        options["endingOffsets"] = _offsets_json(topic, {p: -1 if end is None else end for p, _, end in ranges})
    return options


def read_log(spark: SparkSession, source: LogSource, ranges: DataFrame | None = None, ranges_local: list | None = None) -> DataFrame:
    """Bounded scan of a log, from the earliest record to the latest, or per-partition ranges.

    ``ranges`` has one row per partition with ``start_offset`` (inclusive) and ``end_offset``
    (exclusive, NULL: open). For Kafka the same bounds become ``startingOffsets`` and
    ``endingOffsets`` (``ranges_local`` carries them as (partition, start, end) tuples); for a
    Parquet log they become a broadcast range filter.
    """
    if source.is_kafka:
        reader = spark.read.format("kafka").options(**source.kafka)
        if ranges_local:
            reader = reader.options(**range_options(source.topic or source.kafka.get("subscribe"), ranges_local))
        else:
            reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.load().select(*LOG_COLUMNS)
    df = spark.read.schema(LOG_SCHEMA).parquet(source.path).select(*LOG_COLUMNS)
    if ranges is None and ranges_local:
        ranges = spark.createDataFrame(ranges_local, "partition int, start_offset long, end_offset long")
    if ranges is not None:
        df = in_range(df, ranges)
    return df


def stream_log(spark: SparkSession, source: LogSource, fail_on_data_loss: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a log from its earliest record.

    Kafka: offsets are tracked in the query's checkpoint; ``fail_on_data_loss=False`` tolerates
    records deleted by retention, and topic metadata is refreshed every 10 seconds.
    Parquet: a file stream over the folder, each file read once; a single file is streamed
    through its folder with a name filter.
    """
    if source.is_kafka:
        return (
            spark.readStream.format("kafka")
            .options(**source.kafka)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
            .option("kafka.metadata.max.age.ms", "10000")
            .load()
            .select(*LOG_COLUMNS)
        )
    return stream_parquet(spark, source.path, LOG_SCHEMA, max_files_per_trigger)


def write_log(messages: DataFrame, source: LogSource, mode: str = "append") -> None:
    """Publish rows with ``value`` (and optionally ``key``) as log records, one per row.

    Kafka assigns partitions and offsets itself. A Parquet log takes each Spark partition as a
    log partition and numbers its rows with increasing offsets above all that the log holds, so
    publishing needs no shuffle and no position is used twice; the record time is the write time.
    One publisher at a time is assumed.
    """
    if source.is_kafka:
        cols = [c for c in ("key", "value") if c in messages.columns]
        opts = {k: v for k, v in source.kafka.items() if k.startswith("kafka.")}
        writer = messages.select(*cols).write.format("kafka").options(**opts)
        if source.topic:
            writer = writer.option("topic", source.topic)
        writer.save()
        return
    held = 0
    if path_exists(spark := messages.sparkSession, source.path):
        top = spark.read.schema(LOG_SCHEMA).parquet(source.path).agg(F.max("offset")).first()[0]
        held = 0 if top is None else top + 1
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the rest is the partition
    df = messages if "key" in messages.columns else messages.withColumn("key", F.lit(None).cast("binary"))
    out = df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(source.topic).cast("string").alias("topic"),
        F.spark_partition_id().alias("partition"),
        (row + F.lit(held)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode(mode).parquet(source.path)
