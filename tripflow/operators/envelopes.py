"""Projections of log records into raw table rows (no parsing, no filtering)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import bytes_to_text


def to_bronze(log: DataFrame, generation) -> DataFrame:
    """Bronze envelope: payload text, log partition, offset and the topic generation.

    ``generation`` is an int or a Column (for example one joined in per partition).
    """
    gen = generation if not isinstance(generation, int) else F.lit(generation)
    return log.select(
        bytes_to_text("value").alias("json_data"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        gen.cast("int").alias("kafka_generation"),
    )


def to_payload(log: DataFrame) -> DataFrame:
    """Payload-only envelope: just the text of each record."""
    return log.select(bytes_to_text("value").alias("json_data"))


def to_keyed(log: DataFrame) -> DataFrame:
    """Keyed envelope: key and value as text, plus the broker time."""
    return log.select(
        bytes_to_text("key").alias("kafka_key"),
        bytes_to_text("value").alias("kafka_value"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
