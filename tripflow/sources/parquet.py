"""Parquet scans and sinks."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder; with a schema, columns keep the given types and order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*[f.name for f in schema.fields]) if schema is not None else df


def write_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as Parquet, optionally partitioned into one folder per key value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; every other partition is kept.

    This is a keyed upsert when the key is the partition column: rewriting a partition with
    the same rows again changes nothing, so a retried write repairs a half-finished one.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet folder as a stream, each file once; a single file through its folder.

    New files dropped into the folder are picked up by later micro-batches. The files already
    read are recorded in the query's checkpoint. A folder that doesn't exist yet is created, so
    a stream can start before its first record.
    """
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = path.rstrip("/")
    if not files.exists(location):
        files.mkdirs(location)
    elif files.getFileStatus(location).isFile():
        folder, name = posixpath.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*schema.fieldNames())
