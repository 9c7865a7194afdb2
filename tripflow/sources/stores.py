"""The tables of the flow as Parquet folders.

* bronze   - raw payloads, append-only, partitioned by (kafka_generation, kafka_partition) so a
             load reads back only the positions of its own generation and partitions.
* silver   - typed trips, appended by pickup day so a gold refresh reads only the days it
             recomputes; a correction replaces whole days in one commit.
* gold     - one row per pickup day, as versioned snapshots; an upsert writes the merged
             table as a new version in one commit.
* progress - stage marks, as versioned snapshots per stage; readers take each stage's
             latest version.
"""

import datetime as dt
import json
import re
import time
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import pickup_day
from tripflow.schemas import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    PROGRESS_COLUMNS,
    PROGRESS_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    TOTALS_SCHEMA,
)
from tripflow.operators.upsert import upsert
from tripflow.sources.parquet import path_exists
from tripflow.session import stage


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _append(rows: DataFrame, path: str, *partition_by: str) -> int:
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy(*partition_by).parquet(path)
    return int(seen.get["rows"])


#: Stands for the largest id of a load when that is not known.
ANY_ID = (1 << 63) - 1


@dataclass
class BronzeStore:
    """Raw payload table: id, json_data, kafka_partition, kafka_offset, kafka_generation.

    ``base`` is an optional existing table the store continues: reads return its rows followed
    by the rows appended here, and appends never touch it.
    """

    spark: SparkSession
    path: str
    base: DataFrame | None = None

    def read(self) -> DataFrame:
        own = _read(self.spark, self.path, BRONZE_SCHEMA)
        if self.base is None:
            return own
        return self.base.select(*BRONZE_COLUMNS).unionByName(own)

    def append(self, rows: DataFrame) -> int:
        """Append rows and return how many there were."""
        # Rebalance on the partition columns: few files per folder, and adaptive execution
        # splits a hot log partition over several writers.
        rows = rows.select(*BRONZE_COLUMNS).hint("rebalance", "kafka_generation", "kafka_partition")
        return _append(rows, self.path, "kafka_generation", "kafka_partition")


@dataclass
class SilverStore:
    """Typed trips with their row id, log position and source bronze id, by pickup day.

    ``base`` is an optional existing typed-trip table the store continues (columns it lacks
    read as NULL, and its pickup day is derived); appends never touch it.

    Each load has a folder of its own, named after the largest row id and bronze id that it may hold, so
    what came after a mark is found without looking at the files of earlier loads.

    Rows are never removed from the files they were appended to. ``write_days`` writes the rows that
    some days should have instead, and ``commit_days`` makes them count: from then on, readers take
    those days from there, along with rows whose ids lie above all that were replaced.
    """

    spark: SparkSession
    path: str
    base: DataFrame | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType(SILVER_SCHEMA.fields + [T.StructField("trip_date", T.DateType())])

    @staticmethod
    def conform(rows: DataFrame) -> DataFrame:
        """Rows in the store's column order; missing columns NULL, trip_date from the pickup."""
        if "trip_date" not in rows.columns:
            rows = rows.withColumn("trip_date", pickup_day("tpep_pickup_datetime"))
        for c in SILVER_COLUMNS:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(SILVER_SCHEMA[c].dataType))
        return rows.select(*SILVER_COLUMNS, "trip_date")

    def _loads_after(self, after: int, after_bronze: int) -> DataFrame:
        """The rows of the loads that may hold a row id above ``after`` and a bronze id above ``after_bronze``."""
        tops = {name: [int(n) for n in name[5:].split("_")] for name in _folders(self.spark, self.path, "load=[0-9]+_[0-9]+")}
        later = [f"{self.path}/{name}" for name, (top, bronze_top) in tops.items() if top > after and bronze_top > after_bronze]
        if not later:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*later).select(*self.schema.fieldNames())

    def read(self, after: int | None = None, after_bronze: int | None = None) -> DataFrame:
        """All rows, or at least those with a row id above ``after`` and a bronze id above ``after_bronze``."""
        if after is None and after_bronze is None:
            rows = _read(self.spark, self.path, self.schema)
        else:
            rows = self._loads_after(-1 if after is None else after, -1 if after_bronze is None else after_bronze)
        if self.base is not None:
            rows = self.conform(self.base).unionByName(rows)
        replaced: dict = {}
        for r in self._replaced_days():
            replaced.setdefault((r["version"], r["replaced_to"]), []).append(r["trip_date"])
        if not replaced:
            return rows
        gone = [on_days("trip_date", days) & (F.col("id") <= F.lit(top)) for (_, top), days in replaced.items()]
        rows = rows.where(~reduce(or_, gone))
        for (version, _), days in replaced.items():
            rows = rows.unionByName(self.read_days(version).where(on_days("trip_date", days)))
        return rows

    def append(self, rows: DataFrame, top: int = ANY_ID, bronze_top: int = ANY_ID) -> int:
        """Append rows, whose row ids and bronze ids reach up to the given ones, and return how many there were."""
        return _append(self.conform(rows).hint("rebalance", "trip_date"), f"{self.path}/load={top}_{bronze_top}", "trip_date")

    def correction(self) -> str | None:
        """The last commit that replaced days; it changes whenever rows of earlier loads do."""
        return latest_version(self.spark, f"{self.path}_days")

    def _replaced_days(self) -> list[dict]:
        latest = self.correction()
        return [] if latest is None else read_rows(self.spark, latest)

    def write_days(self, rows: DataFrame) -> str:
        """Write the rows that replace those of their days; nothing changes for readers yet."""
        version = next_version(self.spark, f"{self.path}_replaced")
        _append(self.conform(rows).hint("rebalance", "trip_date"), f"{self.path}_replaced/{version}", "trip_date")
        return version

    def read_days(self, version: str) -> DataFrame:
        return _read(self.spark, f"{self.path}_replaced/{version}", self.schema)

    def commit_days(self, version: str, days: list, top: int) -> None:
        """Let a written version stand for all rows of the days (None: no pickup) with ids up to ``top``."""
        changed = {None if d is None else str(d) for d in days}
        kept = [r for r in self._replaced_days() if r["trip_date"] not in changed]
        new = [{"trip_date": d, "version": version, "replaced_to": int(top)} for d in changed]
        write_rows(self.spark, f"{self.path}_days", kept + new)


@dataclass
class SnapshotStore:
    """A small keyed table, kept as versioned snapshots ``v=<sequence>/``.

    Every upsert writes the whole merged table as a new version in one commit: readers see all of an
    upsert's rows or none, and nothing earlier is overwritten. Readers take the latest version that was
    written to its end. ``clean_up`` removes versions that no longer count.
    """

    spark: SparkSession
    path: str
    schema: ClassVar[T.StructType]
    keys: ClassVar[list[str]]

    def read(self) -> DataFrame:
        latest = latest_version(self.spark, self.path)
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(latest).select(*self.schema.fieldNames())

    def upsert(self, updates: DataFrame) -> bool:
        """Insert or replace the updated rows by key; others are kept. Skips empty updates.

        The updates are staged first, so the emptiness check and the merge share one
        computation. Returns whether a new version was written.
        """
        staged, n = stage(self.spark, updates.select(*self.schema.fieldNames()), "updates")
        if n:
            self._write(upsert(self.read(), staged, self.keys))
        return n > 0

    def _write(self, rows: DataFrame) -> None:
        version = next_version(self.spark, self.path)
        rows.select(*self.schema.fieldNames()).repartition(1).write.mode("error").parquet(f"{self.path}/{version}")

    def clean_up(self, grace_seconds: float = 3600) -> list[str]:
        """Remove superseded versions and the remains of writes that broke off (see ``remove_superseded``)."""
        return remove_superseded(self.spark, self.path, grace_seconds)


class GoldStore(SnapshotStore):
    """Daily summary keyed by trip_date."""

    schema, keys = GOLD_SCHEMA, ["trip_date"]

    def replace_days(self, summary: DataFrame, days: list) -> None:
        """Give the days the summary's rows; a day that has none there loses its row."""
        self._write(self.read().where(~on_days("trip_date", days)).unionByName(summary.select(*GOLD_COLUMNS)))


class TotalsStore(SnapshotStore):
    """Counts and sums per pickup day of all silver rows up to an id, from which gold goes on.

    Each row names that id (``counted_to``) and the correction of silver that it reflects.
    """

    schema, keys = TOTALS_SCHEMA, ["trip_date"]

    def counted_to(self, correction: str | None) -> int:
        """The largest silver id that the totals include, 0 if there are none for this correction."""
        known = self.read().select("counted_to", "correction").first()
        return known["counted_to"] if known and known["correction"] == correction else 0

    def replace(self, totals: DataFrame, counted_to: int, correction: str | None) -> None:
        rows = totals.withColumn("counted_to", F.lit(counted_to).cast("long")).withColumn("correction", F.lit(correction).cast("string"))
        self._write(rows)


@dataclass
class SentStore:
    """Per source file since when, and whether completely, its trips were published.

    A row per file, so these are read and written without Spark jobs, like marks.
    """

    spark: SparkSession
    path: str

    def read(self) -> dict[str, dict]:
        latest = latest_version(self.spark, self.path)
        rows = [] if latest is None else read_rows(self.spark, latest)
        return {r["source_file"]: r | {"since": dt.datetime.fromisoformat(r["since"])} for r in rows}

    def save(self, since: dict[str, dt.datetime], complete: bool) -> None:
        """Record when publishing each of the files began, and whether it is complete."""
        new = {f: {"source_file": f, "since": at, "complete": complete} for f, at in since.items()}
        write_rows(self.spark, self.path, list((self.read() | new).values()))


def on_days(day: str, days: list) -> Column:
    """Whether a row is of one of the days, where None stands for no day."""
    known = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in days if d is not None]
    found = F.coalesce(F.col(day).isin(known), F.lit(False)) if known else F.lit(False)
    return found | F.col(day).isNull() if None in days else found


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    location, files = _hadoop(spark, path)
    return sorted(st.getPath().getName() for st in files.listStatus(location) if st.isDirectory())


def next_version(spark: SparkSession, path: str) -> str:
    """A version folder name above every existing ``v=`` folder of ``path``."""
    seq = max([time.time_ns() // 1000, *[_sequence(v) + 1 for v in _versions(spark, path)]])
    version = f"v={seq:020d}"
    _made_here.add(f"{path}/{version}")
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version that was written to its end, as its success marker shows.

    A write that broke off leaves a folder without the marker; it is passed over, so readers and
    the next write go on from the version before it.
    """
    return next((f"{path}/{v}" for v in reversed(_versions(spark, path)) if path_exists(spark, f"{path}/{v}/_SUCCESS")), None)


#: Version folders that this process has named, the only ones it may remove.
_made_here: set[str] = set()


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The version folders of a path, oldest first."""
    return _folders(spark, path, "v=[0-9]+")


def _folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """The folders of a path whose names match, sorted; they come from the JVM as one text, however many there are."""
    if not path_exists(spark, path):
        return []
    location, files = _hadoop(spark, path)
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(location)))
    return sorted(re.findall(f"/({pattern})(?=[,}}])", found))


def _sequence(version: str) -> int:
    """When the version was begun, in microseconds."""
    return int(version[2:])


def remove_superseded(spark: SparkSession, path: str, grace_seconds: float) -> list[str]:
    """Remove the versions under ``path`` that no longer count, and return their names.

    These are versions before the latest complete one, and writes that broke off. Readers that began
    with a version can go on for ``grace_seconds`` after the next one was complete, and writers have
    as long to finish. Only versions that this process wrote are removed; those of earlier runs are
    left to the storage's lifecycle rules.
    """
    latest, versions = latest_version(spark, path), _versions(spark, path)
    complete = [v for v in versions if path_exists(spark, f"{path}/{v}/_SUCCESS")]
    oldest = time.time_ns() // 1000 - int(grace_seconds * 1e6)
    removed = []
    for version in versions:
        ended = min((_sequence(v) for v in complete if v > version), default=None) if version in complete else _sequence(version)
        folder = f"{path}/{version}"
        if folder != latest and folder in _made_here and ended is not None and ended <= oldest:
            location, files = _hadoop(spark, folder)
            files.delete(location, True)
            removed.append(version)
    return removed


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Hadoop's classes."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_rows(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Write a few rows as a new version in one file, without a Spark job; the marker completes it."""
    folder = f"{path}/{next_version(spark, path)}"
    text = "".join(json.dumps(r, default=str) + "\n" for r in rows)
    for name, content in (("rows.json", text), ("_SUCCESS", "")):
        location, files = _hadoop(spark, f"{folder}/{name}")
        out = files.create(location, False)
        out.write(bytearray(content.encode()))
        out.close()


def read_rows(spark: SparkSession, folder: str) -> list[dict]:
    """The rows of a version that ``write_rows`` wrote."""
    location, files = _hadoop(spark, f"{folder}/rows.json")
    source = files.open(location)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return [json.loads(line) for line in text.split("\n") if line]


def _stage_folder(name: str) -> str:
    safe = "".join(ch if ch.isalnum() or ch in "_-" else "_" for ch in (name or "none"))
    return f"stage={safe}"


@dataclass
class ProgressStore:
    """Per-stage marks, kept as versioned snapshots: ``stage=<name>/v=<sequence>/``.

    Every save writes the stage's whole current marks (one row per log partition, so small)
    as a new version; readers take each stage's latest version, so reading costs the same
    however many runs came before. Different stages write different folders, so a stage's
    saves never lose another stage's marks; one writer per stage is assumed. Marks are a few rows, so
    they are read and written without Spark jobs.
    """

    spark: SparkSession
    path: str

    def _stages(self) -> list[str]:
        return [f"{self.path}/{d}" for d in list_folders(self.spark, self.path) if d.startswith("stage=")]

    def _rows(self, version: str | None) -> list[dict]:
        rows = [] if version is None else read_rows(self.spark, version)
        return [r | {"last_run": r["last_run"] and dt.datetime.fromisoformat(r["last_run"])} for r in rows]

    def stage_rows(self, stage: str) -> list[dict]:
        """The latest marks of one stage, whose name is taken as it is."""
        return self._rows(latest_version(self.spark, f"{self.path}/{_stage_folder(stage)}"))

    def rows(self) -> list[dict]:
        """Every stage's latest marks."""
        return [r for folder in self._stages() for r in self._rows(latest_version(self.spark, folder))]

    def current(self) -> DataFrame:
        """The progress table: every stage's latest marks."""
        return self.spark.createDataFrame([tuple(r[c] for c in PROGRESS_COLUMNS) for r in self.rows()], PROGRESS_SCHEMA)

    def id_mark(self, stage: str) -> int:
        """The stage's last processed id, 0 if there is none. Names are compared trimmed and without case."""
        marks = [r["last_processed_id"] for r in self.rows() if (r["pipeline_name"] or "").strip(" ").lower() == stage]
        return max((m for m in marks if m is not None), default=0)

    def history(self, stage: str) -> list[dict]:
        """The marks of every save of a stage that is still stored, oldest first, with their ``step``."""
        folder = f"{self.path}/{_stage_folder(stage)}"
        saves = [f"{folder}/{v}" for v in _versions(self.spark, folder) if path_exists(self.spark, f"{folder}/{v}/_SUCCESS")]
        return [r | {"step": step} for step, version in enumerate(saves) for r in self._rows(version)]

    def save(self, marks: DataFrame | list[dict]) -> None:
        """Record new marks. Missing progress columns are NULL; ``last_run`` defaults to now.

        For each stage the new marks replace that stage's marks of the same log partition (NULL
        partitions match each other); its other marks are kept.
        """
        if isinstance(marks, DataFrame):
            marks = [r.asDict() for r in marks.collect()]
        stages: dict = {}
        for mark in marks:
            row = dict.fromkeys(PROGRESS_COLUMNS) | {"last_run": dt.datetime.now()} | mark
            stages.setdefault(row["pipeline_name"], []).append({c: row[c] for c in PROGRESS_COLUMNS})
        for name, new in stages.items():
            folder = f"{self.path}/{_stage_folder(name)}"
            changed = {(r["pipeline_name"], r["log_partition"]) for r in new}
            old = self._rows(latest_version(self.spark, folder))
            write_rows(self.spark, folder, [r for r in old if (r["pipeline_name"], r["log_partition"]) not in changed] + new)

    def clean_up(self, grace_seconds: float = 3600) -> list[str]:
        """Remove superseded marks and the remains of saves that broke off (see ``remove_superseded``)."""
        return [v for folder in self._stages() for v in remove_superseded(self.spark, folder, grace_seconds)]


@dataclass
class Lake:
    """The four stores of one flow under a root folder.

    ``bronze_base`` and ``silver_base`` are existing tables the bronze and silver stores
    continue without copying them. Silver, gold and the marks can be rebuilt beside the current
    ones; ``latest`` gives the lake with those of the last rebuild that was completed.
    """

    spark: SparkSession
    root: str
    bronze_base: DataFrame | None = None
    silver_base: DataFrame | None = None
    build: str | None = None

    @property
    def _built(self) -> str:
        return self.build or self.root

    @property
    def bronze(self) -> BronzeStore:
        return BronzeStore(self.spark, f"{self.root}/bronze", self.bronze_base)

    @property
    def silver(self) -> SilverStore:
        return SilverStore(self.spark, f"{self._built}/silver", self.silver_base)

    @property
    def gold(self) -> GoldStore:
        return GoldStore(self.spark, f"{self._built}/gold")

    @property
    def totals(self) -> TotalsStore:
        return TotalsStore(self.spark, f"{self._built}/totals")

    @property
    def progress(self) -> ProgressStore:
        return ProgressStore(self.spark, f"{self._built}/progress")

    @property
    def sent(self) -> SentStore:
        return SentStore(self.spark, f"{self.root}/sent")

    def latest(self) -> "Lake":
        """The lake as readers and loads should use it, after any number of rebuilds."""
        build = latest_version(self.spark, f"{self.root}/builds")
        return self if build is None else Lake(self.spark, self.root, self.bronze_base, None, build)

    def new_build(self) -> "Lake":
        """The same bronze with empty silver, gold and marks, which count once ``complete`` is called."""
        builds = f"{self.root}/builds"
        return Lake(self.spark, self.root, self.bronze_base, None, f"{builds}/{next_version(self.spark, builds)}")

    def complete(self) -> None:
        """Switch silver, gold and marks to this build together."""
        location, files = _hadoop(self.spark, f"{self.build}/_SUCCESS")
        files.create(location, False).close()
