"""Shared-folder handling for jobs that write intermediate or result tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Every executor must be able to read what another wrote, so on a cluster this setting is
    required. Only a local session without it gets a folder of its own, which is then also
    registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripflow-")
    sc.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job (never reused)."""
    return f"{shared_root(spark)}/tripflow/{name}-{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df, name: str):
    """Materialise a DataFrame once as Parquet under the shared root; return it and its size.

    This cuts the lineage like a reliable checkpoint and keeps the data columnar, so later
    passes read only the staged files. The row count is observed while writing, so it costs
    no extra job.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    path = new_workspace(spark, f"stage-{name}")
    seen = Observation(f"stage-{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])
