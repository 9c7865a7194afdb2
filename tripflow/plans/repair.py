"""Corrections of silver and gold: trips that were loaded twice, and a rebuild from bronze."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.ids import readable_top
from tripflow.operators.summaries import daily_summary
from tripflow.plans.silver import save_id_mark, to_silver
from tripflow.schemas import BRONZE_IDS, BRONZE_STAGE, GOLD_STAGE, POSITION, SILVER_IDS, SILVER_STAGE
from tripflow.session import stage
from tripflow.sources.stores import GoldStore, Lake, SilverStore, on_days

ROW_IDS = ["id", "bronze_id"]


def double_loads(silver: DataFrame) -> DataFrame:
    """``id`` and ``trip_date`` of rows that repeat an earlier one in all but their row ids.

    Only rows with a log position can repeat a load. Positions are compared first, and rows in full
    only on the days on which one is held twice. NULLs are equal to each other, and so are NaNs.
    """
    placed = silver.where("kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL")
    twice = placed.groupBy("trip_date", "kafka_partition", "kafka_offset").count().where("count > 1")
    days = [r["trip_date"] for r in twice.select("trip_date").distinct().collect()]
    same = Window.partitionBy(*(c for c in silver.columns if c not in ROW_IDS)).orderBy("id")
    copies = placed.where(on_days("trip_date", days)).withColumn("_copy", F.row_number().over(same))
    return copies.where("_copy > 1").select("id", "trip_date")


def remove_double_loads(spark: SparkSession, silver: SilverStore, gold: GoldStore) -> list:
    """Remove trips that silver holds twice and recompute the days they inflated; return those days.

    Of equal rows the one with the smallest id stays. The affected days are written anew without the
    copies, gold takes its summary from there, and then they replace the old days in one commit. A run
    that breaks off before that is repaired by the next, which finds the same copies. Without copies
    nothing is written. No silver load may run meanwhile.
    """
    trips = silver.read()
    copies, n = stage(spark, double_loads(trips), "double-loads")
    if not n:
        return []
    days = [r["trip_date"] for r in copies.select("trip_date").distinct().collect()]
    top = trips.agg(F.max("id")).first()[0]
    version = silver.write_days(trips.where(on_days("trip_date", days)).join(copies.select("id"), "id", "left_anti"))
    dated = [d for d in days if d is not None]
    if dated:
        gold.replace_days(daily_summary(silver.read_days(version)), dated)
    silver.commit_days(version, days, top)
    return days


def one_row_per_record(bronze: DataFrame) -> DataFrame:
    """Typed trips of bronze, where rows with the same log position are one record, the first one.

    A row without a full position stands for itself. Payloads are parsed before rows are compared.
    """
    rows = to_silver(bronze)
    placed = F.lit(True)
    for c in POSITION:
        placed = placed & F.col(c).isNotNull()
    first = F.row_number().over(Window.partitionBy(*POSITION).orderBy("bronze_id"))
    records = rows.where(placed).withColumn("_row", first).where("_row = 1").drop("_row")
    return records.unionByName(rows.where(~placed))


def rebuild(lake: Lake) -> Lake:
    """Build silver and gold anew from all of bronze, and return the lake that has them.

    The old tables stay as they are and in use until the new ones and their marks are complete; then
    all of them switch at once (``Lake.latest``). A rebuild that breaks off changes nothing. Later loads
    go on from the new marks. No load may run meanwhile.
    """
    build, marks = lake.new_build(), lake.progress.rows()
    bronze = lake.bronze.read()
    top = readable_top(bronze, lake.progress, BRONZE_IDS, -1) or 0
    build.silver.append(one_row_per_record(bronze.where(F.col("id") <= F.lit(top))).withColumn("id", F.col("bronze_id")))
    build.gold.upsert(daily_summary(build.silver.read()))
    build.progress.save([m for m in marks if (m["pipeline_name"] or "").strip(" ").lower() in (BRONZE_STAGE, BRONZE_IDS)])
    build.progress.save([{"pipeline_name": SILVER_IDS, "last_processed_id": top, "last_processed_offset": top, "status": "SUCCESS"}])
    save_id_mark(build.progress, SILVER_STAGE, top)
    save_id_mark(build.progress, GOLD_STAGE, top)
    build.complete()
    return lake.latest()
