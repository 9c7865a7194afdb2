"""JDBC tables: parallel reads, query reads evaluated by the database, appends, and a keyed
merge applied in one transaction.

Connection settings are passed in (``url`` plus ``properties`` such as ``user``, ``password``
and ``driver``); nothing is hard-coded and no SQL is built from data values.
"""

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import GOLD_COLUMNS


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a table, split into ``num_partitions`` parallel reads by ranges of a numeric column.

    Without ``lower``/``upper`` the bounds are read from the table first (one small query).
    Filters applied to the result are pushed into each range query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    reader = reader.option("fetchsize", fetch_size)
    if partition_column:
        if lower is None or upper is None:
            bounds = read_query(
                spark, url, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}", properties
            ).collect()[0]
            lower, upper = bounds["lo"] or 0, bounds["hi"] or 0
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(lower))
            .option("upperBound", int(upper) + 1)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Let the database evaluate a query and return its rows."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 10_000) -> None:
    """Write rows to a table; each task writes its partition in batches in its own transaction."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**properties)
        .mode(mode)
        .save()
    )


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run statements on one connection in one transaction (from the Spark driver)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def merge_gold(spark: SparkSession, updates: DataFrame, url: str, target: str, properties: dict, staging: str | None = None) -> bool:
    """Upsert daily rows into a database gold table keyed by trip_date, all or nothing.

    The updates are written in parallel to a staging table by Spark; one ``MERGE`` then
    inserts new days and replaces all six measures of existing days inside a single
    transaction, so readers see either none or all of the updates. Empty updates skip the
    write. Returns whether a merge ran.
    """
    staged = updates.select(*GOLD_COLUMNS)
    if staged.isEmpty():
        return False
    staging = staging or f"{target}_staging"
    write_table(staged, url, staging, properties, mode="overwrite")
    _execute(spark, url, properties, [merge_statement(target, staging)])
    return True


def merge_statement(target: str, staging: str, key: str = "trip_date", columns: list[str] = GOLD_COLUMNS) -> str:
    """The ``MERGE`` that inserts new keys and replaces every other column of existing keys."""
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c != key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )
