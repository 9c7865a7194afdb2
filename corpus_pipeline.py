"""From raw documents to packed training sequences, one stage after another.

``STAGES`` lists the stages in order. Each is a function of (spark, docs, folder of tables) that
works on all documents its predecessor kept. All but the last return the columns of ``docs``.
Every stage accepts an empty table, null ids and texts, repeated rows and further columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, exact_dedup, near_duplicates, packing, queries
from tripflow.llm.tokenizer import TokenizerFile
from tripflow.queries.tables import table
from tripflow.session import new_workspace

BUCKETS = 1 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; a null text is judged as empty.

    The classifier learns from the labelled documents among the given tables.
    """
    model = queries.quality_model(spark, table(spark, root, "documents"), root)
    return docs.where(model.score(F.col("text")) >= queries.LEAST_QUALITY)


def _without_surplus(docs: DataFrame, members: DataFrame, text_key: Column) -> DataFrame:
    """Drop documents of groups that are not the one that stays.

    ``members`` names all documents in groups: ``id, text_key, surplus``. Only documents whose id
    falls into a hash bucket of one of these are moved to the decisions; that set is broadcast and
    has at most ``BUCKETS`` entries. Of rows that repeat both id and text, one stays.
    """
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(BUCKETS))
    wanted = F.broadcast(members.select(bucket("id").alias("__bucket")).distinct())
    bucketed = docs.withColumn("__bucket", bucket("doc_id"))
    surplus = members.where("surplus").select(F.col("id").alias("__id"), F.col("text_key").alias("__surplus_key")).distinct()
    moved = bucketed.join(wanted, "__bucket", "left_semi").withColumn("__key", text_key)
    kept = moved.join(surplus, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__key") == F.col("__surplus_key")), "left_anti")
    still = bucketed.join(wanted, "__bucket", "left_anti")
    return still.drop("__bucket").unionByName(kept.dropDuplicates(["doc_id", "__key"]).drop("__bucket", "__key"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, compared without white space."""
    members = exact_dedup.copies(docs).select("id", F.col("digest").alias("text_key"), (~F.col("id").eqNullSafe(F.col("keep_id"))).alias("surplus"))
    return _without_surplus(docs, members, exact_dedup.content_digest(F.col("text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each class of near duplicates.

    If no document of a class has an id, one of them stays all the same. Texts without words are in no class and stay.
    """
    found = near_duplicates.near_duplicates(docs).where("class_size > 1")
    members = found.select("id", F.col("node").alias("text_key"), (~F.col("id").eqNullSafe(F.col("class_id")) | (F.col("node") != F.col("class_node"))).alias("surplus"))
    path = new_workspace(spark, "near-members")
    members.write.parquet(path)
    return _without_surplus(docs, spark.read.schema(members.schema).parquet(path), near_duplicates.node_column(F.col("text")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return docs.where(~decontamination.holds_item(F.col("text"), queries.benchmark_items(spark, root)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and pack all documents into training sequences; one row per piece."""
    return packing.pack_documents(docs, TokenizerFile.load(), end_id=0)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is stored and read again."""
    folder = new_workspace(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, apply) in enumerate(STAGES):
        apply(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
