"""Token counts of documents, kept in a cache by content so that no text is encoded twice.

The cache is a Parquet table of ``tokenizer, digest, n_tokens``. A run joins the digests of its
texts with the counts stored for the same tokenizer version. Only texts whose digests are missing
are then read, encoded once each, and their counts appended.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.tokenizer import TokenizerFile
from tripflow.session import stage

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
BUCKETS = 1 << 20


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` for one tokenizer version, one row per digest.

    Two runs at once may store a count twice; the values are equal, so either serves.
    """
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # so that the table exists
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, tokenizer: TokenizerFile, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row; null counts as the empty text, which has no tokens.

    Null is the only thing normalised: any other change to a text could change its tokens.
    Copies are combined before the shuffle, so a text that fills a third of the table moves once
    per task; texts with stored counts don't move. An empty table gives no rows. ``cache`` is a
    folder that all executors share.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    known = cached_counts(spark, cache, tokenizer.version)
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("digest"))
    missing, n_missing = stage(spark, rows.select("digest").distinct().join(known, "digest", "left_anti"), "missing-digests")
    if n_missing:
        _count_missing(docs.select(digest.alias("digest"), content.alias("content")), missing, cache, tokenizer)
    return rows.join(cached_counts(spark, cache, tokenizer.version), "digest").select("id", "n_bytes", "n_tokens")


def _count_missing(texts: DataFrame, missing: DataFrame, cache: str, tokenizer: TokenizerFile) -> None:
    """Encode each distinct text whose digest is missing, and store its count.

    The hash buckets of the missing digests, at most ``BUCKETS``, keep most other texts from moving.
    """
    bucket = F.pmod(F.xxhash64("digest"), F.lit(BUCKETS)).alias("bucket")
    wanted = F.broadcast(missing.select(bucket).distinct())
    texts = texts.withColumn("bucket", bucket).join(wanted, "bucket", "left_semi").select("digest", "content").dropDuplicates(["digest"])
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        encoder = shared.value.encoder()
        for batch in batches:
            counts = [len(encoder(text.as_py())) for text in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    counted = texts.join(missing, "digest", "left_semi").select("digest", "content").mapInArrow(encode, "digest binary, n_tokens long")
    counted.select(F.lit(tokenizer.version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
