"""Ready-made corpus queries over a folder of tables: one function of (spark, folder) each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, exact_dedup, hash_forest, licenses, near_duplicates, packing, quality, repeated_strings, token_counts, token_records, warc
from tripflow.llm.tokenizer import TokenizerFile
from tripflow.queries.tables import table
from tripflow.session import new_workspace

TOKEN_LIMIT = 512
LEAST_QUALITY = 0.3
FOLDS = 5
NEIGHBOURS = 5
SEARCHED = 50  # every fiftieth vector is a query

EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
), g AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, keep_id = doc_id AS kept, text_sha256 FROM g
"""

PAGE_ARCHIVES_SQL = """
WITH p AS (
  SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), f AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN first_id END AS refers_to
FROM f
"""


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, so that a corpus holds each text once."""
    return exact_dedup.duplicate_report(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    cache = new_workspace(spark, "token-counts")
    counts = token_counts.count_tokens(table(spark, root, "documents"), cache, TokenizerFile.load())
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut and packed into training sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), TokenizerFile.load(), end_id=0)


def document_token_records(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as records of token ids, and a digest of what the files give back."""
    folder = new_workspace(spark, "token-records")
    token_records.write_token_records(table(spark, root, "documents"), folder, TokenizerFile.load(), end_id=2)
    return token_records.read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages archived, their archives normalised, and every record as it is read back."""
    folder = new_workspace(spark, "archives")
    captures = warc.archive_pages(table(spark, root, "pages"), f"{folder}/crawl")
    warc.normalise(captures, f"{folder}/pages", warc.repeated_captures(captures))
    return warc.read_archives(spark, f"{folder}/pages", with_payload=False).drop("payload")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, and where its plain licence phrases stand."""
    found = licenses.scan_licenses(table(spark, root, "documents")).withColumn("base", F.filter("detections", lambda d: d["phrase"]))

    def labels(detections: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["first"])).cast("long").alias("last_word"),
        labels("base").alias("base_labels"),
        labels("detections").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["certainty"])), F.lit(0.0)).alias("score"),
    )


def _fold() -> Column:
    """One of five folds by document id; fold 0 is held out from all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """The quality classifier, trained on the labelled documents outside the held-out fold."""
    labels = table(spark, root, "labels").where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("label"))
    stats = docs.where(_fold() != 0).select("doc_id", quality.statistics_column("text").alias("stats"))
    path = new_workspace(spark, "quality-examples")
    stats.join(labels, "doc_id").select("stats", "label", (_fold() == 1).alias("calibrate")).write.parquet(path)
    return quality.fit(spark.read.parquet(path))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the probability that it is of good quality."""
    docs = table(spark, root, "documents")
    score = quality_model(spark, docs, root).score(F.col("text"))
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark as items; its texts hold question and answer in one, so no answer is apart."""
    return table(spark, root, "benchmark").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return decontamination.find_leaks(table(spark, root, "documents"), benchmark_items(spark, root))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    found = near_duplicates.near_duplicates(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "n_links")


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier, as sizes and a digest."""
    found = repeated_strings.remove_repeats(table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = table(spark, root, "embeddings")
    return hash_forest.nearest(vectors, vectors.where(F.col("vec_id") % SEARCHED == 0), NEIGHBOURS)
