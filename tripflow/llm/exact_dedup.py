"""Exact duplicates of whole texts, found by progressive refinement.

Texts are equal when they are identical after white space is removed. Comparing full content
is left to the end: documents are grouped by length and by a hash of their first characters,
and only those that still share a group are hashed in full. No text leaves the task that
scans it; shuffles carry ids, lengths and hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 256
BUCKETS = 1 << 20


def without_white_space(text: Column) -> Column:
    """The text with its ASCII white space removed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def content_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without white space."""
    return F.sha2(without_white_space(text).cast("binary"), 256)


def _coarse_key() -> Column:
    return F.xxhash64(F.length("content"), F.substring("content", 1, PREFIX_CHARS))


def refined_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Full digests of the documents whose length and first characters occur more than once.

    The surviving groups are passed to the second scan as a set of hash buckets. That set has at
    most ``BUCKETS`` entries however large the corpus is, so it is broadcast. A document that
    shares a bucket by chance is hashed in full as well, which changes no result.
    Returns ``id, n_chars, digest``.
    """
    content = docs.select(
        F.col(id_column).alias("id"),
        F.length(F.coalesce(F.col(text_column), F.lit(""))).cast("long").alias("n_chars"),
        without_white_space(F.col(text_column)).alias("content"),
    )
    shared = (
        content.select(F.length("content").alias("length"), _coarse_key().alias("key"))
        .groupBy("length", "key")
        .count()
        .where("count > 1")
        .select(F.pmod("key", F.lit(BUCKETS)).alias("bucket"))
        .distinct()
    )
    return (
        content.withColumn("bucket", F.pmod(_coarse_key(), F.lit(BUCKETS)))
        .join(F.broadcast(shared), "bucket", "left_semi")
        .select("id", "n_chars", F.sha2(F.col("content").cast("binary"), 256).alias("digest"))
    )


def repeated_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text that occurs more than once: ``digest, keep_id, group_size``.

    The document that stays has the most characters in its original text, then the smallest id;
    a null id comes after all others. Null and blank texts are equal to the empty text. An empty
    table gives no rows. Copies are combined inside each task before the shuffle, so a text that
    fills a third of the corpus costs one row per task.
    """
    return _groups(refined_digests(docs, id_column, text_column))


def _groups(digests: DataFrame) -> DataFrame:
    order = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id")
    return (
        digests.groupBy("digest")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.col("first.id").alias("keep_id"), "group_size")
    )


def copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, digest, keep_id`` of every document whose text occurs more than once."""
    digests = refined_digests(docs, id_column, text_column)
    return digests.join(_groups(digests), "digest").select("id", "digest", "keep_id")


def duplicate_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its group: ``id, keep_id, group_size, kept, text_sha256``.

    Rows that repeat an id appear once each; of a text repeated under one id, all rows count as
    kept, since they name the same document.
    """
    digests = docs.select(F.col(id_column).alias("id"), content_digest(F.col(text_column)).alias("digest"))
    groups = repeated_texts(docs, id_column, text_column)
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
