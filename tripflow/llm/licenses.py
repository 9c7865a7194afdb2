"""Licence statements in whole texts, by ordered signature rules.

Each rule has a keyword, and its pattern runs only on texts that hold the keyword. Where one
detection lies inside another of the same or a higher priority, it is dropped: "under the Apache
License, Version 2.0" is one statement, not also a mention of "Apache License". Everything is
done inside the row, so there is no shuffle.
"""

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.license_rules import TRIGGERS, signatures

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RULES = "array<struct<keyword: string, rules: array<struct<label: string, priority: int, certainty: double, phrase: boolean, pattern: string>>>>"
DETECTIONS = "array<struct<first: int, last: int, priority: int, label: string, certainty: double, phrase: boolean>>"
OPEN, CLOSE = "\x01", "\x02"  # no word holds them


def words(text: Column) -> Column:
    """The text's words in lower case, joined by single spaces; null gives the empty string."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def _rules() -> Column:
    found = sorted(signatures(), key=lambda r: r["keyword"])
    by_keyword = [{"keyword": k, "rules": list(v)} for k, v in groupby(found, key=lambda r: r["keyword"])]
    return F.from_json(F.lit(json.dumps(by_keyword)), RULES)


def _matches(padded: Column, rule: Column) -> Column:
    """The first and last word of every match: matches are marked, then marked words are looked up."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.trim(F.regexp_replace(padded, pattern, F.lit(f"{OPEN}$0{CLOSE}"))), " ")

    def places(mark: str) -> Column:
        return F.filter(F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(mark)), i)), lambda i: i.isNotNull())

    return F.transform(
        F.arrays_zip(places(OPEN).alias("first"), places(CLOSE).alias("last")),
        lambda m: F.struct(m["first"], m["last"], rule["priority"], rule["label"], rule["certainty"], rule["phrase"]),
    )


def _outermost(detections: Column) -> Column:
    """Drop every detection that lies inside one of the same or a higher priority.

    In order of their first word, longest first, a detection lies inside an earlier one if any of
    those reached its last word. ``reach`` holds how far each priority has come.
    """
    ordered = F.array_sort(
        detections,
        lambda a, b: F.coalesce(
            *(F.when(x != y, F.when(x < y, -1).otherwise(1)) for x, y in ((a["first"], b["first"]), (b["last"], a["last"]), (a["priority"], b["priority"]), (a["label"], b["label"]))),
            F.lit(0),
        ),
    )
    start = F.struct(F.array_repeat(F.lit(-1), 4).alias("reach"), F.lit("").alias("keep"))

    def step(state: Column, d: Column) -> Column:
        inside = F.exists(F.slice(state["reach"], 1, d["priority"] + 1), lambda last: last >= d["last"])
        reach = F.transform(state["reach"], lambda last, p: F.when(p == d["priority"], F.greatest(last, d["last"])).otherwise(last))
        return F.struct(reach.alias("reach"), F.concat(state["keep"], F.when(inside & ~d["phrase"], "-").otherwise("+")).alias("keep"))

    keep = F.split(F.aggregate(ordered, start, step, lambda state: state["keep"]), "")  # one sign per detection
    both = F.filter(F.arrays_zip(ordered.alias("found"), keep.alias("keep")), lambda x: x["keep"] == "+")
    return F.transform(both, lambda x: x["found"])


def detections(joined_words: Column) -> Column:
    """All licence statements among words joined by spaces, as an array of ``DETECTIONS``.

    ``first`` and ``last`` number the words from 0. Phrases are kept wherever they stand.
    """
    padded = F.concat(F.lit(" "), joined_words, F.lit(" "))
    triggered = F.lit(False)
    for trigger in TRIGGERS:
        triggered |= F.contains(padded, F.lit(trigger))
    gated = F.flatten(F.transform(F.filter(_rules(), lambda k: F.contains(padded, k["keyword"])), lambda k: k["rules"]))
    found = F.flatten(F.transform(gated, lambda rule: _matches(padded, rule))).cast(DETECTIONS)
    return F.when(triggered, _outermost(found)).otherwise(F.array().cast(DETECTIONS))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, detections``.

    Null and empty texts have no words and no detections; rows that repeat an id are all kept.
    """
    return (
        docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("words"))
        .withColumn("detections", detections(F.col("words")))
        .select("id", F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"), "detections")
    )
