import tracemalloc

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.llm.documents import frame
from tripflow.llm import decontamination

QUESTION = "Which of the seven bridges was closed after the flood of the river in the old town"
ANSWER = "the wooden bridge near the mill"
FILLER = " ".join(f"filler{i % 977} text" for i in range(4000))
ITEMS = [(1, QUESTION, ANSWER), (2, "How many stones does the long wall behind the garden hold today", None), (3, "too short", None), (4, None, None), (None, "", "")]
DOCS = [
    (1, f"{FILLER} {QUESTION}? {ANSWER.upper()}! {FILLER}"),
    (2, QUESTION),  # the answer is missing
    (3, f"How many stones, does the long wall behind the garden hold today: {FILLER}"),
    (4, " ".join(reversed(QUESTION.split())) + " " + ANSWER),  # the same words in another order
    (5, None),
    (6, ""),
    (7, FILLER),
    (7, f"{QUESTION} {ANSWER}"),
    (None, f"{QUESTION} {ANSWER}"),
]


def items(spark, rows=ITEMS):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


def test_leaks_need_question_and_answer(spark):
    found = decontamination.find_leaks(frame(spark, DOCS), items(spark)).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=str) == sorted([(1, 1), (3, 2), (7, 1), (None, 1)], key=str)


def test_short_items_must_occur_as_one_run(spark):
    rows = [(1, "Who rang?", ANSWER), (2, "Who rang?", "he did")]
    docs = [(1, f"{FILLER} Who rang? {ANSWER} {FILLER}"), (2, f"{FILLER} {ANSWER}"), (3, f"Who rang? {FILLER}"), (4, "Who rang? He did, they say")]
    found = decontamination.find_leaks(frame(spark, docs), items(spark, rows)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (4, 2)]
    kept = frame(spark, docs).where(~decontamination.holds_item(F.col("text"), items(spark, rows)))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def runs(text):
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


@pytest.mark.parametrize("slice_", [1 << 20, 40])
def test_the_index_finds_the_items_that_texts_hold_and_no_others(spark, monkeypatch, slice_):
    """Against a search for every item's words, and for its runs of words, in every text."""
    monkeypatch.setattr(decontamination, "SLICE", slice_)
    texts = [" ".join(f"w{(i * j) % 53}" for j in range(i % 90 + 5)) for i in range(150)]
    questions = [(i, texts[i], None) for i in range(0, 150, 7)]
    docs = [(i, f"{texts[i]} {texts[(i * 31) % 150]}") for i in range(150)]
    found = decontamination.find_leaks(frame(spark, docs), items(spark, questions)).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert {(d, i) for d, t in docs for i, q, _ in questions if f" {q} " in f" {t} "} <= got
    held = {d: set(runs(t)) for d, t in docs}
    assert got <= {(d, i) for d, _ in docs for i, q, _ in questions if sum(r in held[d] for r in runs(q)) >= 0.8 * len(runs(q))}
    assert len(got) < len(docs) * len(questions) / 2


def test_memory_does_not_grow_with_passages_times_items():
    index = decontamination.TestItemIndex([Row(item_id=i, question=" ".join(f"w{(i * 31 + j * j) % 5000}" for j in range(20)), answer=None) for i in range(8192)])
    text = " ".join(f"w{i * 7 % 5000}" for i in range(200_000)) + " " + " ".join(f"w{(77 * 31 + j * j) % 5000}" for j in range(20))
    tracemalloc.start()
    found = {item.item_id for item, *_ in index.leaks(text)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 77 in found and peak < 250_000_000


def test_filter_agrees_with_search(spark):
    docs = frame(spark, DOCS)
    kept = docs.where(~decontamination.holds_item(F.col("text"), items(spark)))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7]


def test_nothing_to_search(spark):
    assert decontamination.find_leaks(frame(spark, DOCS), items(spark, [])).count() == 0
    assert decontamination.find_leaks(frame(spark, []), items(spark)).count() == 0
    assert frame(spark, DOCS).where(~decontamination.holds_item(F.col("text"), items(spark, []))).count() == len(DOCS)
