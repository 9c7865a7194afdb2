import pytest

import corpus_pipeline
from tests.llm.documents import TEXTS, frame

GOOD = "A calm river runs past the mill and the old bridge, where people of the town like to sit in the evening sun number {}."
QUESTION = "Which of the seven bridges was closed after the flood of the river in the old town"
LONG = " ".join(f"word{i % 89}{i}" for i in range(300))
DOCS = [
    (1, GOOD.format("one")),
    (2, GOOD.format("one").replace(" ", "  ")),
    (3, LONG),
    (4, LONG.replace("word55", "other")),
    (55, f"{LONG[::-1]} {QUESTION}."),
    (6, "another text that stands alone in this table of documents"),
    *((20 + i, f"{i} ||| ### $$$ {i} ||| %%% " * 20) for i in range(30)),
]
#: By stage; of the equal texts 1 and 2, the longer stays.
DROPPED = [range(20, 50), [1], [4], [55]]


@pytest.fixture()
def tables(spark, work):
    """Labelled documents made up for the test: prose is good, strings of symbols are not."""
    rows = TEXTS + DOCS + [(1000 + i, GOOD.format(i)) for i in range(60)] + [(2000 + i, f"{i} ||| ### $$$ {i * 3} " * 20) for i in range(60)]
    frame(spark, rows).write.parquet(f"{work}/documents.parquet")
    labels = [(1000 + i, 1) for i in range(60)] + [(2000 + i, 0) for i in range(60)] + [(None, 1), (3, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")
    return work


def test_each_stage_drops_only_what_it_should(spark, tables):
    docs, expected = frame(spark, DOCS), {d for d, _ in DOCS}
    for (name, stage), dropped in zip(corpus_pipeline.STAGES[:-1], DROPPED):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        ids = sorted(r.doc_id for r in kept.collect())
        assert ids == sorted(expected - set(dropped)), name
        expected = set(ids)
        docs = frame(spark, [r for r in DOCS if r[0] in expected])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_and_empty_tables(spark, tables, name, stage):
    odd = stage(spark, frame(spark), tables).collect()
    assert odd and len({r.doc_id for r in odd}) > 40
    if name in ("exact copies", "near copies"):
        assert sum(r.doc_id == 9 for r in odd) == 1
    assert stage(spark, frame(spark, []), tables).count() == 0


def test_one_of_several_near_copies_without_ids_stays(spark, tables):
    other = " ".join(f"second{i}" for i in range(300))
    rows = [(None, LONG), (None, LONG.replace("word55", "other")), (None, LONG), (None, other), (None, other.replace("second7 ", "x ")), (None, "a text that stands alone here")]
    kept = dict(corpus_pipeline.STAGES)["near copies"](spark, frame(spark, rows), tables).collect()
    assert sorted(r.text[:5] for r in kept) == ["a tex", "secon", "word0"]


def test_the_whole_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.where("length <= 0 OR sequence_length > 1024").count() == 0
    assert {55, 20, 2001}.isdisjoint({r.doc_id for r in packed.collect()})
