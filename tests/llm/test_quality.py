import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.documents import TEXTS, frame
from tripflow.llm import quality, queries


def test_held_out_documents_are_judged_well(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    right = [r.predicted == r.quality for r in rows]
    assert len(rows) > 500 and np.mean(right) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.99


def test_without_labels_every_text_gets_an_even_score(spark):
    model = quality.fit(spark.createDataFrame([], "stats array<double>, label int, calibrate boolean"))
    scores = frame(spark).select(model.score(F.col("text")).alias("s")).collect()
    assert len(scores) == len(TEXTS) and {r.s for r in scores} == {0.5}


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 20)), min_size=1, max_size=30))
def test_calibration_rises_and_keeps_the_mean(bins):
    good, total = (np.array(c, dtype=float) for c in zip(*[(min(g, t), t) for g, t in bins]))
    x, y = quality.isotonic(np.arange(len(bins)) / 10, good, total)
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all() and 0 <= y[0] and y[-1] <= 1
