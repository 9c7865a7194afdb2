import numpy as np

from tripflow.llm import hash_forest
from tripflow.llm.hash_forest import nearest

SCHEMA = "vec_id long, embedding array<float>, score int, block int"


def exact(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit * unit[ids == query]).sum(axis=1)
    scores[ids == query] = -2
    best = np.lexsort((ids, -scores.round(12)))[:k]
    return list(ids[best]), scores[best]


def test_recall_and_scores_against_all_pairs(spark, monkeypatch):
    """Loose and tight groups of vectors; a small sample makes the forest find them by prefix."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(150, 32))
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(size=(3000, 32)) * np.tile([0.05, 0.3, 0.6], 1000)[:, None]
    vectors = vectors.astype("f4").astype("f8")
    ids = np.arange(3000) * 3
    monkeypatch.setattr(hash_forest, "FIT_ROWS", 500)
    rows = spark.createDataFrame([(int(i), v.tolist(), 1, 2) for i, v in zip(ids, vectors, strict=True)], SCHEMA)
    got = {}
    for r in nearest(rows, rows.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = r
    found = 0
    for query, ranks in got.items():
        best, scores = exact(ids, vectors, query, 5)
        found += len({r.vec_id for r in ranks.values()} & set(best))
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        assert [ranks[k].score for k in range(1, 6)] == sorted((r.score for r in ranks.values()), reverse=True)
        assert abs(ranks[1].score - scores[0]) < 1e-12 or ranks[1].vec_id not in best
    assert len(got) == 60 and found >= 0.9 * 5 * 60


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    good = [(100, [1.0, 0.0]), *((i, [2.0, 0.0]) for i in range(10, 40)), (50, [0.0, -1e-30]), (51, [1e30, 1e30])]
    rows = spark.createDataFrame([(i, v, 1, 2) for i, v in odd + good], SCHEMA)
    got = sorted((r.query_id, r.rank, r.vec_id, round(r.score, 9)) for r in nearest(rows, rows.where("vec_id IN (1, 2, 10, 100, 7)"), 3).collect())
    assert got == [(10, 1, 11, 1), (10, 2, 12, 1), (10, 3, 13, 1), (100, 1, 10, 1), (100, 2, 11, 1), (100, 3, 12, 1)]
    few = rows.where("vec_id IN (50, 51)")
    assert [(r.query_id, r.vec_id) for r in nearest(few, few, 5).collect()] in ([(50, 51), (51, 50)], [(51, 50), (50, 51)])
    assert nearest(rows.limit(0), rows, 3).count() == 0
