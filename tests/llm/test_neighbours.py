"""Nearest neighbours against brute force."""

import numpy as np

from tagbrew.llm import jobs, neighbours
from tagbrew.llm.common import read


def exact(vectors, queries, k=10):
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries:
        distance = np.sqrt(((data - np.array(vectors[q], float)) ** 2).sum(1))
        best = [j for j in np.lexsort((ids, distance)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), distance[j]) for j in best]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark, small):
    vectors = {r.vec_id: r.embedding for r in read(spark, small, "embeddings", "vec_id", "embedding").collect()}
    result = found(jobs.nearest_vectors(spark, small))
    truth = exact(vectors, [v for v in vectors if v % 100 == 0])
    assert result.keys() == truth.keys() and all(len(r) == 10 for r in result.values())
    hits = sum(len({i for i, _ in result[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.9 * 10 * len(truth)
    for q, row in result.items():
        for i, score in row:
            assert np.isclose(score, np.linalg.norm(np.array(vectors[q]) - np.array(vectors[i])), rtol=1e-12)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(0, 300, 10)] + [(i, [0.0, float(i)]) for i in range(1, 6)]
    unusable = [(1000, None), (1100, [0.0, 0.0]), (1200, [1.0, None]), (1300, [float("nan"), 1.0]), (1400, [float("inf"), 1.0]), (1500, [1.0])]
    frame = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>")
    query = lambda v: v % 100 == 0
    assert found(neighbours.nearest(frame, query)) == exact(dict(rows), [0, 100, 200])
    assert found(neighbours.nearest(frame.where("vec_id in (0, 1, 2)"), query)) == exact({i: v for i, v in rows if i in (0, 1, 2)}, [0])
    assert found(neighbours.nearest(frame.limit(0), query)) == {}
