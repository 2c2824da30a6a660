import numpy as np
import pytest

from hubplan.llm.neighbours import _centres, _probes, nearest_neighbours


def exact(vectors, query, k=10):
    scores = [(float(np.sqrt(((np.array(v) - np.array(vectors[query])) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return [(i, s) for s, i in sorted(scores)[:k]]


def found(spark, vectors, extra=()):
    rows = spark.createDataFrame([*vectors.items(), *extra], "vec_id long, embedding array<double>")
    result = {}
    for r in nearest_neighbours(rows, rows.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return result


def test_recall_on_random_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(5000, 40)))}
    result = found(spark, vectors)
    hits = sum(len({i for i, _ in exact(vectors, q)} & {i for i, _ in result[q]}) for q in range(0, 5000, 100))
    assert len(result) == 50 and all(len(r) == 10 for r in result.values()) and hits >= 0.95 * 500


def test_copies_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(100, None), (200, [0.0, 0.0]), (201, [nan, 1.0]), (202, [inf, 1.0]), (203, [None, 1.0]), (204, [1.0]), (5, [1.0, 2.0])]
    vectors = {0: [1.0, 2.0], **{i: [1.0, 2.0] for i in range(1, 60)}, 70: [3.0, 4.0]}
    assert found(spark, vectors, odd)[0] == [(i, 0.0) for i in range(1, 11)]
    assert found(spark, {0: [1.0, 0.0], 1: [4.0, 4.0]}, odd[:4]) == {0: [(1, pytest.approx(5.0))]}
    assert found(spark, {}) == {}


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(64, 20)) * 20
    clustered = middles[rng.integers(0, 64, 5000)] + rng.normal(size=(5000, 20))
    even = rng.normal(size=(5000, 20))
    few, many = (_probes(v, _centres(v, 64), 10) for v in (clustered, even))
    assert few <= 16 < many <= 64
