"""Hard negatives against plain integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubplan.llm import hard_negatives as hard


def plain(rows: list[tuple], every: int) -> set[tuple]:
    kept = {i: ([int(np.floor(256.0 * x)) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a, (v, label) in kept.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in kept.items() if i != a)
        for p, pid in [s for s in scores if kept[s[1]][1] == label][:5]:
            fitting = [(n, i) for n, i in scores if kept[i][1] != label and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(a, pid, r, i, -p, -n) for r, (n, i) in enumerate(fitting[:3], 1)}
    return found


@pytest.mark.parametrize("tile,block", [((512, 4096), 1 << 15), ((3, 7), 4)], ids=["whole", "in blocks"])
def test_equals_plain_arithmetic(spark, monkeypatch, tile, block):
    monkeypatch.setattr(hard, "TILE", tile)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(block)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 6).round(1)], int(rng.integers(3))) for i in range(240)]
    rows += [(240 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal vectors, so scores tie
    rows += [(300, None, 1), (310, [0.1] * 6, None), (320, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (330, [float("nan")] * 6, 1),
             (340, [float("inf")] * 6, 2), (350, [0.0] * 6, 0), (360, [0.5] * 6, 9), (None, [0.1] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = {tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()}
    assert found == plain(rows, 10) and len(found) > 100


def test_scores_are_exact_at_the_edge_of_the_range():
    rng = np.random.default_rng(3)
    a, b = (rng.integers(-100_000, 100_001, (20, 700)) for _ in range(2))
    a[0], b[0], b[1] = 100_000, 100_000, -100_000
    primes = hard.enough_primes(700, 100_000)
    split = lambda m: [hard.remainders(m, p) for p in primes]
    assert (hard.exact_scores(split(a), split(b), primes) == a @ b.T).all()
    with pytest.raises(ValueError):
        hard.enough_primes(700, 1 << 21)


def test_no_rows_or_anchors_give_none(spark):
    table = spark.createDataFrame([(1, [0.5], 1)], "vec_id long, embedding array<float>, label int")
    assert hard.hard_negatives(table, F.col("vec_id") == 2).count() == 0
    assert hard.hard_negatives(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard.hard_negatives(table, F.col("vec_id") == 1).count() == 0
