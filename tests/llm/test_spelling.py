"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random

import pytest

from hubplan.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_all_pairs(words: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best is not None and words[best] >= ratio * n else None
    found = {}
    for w, n in words.items():
        root = w
        while forms[root] is not None:
            root = forms[root]
        found[w] = forms[w], root, n, len(near[w]), words.get(forms[w])
    return found


@pytest.mark.parametrize("listed", [2048, 40, 5], ids=["together", "apart", "split"])
def test_equals_all_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(spelling, "LISTED", listed)
    rng = random.Random(listed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))): rng.choice([1, 2, 2, 30, 400, 5000]) for _ in range(700)}
    words |= {"x" * n: 10 ** (n % 5) for n in (1, 2, 60, 61, 62, 400, 401)} | {"한국어사전": 3, "한국어사진": 40, "日本語": 7}
    rows = spark.createDataFrame([*words.items(), ("", 5), (None, 5), ("abandoned", None)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(rows.repartition(3)).collect()}
    assert found == by_all_pairs(words, 10)


def test_repeated_rows_add_up_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([("colour", 4), ("colour", 6), ("color", 1)], "word string, n long")
    found = {r.word: r for r in spelling.spelling_variants(rows).collect()}
    assert found["colour"].n == 10 and found["color"].form == "colour" and found["color"].form_n == 10
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
