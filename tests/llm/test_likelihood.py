"""Text likelihoods against all segmentations written out, and the word model against plain counting."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubplan.llm import likelihood
from hubplan.llm.pieces import Trie, Vocabulary

PIECES = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab", b"aba", "é".encode()]
VOCABULARY = Vocabulary([*PIECES, *[None] * 256], np.array([-1.0, -2, -2.5, -1.5, -3, -3.5, -2, -4, -5] + [0.0] * 256), np.arange(9, 265))


def best_pieces(word: str, score: dict[bytes, float]) -> list[bytes]:
    """The best way to compose a word; characters that are no piece are written as bytes, at a penalty."""
    least = min(score[p] for p in PIECES)
    best = {0: (0.0, [])}
    text = " " + word
    for i in range(len(text)):
        for j in range(i + 1, len(text) + 1):
            part = text[i:j].encode()
            if part in PIECES or j == i + 1:
                value, way = (score[part], [part]) if part in PIECES else (least - 10, [bytes([b, 0]) for b in part])
                if i in best and (j not in best or best[i][0] + value > best[j][0]):
                    best[j] = best[i][0] + value, best[i][1] + way
    return best[len(text)][1]


def learnt_weights(words: list[str]) -> tuple[dict[bytes, float], float]:
    """Chances of the pieces and of one byte, after two passes over the distinct training words."""
    score = dict(zip(PIECES, VOCABULARY.scores))
    for _ in range(2):
        used = Counter(p for w in words for p in best_pieces(w, score))
        weight, byte = {p: 1 + used[p] for p in PIECES}, 1 + sum(n for p, n in used.items() if p not in PIECES) / 256
        whole = sum(weight.values()) + 256 * byte
        score = {p: math.log(w / whole) for p, w in weight.items()}
    return {p: w / whole for p, w in weight.items()}, byte / whole


def by_segmentations(word: str, weight: dict[bytes, float], byte: float) -> float:
    """Probability of a word by every way to compose it."""
    text = b" " + word.encode()
    ways = [1.0] + [0.0] * len(text)
    for i in range(len(text)):
        ways[i + 1] += ways[i] * byte
        for p, w in weight.items():
            if text.startswith(p, i):
                ways[i + len(p)] += ways[i] * w
    return ways[-1]


TEXTS = ["ab aba  b", "ABBA\tab\nab", "", None, " ", "é xyz ab", "a", "b " * 50, "word ab", "ab ab \x85"]


@pytest.mark.parametrize("frequent", [1 / (1 << 20), 0.2, 2], ids=["all shared", "some joined", "all joined"])
def test_equals_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT", frequent)
    rows = [(i % 9, t) for i, t in enumerate(TEXTS)]  # two rows share an id
    found = likelihood.text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), VOCABULARY, F.col("doc_id") % 3 != 2)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for _, t in rows]
    count = Counter(w for (i, _), ws in zip(rows, words) if i % 3 != 2 for w in [*ws, None])
    total = sum(count.values())
    end, once, seen = (count[None] + 1) / (total + 2), sum(c == 1 for w, c in count.items() if w), total - count[None]
    composed = (once + 1) / (seen + once + 1)
    weights = learnt_weights([w for w in count if w])
    chance = lambda w: (1 - end) * ((1 - composed) * count[w] / seen + composed * by_segmentations(w, *weights))
    want = sorted((i, len(ws) + 1, sum(count[w] > 0 for w in [*ws, None]), total,
                   round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in [*ws, None]), 9),
                   round(math.log10(end) + sum(math.log10(chance(w)) for w in ws), 9)) for (i, _), ws in zip(rows, words))
    assert sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in found.collect()) == want


def test_long_words_are_followed_in_windows(monkeypatch):
    chances = likelihood.piece_chances(VOCABULARY, 0.1)
    text = np.frombuffer(b" " + b"abbaaba" * 500, np.uint8)
    args = Trie(VOCABULARY), chances[0], chances[1]
    whole = likelihood._forward(text, np.array([0, len(text)]), *args)[0]
    for size in (7, 64, 3501):
        monkeypatch.setattr(likelihood, "LATTICE_BYTES", size)
        assert math.isclose(likelihood._forward_in_windows(text, *args), whole, rel_tol=1e-12)


def test_no_training_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    only = likelihood.text_likelihoods(rows, VOCABULARY, F.lit(False)).first()
    assert (only.n_known, only.train_tokens, only.base_score) == (0, 0, 0.0) and math.isclose(only.score, math.log10(0.25 * by_segmentations("ab", *learnt_weights([]))))
    assert likelihood.text_likelihoods(rows.limit(0), VOCABULARY, F.lit(True)).count() == 0


def test_scores_of_new_texts_are_near_those_of_the_word_model(spark):
    # a vocabulary whose scores are no probabilities at all, as those of models made by pair merging
    ranks = Vocabulary(VOCABULARY.pieces, np.array([-1e9, *range(-1, -9, -1)] + [0.0] * 256), VOCABULARY.byte_ids)
    rows = spark.createDataFrame([(i, "ab aba b ba " * 5 + "ab" * (i % 7)) for i in range(50)], "doc_id long, text string")
    for row in likelihood.text_likelihoods(rows, ranks, F.col("doc_id") % 5 != 0).collect():
        assert 1.2 * row.base_score < row.score < 0


def test_training_texts_without_words(spark):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, "ab aba")], "doc_id long, text string")
    assert all(math.isfinite(r.score) for r in likelihood.text_likelihoods(rows, VOCABULARY, F.col("doc_id") < 3).collect())
