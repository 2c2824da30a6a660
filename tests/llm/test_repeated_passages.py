import random

import pytest

from hubplan.llm.repeated_passages import repeated_passages


def _words(rng, n):
    return [f"é{rng.randrange(10 ** 6)}" for _ in range(n)]


def test_finds_every_long_passage_whole_and_leaves_others_alone(spark):
    """Texts of made-up words; passages stand in the middle of lines."""
    rng = random.Random(6)
    passages, line = [_words(rng, n) for n in (50, 51, 80, 300)], _words(rng, 13)
    edited = [*passages[3][:150], "changed", *passages[3][151:]]
    rows, holds = [], {}
    for i in range(200):
        if i % 2:
            rows.append((i, " ".join(_words(rng, rng.randrange(200)) + line + _words(rng, 60))))
        else:
            p = rng.randrange(4)
            held = edited if p == 3 and i % 4 else passages[p]
            before = " ".join(_words(rng, rng.randrange(100)))
            rows.append((i, f"{before} {' '.join(held)} {' '.join(_words(rng, rng.randrange(90)))}"))
            start = len(before.encode()) + 1
            holds[i] = (p, start, start + len(" ".join(held).encode()))
    rows += [(1000, None), (1001, ""), (1002, "short text"), (1003, " ".join(_words(rng, 50_000)))]
    frame = spark.createDataFrame([(i, t, -1) for i, t in rows], "doc_id long, text string, start int")
    found = repeated_passages(frame).collect()
    first = {p: min(i for i, h in holds.items() if h[0] == p) for p in range(4)}
    assert {(r.doc_id, r.start, r.end, r.first_id) for r in found} == {
        (i, start, end, first[p]) for i, (p, start, end) in holds.items() if i != first[p]}
    assert repeated_passages(frame.filter("false")).collect() == []


@pytest.mark.parametrize("words, changes", [(40, 1), (60, 1), (200, 5)])
def test_finds_edited_passages(spark, words, changes):
    """Pairs of made-up texts that share a passage in which words were changed, at a similarity of 0.75 or more."""
    rng = random.Random(words)
    rows, spans = [], {}
    for i in range(300):
        passage = _words(rng, words)
        other = list(passage)
        for at in rng.sample(range(words), changes):
            other[at] = "changed"
        before = " ".join(_words(rng, 1 + rng.randrange(80)))
        rows.append((i, " ".join([*_words(rng, rng.randrange(80)), *passage, *_words(rng, 30)])))
        rows.append((i + 1000, " ".join([before, *other, *_words(rng, 30)])))
        spans[i + 1000] = len(before.encode()) + 1, len(" ".join([before, *other]).encode())
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.first_id == r.doc_id - 1000 for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * len(spans)
    covered = sum(max(0, min(r.end, spans[r.doc_id][1]) - max(r.start, spans[r.doc_id][0])) for r in found)
    assert covered >= 0.95 * sum(spans[i][1] - spans[i][0] for i in {r.doc_id for r in found})
    assert all(spans[r.doc_id][0] <= r.start < r.end <= spans[r.doc_id][1] for r in found)


def test_copies_and_repeated_rows(spark):
    words = " ".join(f"w{i}" for i in range(100))
    same = "again " * 3000
    frame = spark.createDataFrame([(3, words), (3, words), (7, "x " + words), (8, same), (9, same), (None, words)], "doc_id long, text string")
    assert {(r.doc_id, r.start, r.end, r.first_id) for r in repeated_passages(frame).collect()} == {
        (7, 2, 2 + len(words), 3), (9, 0, len(same) - 1, 8)}
