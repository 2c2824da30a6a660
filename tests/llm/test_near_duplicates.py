import random

import pytest

from hubplan.llm.near_duplicates import near_duplicates


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def made_up_texts(seed):
    """Texts of made-up words: a group of edited copies, exact copies, a shared passage, odd rows."""
    rng = random.Random(seed)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage, rows = text(120), text(40), []
    for i in range(120):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    rows += [(200 + i, " ".join(text(20) + passage + text(10))) for i in range(60)]
    rows += [(300 + i, "The same  short\ttext") for i in range(5)] + [(310, "the Same short text"), (311, "the same short")]
    rows += [(400, None), (401, ""), (402, " \n\t"), (403, " ".join(text(30_000))), (404, "é É")]
    return rows + [(405, rows[-2][1] + " one more word")]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rows = made_up_texts(seed)
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = {r[0]: tuple(r[1:]) for r in near_duplicates(frame).collect()}
    assert found == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f")], schema)
    assert [tuple(r) for r in near_duplicates(rows).collect()] == [(7, 2, 7, True)]
