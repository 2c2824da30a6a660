import math
import random

import numpy as np
import pyarrow as pa

from hubplan.llm.pieces import Encoder, Vocabulary, decode, default_model, encode, read_vocabulary


def small_vocabulary():
    pieces = [None, *[None] * 256, b" ", b"a", b"b", b"ab", b" a", b"aba", b" ab", b"ba", b"  ", "é".encode(), "éa".encode(), b"bb"]
    scores = np.array([0.0] * 257 + [-3.1, -2.3, -2.7, -3.3, -3.9, -4.2, -4.4, -3.6, -5.0, -4.1, -4.6, -6.2])
    return Vocabulary(pieces, scores, np.arange(1, 257))


def brute_force(vocabulary, text):
    """Best total score of all ways to cut the text into pieces and unknown characters."""
    data = (" " + text).encode()
    scores = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if p}
    unknown = min(scores.values()) - 10
    best = {0: 0.0}
    for end in range(1, len(data) + 1):
        ways = [best[a] + scores[data[a:end]] for a in range(end) if a in best and data[a:end] in scores]
        for width in range(1, 5):
            char = data[max(0, end - width):end]
            if end - width in best and char not in scores:
                try:
                    if len(char.decode()) == 1:
                        ways.append(best[end - width] + unknown)
                except UnicodeDecodeError:
                    pass
        if ways:
            best[end] = max(ways)
    return best[len(data)]


def test_segmentation_has_the_best_score():
    vocabulary, rng = small_vocabulary(), random.Random(3)
    encoder = Encoder(vocabulary)
    texts = ["".join(rng.choice("aabbé x▁😀") for _ in range(rng.randrange(1, 12))) for _ in range(500)]
    encoded = encoder.encode(pa.array(texts))
    unknown = min(s for s, p in zip(vocabulary.scores, vocabulary.pieces, strict=True) if p) - 10
    for text, ids in zip(texts, encoded.to_pylist(), strict=True):
        data = b"".join(bytes([i - 1]) for i in ids if i <= 256).decode()
        total = sum(vocabulary.scores[i] for i in ids if i > 256) + len(data) * unknown
        assert math.isclose(total, brute_force(vocabulary, text)), text
    assert encoder.decode(encoded) == texts


def test_round_trip_of_odd_texts(spark):
    vocabulary = read_vocabulary(default_model())
    texts = [None, "", " ", "  two  spaces ", "line\nbreak\ttab", "▁ marker", "日本語 и русский", "x" * 5_000, "The words " * 30_000, "\x00\x01", "The same", "The same"]
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    back = {r.doc_id: r for r in decode(encode(rows, vocabulary), vocabulary).collect()}
    assert [back[i].decoded for i in range(len(texts))] == texts
    assert back[0].token_ids is None and back[1].token_ids == []
    assert encode(rows.filter("false"), vocabulary).collect() == []
