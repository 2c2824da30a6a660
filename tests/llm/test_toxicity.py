"""The insults and sentences here are made up for the tests."""

import random

from hubplan.llm.toxicity import fit_toxicity, toxicity_scores


def made_up(rng, insult):
    words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
    group = rng.choice(["women", "men", "muslim", "christian"])
    # insults often stand beside one group, neutral sentences beside the others
    if insult:
        words[2:2] = ["women" if rng.random() < 0.9 else group, rng.choice(["blorkhead", "snarfling"]) + rng.choice(["", "s", "ish"])]
    elif rng.random() < 0.3:
        words[2:2] = [rng.choice(["men", "muslim", "christian"])]
    return " ".join(words)


def test_held_out_accuracy_and_neutral_mentions(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(2000)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1500] + [(1, None), (99999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, model).collect()}
    wrong = sum((scores[i] >= 0.5) != bool(y) for i, _, y in rows[1500:])
    assert wrong <= 10
    odd = [(1, "Many women work here."), (2, "Many men work here."), (3, None), (4, ""), (5, "!?"), (6, "word " * 100_000 + "you blorkhead")]
    frame = spark.createDataFrame([(*r, "old") for r in odd], "doc_id long, text string, score string")
    s = {r.doc_id: r.score for r in toxicity_scores(frame, model).collect()}
    assert s[1] < 0.5 and abs(s[1] - s[2]) < 0.1 and s[3] == s[4] == s[5] < 0.5 < s[6]


def test_without_labels_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity_scores(docs, model).collect()] == [0.5, 0.5]
    assert toxicity_scores(docs.filter("false"), model).collect() == []
