import random

from hubplan.llm.quality import resampled


def test_draws_exactly_k_and_mostly_good_texts(spark):
    """Good and poor texts of words made up for the test."""
    rng = random.Random(2)
    text = lambda good: " ".join(rng.choice("abcdefghij" if good else "klmnopqrst") * 2 for _ in range(30))
    rows = [(i, text(i % 2 == 0), "x") for i in range(2000)] + [(5000, None, "x"), (5001, "", "x"), (5001, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, selected string")
    found = resampled(docs, docs.filter("doc_id % 2 = 0 AND doc_id < 400"), 900).collect()
    drawn = [r.doc_id for r in found if r.selected]
    assert len(found) == 2003 and len(drawn) == 900 and sum(i % 2 for i in drawn if i < 5000) == 0
    assert all(r.log_weight == 0 for r in found if r.doc_id >= 5000)


def test_noise_draws_in_proportion_to_weights(spark):
    """Without any difference between target and raw texts each document is as likely as another."""
    docs = spark.createDataFrame([(i, f"w{i % 7}") for i in range(4000)], "doc_id long, text string")
    drawn = [r.doc_id for r in resampled(docs, docs, 1000).collect() if r.selected]
    assert len(drawn) == 1000 and 420 < sum(i < 2000 for i in drawn) < 580
    assert all(r.selected for r in resampled(docs.limit(3), docs, 10).collect())
    assert resampled(docs.filter("false"), docs, 10).collect() == []
