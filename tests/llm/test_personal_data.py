"""All personal data here is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from hubplan.llm.personal_data import KINDS, estimate_labels, personal_data, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if valid(k, m[0])]


def test_strict_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    texts = [None, "", "é😀 a.b@c.de x", "4111 1111 1111 1111", "4111111111111112", "a@b.com_x@d.com a@b@c.org", "1.2.3.4.5.6.7.8",
             "0001.02.255.256 007.1.1.1", "+1 (446) 555-8962 +44", "\x01a@b.cc\x02 +123456789", "1" * 50_000, "a" * 100_000 + "@x.de",
             "+1" + "(" * 20_000, "word " * 40_000 + "10.20.30.40"]
    texts += ["".join(rng.choice("a1  2@..-+()é4\n") for _ in range(300)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("strict", F.lit(1))
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].strict] == expected(text), text and text[:100]
        assert set(found[i].strict) <= set(found[i].spans)


def test_redaction_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "Mail é x.y@z.org or +1 (446) 555-8962."), (2, None), (3, "nothing")], "doc_id long, text string")
    done = personal_data(docs).select("doc_id", redacted(F.col("text"), F.col("spans")).alias("t")).collect()
    assert {r.doc_id: r.t for r in done} == {1: "Mail é [EMAIL] or [PHONE].", 2: None, 3: "nothing"}
    assert personal_data(docs.filter("false")).collect() == []


def test_labeler_reliability_is_learnt():
    """Two labelers that agree outweigh one that votes at random."""
    votes = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 400), ((-1, -1, -1), 400), ((1, -1, 1), 10), ((-1, 1, -1), 10)]
    soft = estimate_labels(votes)
    assert soft[0] > 0.9 and soft[1] > 0.9 and soft[2] < 0.1 and soft[3] < 0.1
