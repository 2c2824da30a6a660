"""Corpus jobs and the pipeline over small stored tables, with odd rows among them.

All texts, insults, addresses and benchmark items are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from hubplan.llm import jobs

ITEM = "which of the seven grey lanterns beside the old harbour was lit first by the keeper of the northern tower"
COPY = " ".join(f"copied{i}" for i in range(80))
PRIVATE = "please write to jo.doe@example.org or call +49 30 1234567 about the garden"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    base = str(tmp_path_factory.mktemp("corpus"))
    words = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(40))
    rows = [(i, f"{words()} you blorkhead {words()}" if i % 4 == 0 else words(), "en") for i in range(400)]
    rows += [(1001, COPY, "en"), (1002, COPY + " end", "en"), (1003, f"{words()} {ITEM} {words()}", "en"), (1004, PRIVATE, "en"),
             (1005, None, None), (1006, "", "en"), (1007, words(), None), (1007, words(), None)]
    # a column that has the name of one that the stages use themselves
    spark.createDataFrame([(i, t, l, "web", len(t or ""), "kept") for i, t, l in rows],
                          "doc_id long, text string, lang string, source string, n_chars long, toxicity string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_pipeline_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in found]
    assert set(docs.columns) | {"token_ids"} == set(found[0].asDict())
    assert not [i for i in ids if i < 400 and i % 4 == 0] and len([i for i in ids if i < 400]) == 300
    assert 1001 in ids and 1002 not in ids and 1003 not in ids
    assert {1004, 1005, 1006, 1007} <= set(ids) and all(r.toxicity == "kept" for r in found)
    text = next(r for r in found if r.doc_id == 1004)
    assert "example.org" not in text.text and "1234567" not in text.text and text.n_chars == len(text.text)
    assert next(r.token_ids for r in found if r.doc_id == 1005) is None


def test_held_out_documents_and_decisions(spark, folder):
    found = jobs.toxic_documents(spark, folder).collect()
    assert len(found) == 408
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5)
        if r.doc_id < 400:
            assert r.predicted == (r.doc_id % 4 == 0)
    assert {(r.doc_id, r.lang_pred) for r in jobs.document_languages(spark, folder).collect()} >= {(1, "en"), (1005, "und"), (1006, "und")}
    likely = {r.doc_id: r for r in jobs.document_likelihoods(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 7 == 2) for i, r in likely.items())
    assert likely[1005].n_tokens == 1 and likely[1001].n_tokens == 81


def test_personal_data_digest(spark, folder):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    mail, phone = (PRIVATE.index(x) for x in ("jo.doe", "+49"))
    spans = f"email:{mail}:{mail + 18},phone:{phone}:{phone + 14}"
    assert (found[1004].n_email, found[1004].n_phone, found[1004].n_ip) == (1, 1, 0)
    assert found[1004].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[1005].base_sha256 == hashlib.sha256(b"").hexdigest() and found[1005].spans == ""


def test_near_duplicates_and_leaks(spark, folder):
    near = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert near[1002].component_id == 1001 and near[1001].kept and not near[1002].kept and near[1005].n_shingles == 0
    assert {r.doc_id for r in jobs.contaminated_documents(spark, folder).select("doc_id").collect()} == {1003}
