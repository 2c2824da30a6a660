import itertools
import random

import numpy as np

from hubplan.llm.languages import code_lengths, detect_languages, fit_languages, language_model

#: Syllables of two languages made up for the tests.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "se", "ña"], "bb": ["sch", "ung", "der", "ein", "üb", "to"]}


def sentence(rng, language, words=12):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def made_up_runs():
    """Runs of four bytes of two languages, as numbers, with how often each occurs."""
    rng = np.random.default_rng(1)
    language, letters = np.repeat([0, 1], 300), rng.choice([97, 98, 99, 206, 177], (600, 4))
    letters[language == 1] += 3
    found, n = np.unique(language << 32 | letters @ [1 << 24, 1 << 16, 1 << 8, 1], return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, n


def test_chances_of_all_bytes_sum_to_one():
    language, run, n = made_up_runs()
    model = language_model(["aa", "bb"], language, run, n)
    for context in [*np.unique(run >> 8)[::7].tolist(), 0x616161, 0x202061, 0x202020]:
        bits = code_lengths(model, (context << 8 | np.arange(256)).astype(np.uint32))
        assert np.allclose(np.exp2(-bits.astype(float)).sum(axis=0), 1, atol=1e-5)


def test_code_lengths_equal_a_plain_computation():
    language, run, n = made_up_runs()
    model = language_model(["aa", "bb"], language, run, n)

    def chances(i, context, order):
        shorter = chances(i, context & (1 << 8 * max(order - 1, 0)) - 1, order - 1) if order else [1 / 256] * 256
        counts = [0] * 256
        for r, times in zip(run[language == i].tolist(), n[language == i].tolist(), strict=True):
            if r >> 8 & (1 << 8 * order) - 1 == context:
                counts[r & 255] += times
        total, different = sum(counts), sum(c > 0 for c in counts)
        unseen = sum(p for p, c in zip(shorter, counts, strict=True) if not c)
        return [c / (total + different) if c else different / (total + different) * p / unseen for p, c in zip(shorter, counts, strict=True)] if total else shorter

    for context, i in itertools.product([*(run[::40] >> 8).tolist(), 0x616161, 0x202061], (0, 1)):
        bits = code_lengths(model, (context << 8 | np.arange(256)).astype(np.uint32))[:, i]
        assert np.allclose(np.exp2(-bits.astype(float)), chances(i, context, 3), rtol=1e-4)


def test_scripts_with_few_labelled_texts(spark):
    """Two made-up languages in Cyrillic letters beside much text that has most ASCII characters."""
    rng = random.Random(5)
    text = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(12))
    large, small = [chr(c) for c in range(33, 127)], {"cc": ["до", "ми", "ле"], "dd": ["ку", "са", "ны"]}
    rows = [(i, text(large), "aa") for i in range(1000)] + [(1000 + i, text(small[l]), l) for i in range(20) for l in small]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(small[l]), l) for i, l in enumerate(["cc", "dd"] * 20)]
    found = detect_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, l := rng.choice(["aa", "bb"])), l) for i in range(600)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "kato", None)], "doc_id long, text string, lang string")
    model = fit_languages(frame.filter("doc_id < 500 OR doc_id >= 900"))
    assert model.languages == ["aa", "bb"]
    odd = [(1000, None), (1001, ""), (1002, "12 !? 34"), (1003, "É"), (1004, sentence(rng, "bb", 60_000)), (1005, "日本")]
    texts = spark.createDataFrame([(i, t, 0) for i, t in [*[(r[0], r[1]) for r in rows[500:]], *odd]], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in detect_languages(texts, model).collect()}
    assert sum(found[i].lang_pred != l for i, _, l in rows[500:]) <= 2
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (1000, 1001, 1002))
    assert found[1003].lang_pred in model.languages and found[1005].lang_pred in model.languages and found[1004].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_learnt(spark):
    texts = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in detect_languages(texts, fit_languages(texts)).collect()] == [("und", 0.0)]
