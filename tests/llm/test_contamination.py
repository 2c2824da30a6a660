import time

import numpy as np
import pyarrow as pa

from hubplan.llm.contamination import _search, benchmark_leaks

ITEM = ("Maria has 12 apples and gives 5 km of rope to Peter before she walks home to her old house. "
        "How many apples does Maria have after she gives 12 of them to the good teacher?")


def leaks(spark, texts):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, share double")
    items = spark.createDataFrame([(1, ITEM), (2, "found as a whole"), (3, None)], "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in benchmark_leaks(docs, items).collect()}


def test_finds_copies_and_changed_values_but_not_contradicting_ones(spark):
    changed = ITEM.replace("12", "1,730").replace("Maria", "Ann").replace("km", "miles").replace(" 5 ", " 8.5 ")
    contradicting = ITEM.replace("gives 12 of", "gives 31 of").replace("apples does Maria", "apples does Ann")
    texts = [ITEM, "Some words before. " * 50 + changed + " And words after." * 50, contradicting, None, "",
             "It is Found, as a whole!", " ".join(reversed(ITEM.split())), ITEM[:60], "x " * 200_000 + ITEM]
    found = leaks(spark, texts)
    assert {d for d, i in found if i == 1} >= {0, 1, 8} and {d for d, i in found if i == 1} <= {0, 1, 2, 8}
    assert {d for d, i in found if i == 2} == {5}
    assert found[0, 1] == 0 and found[1, 1] > 0


def test_contradicting_slots_are_rejected(spark):
    item = "Take 3 red balls and add 3 blue balls then drop 3 green balls and keep 3 white balls in 3 big bags"
    docs = spark.createDataFrame([(0, item.replace("3", "9")), (1, "Take 1 red balls and add 2 blue balls then drop 4 green "
                                 "balls and keep 5 white balls in 6 big bags")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_leaks(docs, items).collect()] == [0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert benchmark_leaks(none, items).collect() == []
    docs = items.withColumnRenamed("item_id", "doc_id")
    assert benchmark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_word_for_word_copies_of_any_item(spark):
    """Items of numbers, of names, of few words, and copies in lower case."""
    items = ["12 + 30 = 42; 17 + 5 = 22; 1,000 + 2,500 = 3,500; 8 + 9 = 17", "Present were Anna, Boris, Clara, Dmitri, Elena, Farid, Greta, Hugo and Irina.",
             "What is the capital of France?", "Der Lehrer gab dem Schüler Äpfel, Öl und Übungen aus dem Buch der Schule.", "...", "0 " * 500]
    docs = ["Words before. " + t + " Words after." for t in items[:4]] + [t.lower() for t in items[:4]]
    docs += ["What is the capital of Spain? France is", "12 + 30 = 43", "...", "0 " * 100_000, "0 " * 100, "0 " * 40]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.share, r.changed) for r in found} == {(d, d % 4, 1, 0) for d in range(8)} | {(11, 5, 1, 0), (12, 5, 93 / 493, 0)}


def test_parts_of_an_item(spark):
    """Made-up words: a passage of a long item, an item in parts, and one with a word changed, also with other numbers."""
    long, short = [f"w{i}" for i in range(500)], [f"v{i}" for i in range(20)]
    valued = "tom had 31 red hens in the yard behind his house while anna kept 47 white geese by the pond near town".split()
    other = ["58" if w == "31" else "96" if w == "47" else w for w in valued]
    filler = [f"f{i}" for i in range(30)]
    docs = [long[150:350], long[150:190], [*short[:10], *filler, *short[10:]], [*short[:10], "changed", *short[11:]], short[:9],
            [*other[:10], *filler, *other[10:]], [*other[:10], "barn", *other[11:]]]
    found = benchmark_leaks(spark.createDataFrame([(i, " ".join([*filler, *d, *filler])) for i, d in enumerate(docs)], "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((long, short, valued))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1), (3, 1), (5, 2), (6, 2)}
    assert {r.doc_id: r.changed for r in found}[5] == 2


def test_formulas_with_other_numbers(spark):
    """Made-up sums: the same equations with other numbers, with other signs, with fewer repeats, and plain numbers."""
    item = "12 + 30 = 42; 17 + 5 = 22; 1,000 + 2,500 = 3,500; 8 + 9 = 17"
    docs = ["Words before. 11 + 20 = 31; 46 + 7 = 53; 100 + 205 = 305; 22 + 24 = 46. And after.", "11 - 20 = 31; 46 - 7 = 53; 100 - 205 = 305; 22 - 24 = 46",
            "11 + 20 = 31; 46 + 7 = 53; 100 + 205 = 305; 22 + 24 = 47", "11 20 31 46 7 53 100 205 305 22 24 46 " * 3, "1 + 2 = 3; 4 + 5 = 9"]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.share, r.changed) for r in found.collect()] == [(0, 1, 12)]


def test_long_repetitive_texts():
    """One word again and again, with and without a number to change, takes no longer than its length asks for."""
    items = ["so " * 200, "so " * 100 + "take 5 apples from the old tree " + "so " * 100]
    texts = ["so " * 9_000, "so " * 50_000 + "take 7 apples from the old tree " + "so " * 50_000, "take 5 so " * 3_000]
    begin = time.process_time()
    batch = pa.record_batch([pa.array([0, 1, 2]), pa.array(texts)], ["id", "text"])
    found = {(i, k): (s, c) for b in _search(iter([batch]), np.array([0, 1]), items, 0.5) for i, k, s, c in zip(*[col.to_pylist() for col in b.columns])}
    assert time.process_time() - begin < 10
    assert found[0, 0] == found[1, 0] == (1, 0) and found[1, 1] == (1, 1) and not any(i == 2 for i, _ in found)
