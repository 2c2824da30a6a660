"""Spelling variants of words: a bit-sliced position index finds all words one edit apart.

For a list of words, one bitset for each (position, letter) says which of them have that letter there.
Reading a word letter by letter, a few bit operations then update, for all listed words at once, the set
without an error so far and the sets with one replaced, one inserted or one missing letter; the latter
two compare with the letters one place further or back. Sixty-four words share a machine word.

Words one edit apart share their first half or, with the error there, all that follows it. Each word is
therefore listed by its first and its second half, and only lists are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.session import reliable, ship_package, stored

#: Words that are searched together; lists are put together up to this size, longer ones are split.
LISTED = 2048
#: How much more frequent the form of a word must be than the word.
RATIO = 10


def spelling_variants(words: DataFrame, word_col: str = "word", count_col: str = "n", ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for words with their numbers of occurrences.

    Near words differ by one inserted, deleted or replaced character. A word's form is its most frequent
    near word, the first in code-point order of equally frequent ones, if it occurs at least `ratio` times
    as often; root is where following forms ends, the word itself if it has none. Rows that repeat a word
    add up; null or empty words and null counts are left out.
    """
    ship_package(words.sparkSession)
    counted = reliable(words.select(F.col(word_col).alias("word"), F.col(count_col).cast("long").alias("n")).filter("word <> '' AND n IS NOT NULL")
                       .groupBy("word").agg(F.sum("n").alias("n")))
    near = _listed(counted).mapInArrow(_search, "word string, near long, best_n long, best string").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best"))
    formed = F.col("best").isNotNull() & (-F.col("best.n") >= ratio * F.col("n"))
    found = reliable(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, F.col("best.word")).alias("form"), F.when(formed, -F.col("best.n")).alias("form_n")))
    roots = _followed(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _listed(counted: DataFrame) -> DataFrame:
    """(kind, list, side, half, shorter, word, n): the words, dealt out and sorted by list.

    A list has the words of `shorter` characters and of one more that share a half (0 or 1). Lists of the
    same kind can be searched together. One with too many words is split, and each pair of its parts is a
    list of its own kind; side tells the two parts apart and is 0 where all words are compared.
    """
    by_length = counted.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter"))
    halves = by_length.filter("shorter > 0").select("word", "n", "shorter", F.posexplode(F.array(
        F.expr("left(word, shorter div 2)"), F.expr("right(word, shorter - shorter div 2)"))).alias("half", "key"))
    posted = halves.select("word", "n", "shorter", "half", F.xxhash64("half", "shorter", "key").alias("list"))
    long_lists = posted.groupBy("list").count().filter(F.col("count") > 2 * LISTED).select(
        "list", F.ceil(F.col("count") / LISTED).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    split = posted.join(long_lists, "list", "left").withColumn("own", F.pmod(F.xxhash64("word"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))
    pair = F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other"))
    alone, side = F.col("own") == F.col("other"), F.when(F.col("own") < F.col("other"), 1).otherwise(2)
    lists = split.select(
        F.when(parts == 1, F.col("shorter") * 2 + F.col("half")).otherwise(pair).cast("long").alias("kind"), pair.alias("list"),
        F.when(alone, 0).otherwise(side).alias("side"), "half", "shorter", "word", "n")
    return lists.repartition("list").sortWithinPartitions("kind", "list")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _together(batches):
        n, words = table.column("n").to_numpy(), np.array(table.column("word").to_pylist())
        order = np.lexsort((words, -n))  # so the first near word is the form
        n, words = n[order], words[order]
        near, best = near_words(words, table.column("shorter")[0].as_py(), table.column("half")[0].as_py() == 0, table.column("side").to_numpy()[order])
        hit = np.flatnonzero(near)
        yield pa.record_batch([pa.array(words[hit], pa.string()), pa.array(near[hit]), pa.array(n[best[hit]]), pa.array(words[best[hit]], pa.string())],
                              ["word", "near", "best_n", "best"])


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole lists, as many of the same kind at once as have LISTED words."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        at = 0
        for to in _cuts(held, False):
            yield held.slice(at, to - at)
            at = to
        held = held.slice(at)
    at = 0
    for to in _cuts(held, True) if held is not None else []:
        yield held.slice(at, to - at)
        at = to


def _cuts(table: pa.Table, whole: bool) -> Iterator[int]:
    """Where to cut the table; rows after the last cut wait for more, unless the table is whole."""
    ends, kinds = (np.flatnonzero(np.diff(table.column(c).to_numpy())) + 1 for c in ("list", "kind"))
    if whole:
        ends, kinds = np.append(ends, len(table)), np.append(kinds, len(table))
    at = 0
    while at < len(table):
        kind_end = kinds[kinds > at][:1]
        if not len(kind_end) and len(table) < at + LISTED:
            return
        i = np.searchsorted(ends, at + LISTED, "right")
        to = ends[i - 1] if i and ends[i - 1] > at else ends[i] if i < len(ends) else None
        if to is None:
            return
        at = int(min([to, *kind_end]))
        yield at


def near_words(words: np.ndarray, shorter: int, first_half: bool, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number of near ones among the words, and the first of them.

    All words have `shorter` characters or one more; of two of the longer ones nothing is said. Pairs that
    share their first half count if first_half is true, the others if not. Words of side 1 are compared
    with those of side 2 alone.
    """
    lengths = np.char.str_len(words)
    letters = np.zeros((len(words), shorter + 2), np.uint32)
    letters[:, :shorter + 1] = words.astype(f"U{shorter + 1}").view(np.uint32).reshape(len(words), -1)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    width = -(-len(words) // 64)
    have = np.zeros((shorter + 2, len(alphabet), width * 8), np.uint8)
    for p in range(shorter + 1):
        packed = np.packbits(codes[:, p] == np.arange(len(alphabet))[:, None], axis=1, bitorder="little")
        have[p, :, :packed.shape[1]] = packed
    have = have.view(np.uint64)

    def bits(chosen: np.ndarray) -> np.ndarray:
        row = np.zeros(width * 8, np.uint8)
        packed = np.packbits(chosen, bitorder="little")
        row[:len(packed)] = packed
        return row.view(np.uint64)

    near, best = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    short, long = bits(lengths == shorter), bits(lengths == shorter + 1)
    others = np.array([bits(np.ones(len(words), bool)), bits(side == 2), bits(side == 1)])
    for length in (shorter, shorter + 1):
        asked = np.flatnonzero(lengths == length)
        if not len(asked):
            continue
        none = np.full((len(asked), width), ~np.uint64(0))  # words without an error so far
        replaced, inserted, missing = (np.zeros_like(none) for _ in range(3))
        half = none
        for i in range(length):
            letter = codes[asked, i]
            same = have[i, letter]
            if length == shorter:
                replaced = (replaced & same) | (none & ~same)
                inserted = (inserted | none) & have[i + 1, letter]
            else:
                missing = (missing & have[i - 1, letter] if i else missing) | none
            none = none & same
            if i + 1 == shorter // 2:
                half = none
        found = (replaced & short) | ((inserted | none) & long) if length == shorter else missing & short
        found &= (half if first_half else ~half) & others[side[asked]]
        near[asked] = np.bitwise_count(found).sum(axis=1)
        word = np.argmax(found != 0, axis=1)
        value = found[np.arange(len(asked)), word]
        best[asked] = word * 64 + np.bitwise_count((value & (~value + np.uint64(1))) - np.uint64(1))
    best[near == 0] = 0
    return near, best


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root): forms followed to the last, twice as far in each round. Forms are ever more frequent, so there is a last one."""
    to = stored(forms)
    while True:
        further = to.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = stored(to.join(further, "root", "left"))
        to = found.select("word", F.coalesce("further", "root").alias("root"))
        if found.filter("further IS NOT NULL").isEmpty():
            return to
