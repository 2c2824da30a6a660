"""Benchmark items in training documents, word for word or re-used with other numbers, names and units.

Two kinds of windows of a few words are looked up. Plain windows hold the lower-cased words without
punctuation; a document holds an item if it has enough of them. An item shorter than a window counts as
one window, so it is found wherever its words stand side by side.

For changed copies, texts become templates: a number, a unit after a number and a capitalised word
inside a sentence turn into typed placeholders. Windows of mostly placeholders would fit anything and
are left out, unless they hold a formula: then the signs between the words count as well, and nearly all
of the item must be there. Lists of nothing but names or plain numbers are found word for word only.
A document holds an item if it has enough of the item's template windows in the item's
order, and if the slots agree: where the item repeats a value, the document repeats one too, and
different values stay different.

Enough is a share of the item, whose parts may stand apart, or one long passage of it. The share is
taken from the words that the windows cover, so that a changed or inserted word costs no more than
itself and not all windows around it.

Documents are read once and not shuffled. The benchmark is sent to the tasks in parts of a bounded
size; a larger benchmark means more parts, each with its own pass over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import PUNCTUATION, Words, mix, slices
from hubplan.session import ship_package

WINDOW_WORDS = 8
#: Share of an item that a document must hold.
SHARE = 0.5
#: Words of a passage that is reported however little of the item it is.
PASSAGE_WORDS = 50
#: Benchmark text in one part; a task needs about 40 bytes of memory for each character.
PART_CHARS = 8_000_000
#: Share of a formula item that a document must hold, and the fewest windows that tell such an item from others.
FORMULA_SHARE = 0.9
FORMULA_WINDOWS = 5
UNITS = ("mm cm m km in ft yd mi miles mile metres meters metre meter kilometres kilometers feet inches mg g kg t lb lbs oz "
         "grams gram kilograms pounds tons ml cl l litres liters gallons s sec seconds second min minutes minute h hr hours "
         "hour days day weeks week months month years year percent usd eur gbp dollars dollar euros euro pounds cents "
         "mph kmh degrees celsius fahrenheit watts volts kw mw hz khz mhz ghz kb mb gb tb").split()

_NUMBER, _UNIT, _NAME = mix(np.arange(1001, 1004, dtype=np.uint64))
_UNIT_HASHES = np.sort(Words(pa.array(UNITS)).hash)
_STOPS = np.isin(np.arange(256), [10, 33, 46, 58, 63])
_JOINS = np.isin(np.arange(256), [44, 46])
_SIGNS = np.isin(np.arange(256), list(b"+-*/=<>^"))
_RELATIONS = list(b"=<>")
_FACTORS = mix(np.arange(2001, 2001 + WINDOW_WORDS, dtype=np.uint64)) | np.uint64(1)


def _lower(column: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(column)
    except pa.ArrowInvalid:  # bytes that are not UTF-8
        return pa.array([t if t is None else t.decode("utf-8", "replace").lower() for t in column.cast(pa.large_binary()).to_pylist()], pa.large_string())


def _windows(words: np.ndarray, row_at: np.ndarray, length: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window that begins at each word, and whether it lies within one text."""
    n = max(0, len(words) - length + 1)
    found = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        found += words[k:n + k] * _FACTORS[k]
    row_end = np.repeat(row_at[1:], np.diff(row_at))[:n]
    return mix(found), np.arange(n) + length <= row_end


class Templates:
    """Template words of the texts of a column; value has the hashes of the words themselves.

    plain has the hashes of all words, plain_at[i]:plain_at[i + 1] for row i. A number such as 1,000
    is two plain words, but one template word. sign has the last sign of a formula before each template
    word, if signs are asked for.
    """

    def __init__(self, column: pa.Array, signs: bool = False):
        words = Words(column, PUNCTUATION)
        # lower-casing keeps the number of words
        plain = Words(_lower(column), PUNCTUATION).hash if (words.data > 127).any() else words.hash
        first = np.zeros(len(words.start) + 1, bool)
        first[words.row_at[:-1]] = True
        first = first[:-1]
        head = words.data[words.start]
        second = words.data[np.minimum(words.start + 1, len(words.data) - 1)]
        number = (head >= 48) & (head <= 57)
        gap = np.append(0, words.start[1:] - words.end[:-1])[:len(words.start)]
        between = words.data[np.maximum(words.start, 1) - 1]
        # 1,000 and 2.5 are one number each
        part = number & np.append(False, number[:-1])[:len(number)] & (gap == 1) & _JOINS[between] & ~first
        stops = np.concatenate(([0], np.cumsum(_STOPS[words.data])))
        opens = first.copy()
        opens[1:] |= stops[words.start[1:]] > stops[words.end[:-1]]
        upper = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (second >= 0x80) & (second <= 0x9E))
        template = np.where(upper & ~opens, _NAME, plain)
        after_number = np.append(False, number[:-1])[:len(number)] & ~first
        near = np.minimum(np.searchsorted(_UNIT_HASHES, plain), len(_UNIT_HASHES) - 1)
        template = np.where(after_number & (_UNIT_HASHES[near] == plain), _UNIT, template)
        template = np.where(number, _NUMBER, template)
        stay = ~part
        self.template, self.value = template[stay], plain[stay]
        self.row_at = np.concatenate(([0], np.cumsum(stay)))[words.row_at]
        self.plain, self.plain_at = plain, words.row_at
        self.is_slot = np.isin(self.template, [_NUMBER, _UNIT, _NAME])
        self.sign = np.zeros(len(self.template), np.uint8)
        if signs and len(stay):
            last = np.maximum.accumulate(np.where(_SIGNS[words.data], np.arange(len(words.data)), -1))[np.maximum(words.start, 1) - 1]
            self.sign = np.where(~first & (last >= np.append(0, words.end[:-1])), words.data[last], 0)[stay]

    @classmethod
    def joined(cls, texts: list[str], signs: bool) -> Templates:
        """Templates of many texts, made from a slice at a time to need less memory."""
        parts = [cls(b.column(0), signs) for b in slices([pa.record_batch([pa.array(texts, pa.string())], ["text"])], "text")]
        all_of = cls(pa.array([], pa.string()))
        for name in ("template", "value", "plain", "is_slot", "sign"):
            setattr(all_of, name, np.concatenate([getattr(all_of, name), *[getattr(p, name) for p in parts]]))
        for name in ("row_at", "plain_at"):
            sizes = [np.diff(getattr(p, name)) for p in parts]
            setattr(all_of, name, np.concatenate([[0], *sizes]).cumsum())
        return all_of

    def slots(self) -> np.ndarray:
        """Number of slots in the window that begins at each word."""
        slots = np.concatenate(([0], np.cumsum(self.is_slot)))
        return slots[WINDOW_WORDS:] - slots[:-WINDOW_WORDS]

    def formulas(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window that begins at each word, signs included, and whether it is mostly slots in two equations or more."""
        found, inside = _windows(mix(self.template + self.sign.astype(np.uint64)), self.row_at)
        relations = np.concatenate(([0], np.cumsum(np.isin(self.sign, _RELATIONS))))
        return found, inside & (self.slots() > WINDOW_WORDS // 2) & (relations[WINDOW_WORDS:] - relations[:-WINDOW_WORDS] >= 2) if len(found) else inside

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window that begins at each word, and whether it lies within one text and is half words or more."""
        found, inside = _windows(self.template, self.row_at)
        return found, inside & (self.slots() <= WINDOW_WORDS // 2) if len(found) else inside


class Index:
    """Places of windows by their hashes: those of keys[k] are at[first[k]:first[k + 1]]."""

    def __init__(self, found: np.ndarray, chosen: np.ndarray):
        at = np.flatnonzero(chosen)
        self.at = at[np.argsort(found[at], kind="stable")]
        self.keys, first = np.unique(found[self.at], return_index=True)
        self.first = np.append(first, len(at))
        # most windows of a text are in no item, which their lowest bits tell
        size = 1 << max(16, len(at).bit_length() + 4)
        self.low_bits, self.maybe = np.uint64(size - 1), np.zeros(size, bool)
        self.maybe[self.keys & self.low_bits] = True

    def find(self, found: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the chosen windows have a key, and the number of that key."""
        place = np.flatnonzero(chosen & self.maybe[found & self.low_bits])
        key = np.searchsorted(self.keys, found[place])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == found[place]
        return place[same], key[same]

    def places(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the keys given, and for each the position of its key among them."""
        times = self.first[key + 1] - self.first[key]
        which = np.repeat(np.arange(len(key)), times)
        return self.at[np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(len(which))], which


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", share: float = SHARE) -> DataFrame:
    """(id, item_id, share, changed): documents that hold a benchmark item or PASSAGE_WORDS words of it in
    a row, the share of it found, and how many of its slots have another value in the document.

    The share is that of the item's windows if the words found stood in one run.

    An item of fewer than WINDOW_WORDS words must be there as a whole, word for word; an item of one
    word is therefore held by every document with that word. Null texts and texts without words match
    nothing. Repeated rows give equal rows of the result once.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    parts = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PART_CHARS) or 1
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item long, share double, changed long"

    def part_leaks(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toPandas()  # about PART_CHARS of text
        shared = spark.sparkContext.broadcast((rows["item"].to_numpy(np.int64), rows["text"].tolist()))
        return texts.mapInArrow(lambda batches: _search(batches, *shared.value, share), schema)

    found = reduce(DataFrame.unionByName, [part_leaks(p) for p in range(parts)])
    return found.distinct().select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "changed")


class Reused:
    """Items by one kind of template windows, to find copies with other values."""

    def __init__(self, items: Templates, found: np.ndarray, chosen: np.ndarray, share: float, passage: float, least: int = 1):
        self.items, self.found, self.share, self.passage = items, found, share, passage
        n_items = len(items.row_at) - 1
        owner = np.repeat(np.arange(n_items), np.diff(items.row_at))
        at = np.flatnonzero(chosen)
        self.total = np.zeros(n_items, int)
        with_windows, windows, _ = _covered(owner[at], at)
        self.total[with_windows] = windows
        # an item without slots has no values to change: its plain words tell all
        slots = np.bincount(owner[items.is_slot], minlength=n_items)
        self.chosen = chosen & ((slots > 0) & (self.total >= least))[owner[:len(chosen)]]
        self.index, self.owner = Index(found, self.chosen), owner

    def search(self, texts: Templates, found: np.ndarray, chosen: np.ndarray, best: dict[int, tuple[float, int]]) -> None:
        """Add to best the copies of items, by text and item (text * items + item)."""
        n_items = len(self.total)
        place, key = self.index.find(found, chosen)
        row = np.searchsorted(texts.row_at, place, "right") - 1
        # pairs of text and item with enough distinct windows, then window by window
        row_key = np.unique(row * len(self.index.keys) + key)
        of_item, which = self.index.places(row_key % max(1, len(self.index.keys)))
        pairs, windows, passage = _covered(row_key[which] // max(1, len(self.index.keys)) * n_items + self.owner[of_item], of_item)
        for p in pairs[(windows >= self.share * self.total[pairs % n_items]) | (passage >= self.passage)].tolist():
            r, item = divmod(p, n_items)
            of_item = np.arange(self.items.row_at[item], min(self.items.row_at[item + 1], len(self.found)))
            of_item = of_item[self.chosen[of_item]]
            own = place[np.searchsorted(row, r):np.searchsorted(row, r, "right")]
            own = own[np.isin(found[own], self.found[of_item])]
            own = _without_middles(own, found, texts, len(of_item) + 3 * WINDOW_WORDS)
            good, changed = _consistent(texts, self.items, *_equal(own, found[own], of_item, self.found[of_item]))
            _, windows, passage = _covered(np.zeros(len(good), int), good)
            held = float(windows.sum() / self.total[item])
            if held >= self.share or passage.max(initial=0) >= self.passage:
                best[p] = max(best.get(p, (0, 0)), (held, -changed))


def _equal(left: np.ndarray, left_keys: np.ndarray, right: np.ndarray, right_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of left and right with equal keys."""
    order = np.argsort(right_keys, kind="stable")
    begin, end = (np.searchsorted(right_keys[order], left_keys, side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(left)), end - begin)
    skip = np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin)
    return left[which], right[order[skip + np.arange(len(which))]]


def _without_middles(place: np.ndarray, found: np.ndarray, texts: Templates, margin: int) -> np.ndarray:
    """The windows at the places given, but for those deep within stretches that repeat a few words without slots.

    Whatever matches there matches as well near the ends of the stretch, which are kept.
    """
    repeats = np.zeros(len(place), bool)
    for step in range(1, WINDOW_WORDS + 1):
        repeats |= (place >= step) & (found[np.maximum(place - step, 0)] == found[place])
    at = np.flatnonzero(repeats & (texts.slots()[place] == 0))
    if not len(at):
        return place
    begins = np.append(True, np.diff(place[at]) > 1)
    run = np.cumsum(begins) - 1
    first = place[at][begins]
    last = place[at][np.append(begins[1:], True)]
    keep = np.ones(len(place), bool)
    keep[at] = (place[at] - first[run] < margin) | (last[run] - place[at] < margin)
    return place[keep]


def _search(batches: Iterator[pa.RecordBatch], item_ids: np.ndarray, item_texts: list[str], share: float) -> Iterator[pa.RecordBatch]:
    items = Templates.joined(item_texts, signs=True)
    templates = Reused(items, *items.windows(), share, PASSAGE_WORDS)
    formulas = Reused(items, *items.formulas(), max(share, FORMULA_SHARE), math.inf, FORMULA_WINDOWS)
    by_words = _plain_indexes(items)
    for batch in slices(batches, "text"):
        texts = Templates(batch.column("text"), signs=len(formulas.index.keys) > 0)
        best = _plain_copies(texts, items, by_words, share)
        templates.search(texts, *texts.windows(), best)
        if len(formulas.index.keys):
            formulas.search(texts, *texts.formulas(), best)
        rows = [(batch.column("id")[p // len(item_ids)].as_py(), int(item_ids[p % len(item_ids)]), held, -kept) for p, (held, kept) in best.items()]
        ids, which, shares, changed = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(which, pa.int64()), pa.array(shares, pa.float64()),
                               pa.array(changed, pa.int64())], ["id", "item", "share", "changed"])


def _covered(pair: np.ndarray, place: np.ndarray, length: int = WINDOW_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct pair, the windows that its covered words would make in one run, and the words of its longest run."""
    order = np.lexsort((place, pair))
    pair, place = pair[order], place[order]
    fresh = np.append(True, (np.diff(pair) != 0) | (np.diff(place) != 0))[:len(pair)]
    pair, place = pair[fresh], place[fresh]
    if not len(pair):
        return pair, pair, pair
    first = np.append(True, np.diff(pair) != 0)
    step = np.where(first, length, np.minimum(np.append(0, np.diff(place)), length))
    at = np.flatnonzero(first)
    runs = np.flatnonzero(first | (step > 1))
    longest = np.maximum.reduceat(np.diff(np.append(runs, len(pair))), np.searchsorted(runs, at))
    return pair[at], np.add.reduceat(step, at) - length + 1, longest + length - 1


def _plain_indexes(items: Templates) -> dict[int, Index]:
    """Plain windows of the items by length: WINDOW_WORDS, or all words of a shorter item."""
    length = np.minimum(np.diff(items.plain_at), WINDOW_WORDS)
    of_word = np.repeat(length, np.diff(items.plain_at))
    indexes = {}
    for n in np.unique(length[length > 0]).tolist():
        found, inside = _windows(items.plain, items.plain_at, n)
        indexes[n] = Index(found, inside & (of_word[:len(found)] == n))
    return indexes


def _plain_copies(texts: Templates, items: Templates, indexes: dict[int, Index], share: float) -> dict[int, tuple[float, int]]:
    """Share of the item found in plain words, and no changed slot, by text and item (text * items + item) that have enough."""
    n_items = len(items.plain_at) - 1
    total = np.maximum(np.diff(items.plain_at) - WINDOW_WORDS + 1, 1)
    best = {}
    for length, index in indexes.items():
        place, key = index.find(*_windows(texts.plain, texts.plain_at, length))
        row_key, times = np.unique((np.searchsorted(texts.plain_at, place, "right") - 1) * len(index.keys) + key, return_counts=True)
        row, key = np.divmod(row_key, max(1, len(index.keys)))
        of_item, which = index.places(key)
        pair = row[which] * n_items + np.searchsorted(items.plain_at, of_item, "right") - 1
        # a window that an item repeats counts as often as the text has it
        begins = np.append(True, (np.diff(which) != 0) | (np.diff(pair) != 0))[:len(pair)]
        repeat = np.arange(len(pair)) - np.maximum.accumulate(np.where(begins, np.arange(len(pair)), 0))
        there = repeat < times[which]
        pair, windows, passage = _covered(pair[there], of_item[there], length)
        held = windows / total[pair % n_items]
        enough = (held >= share) | (passage >= PASSAGE_WORDS)
        best |= {p: (h, 0) for p, h in zip(pair[enough].tolist(), held[enough].tolist(), strict=True)}
    return best


def _consistent(texts: Templates, items: Templates, place: np.ndarray, of_item: np.ndarray) -> tuple[np.ndarray, int]:
    """Windows of one copy of the item whose slots agree, and the slots with another value there.

    A copy may have words put in or left out. Its main part is the most windows whose shift differs
    little from a typical one; parts before and after it, in the item's order, are added if their slots
    agree with it.
    """
    shift, with_slots = place - of_item, items.slots() > 0

    def agreeing(own: np.ndarray, theirs: dict, ours: dict, changed: set) -> list[int]:
        slotted = with_slots[of_item[own]]
        good = own[~slotted].tolist()
        own = own[slotted]
        for i, p, q in zip(own.tolist(), place[own].tolist(), of_item[own].tolist(), strict=True):
            slots = [(int(items.value[q + k]), int(texts.value[p + k]), q + k) for k in range(WINDOW_WORDS) if items.is_slot[q + k]]
            if all(theirs.get(a, b) == b and ours.get(b, a) == a for a, b, _ in slots):
                for a, b, where in slots:
                    theirs[a], ours[b] = b, a
                    if a != b:
                        changed.add(where)
                good.append(i)
        return good

    main, held, values = [], 0, ({}, {}, set())
    order = np.argsort(shift, kind="stable")
    nearby = np.unique(shift)
    begin = np.searchsorted(shift[order], nearby - WINDOW_WORDS)
    end = np.searchsorted(shift[order], nearby + WINDOW_WORDS, "right")
    most = np.array([len(np.unique(of_item[order[a:b]])) for a, b in zip(begin, end, strict=True)], int)
    for k in np.argsort(-most, kind="stable").tolist():
        if most[k] <= held:
            break
        found = ({}, {}, set())
        good = agreeing(np.sort(order[begin[k]:end[k]]), *found)
        if (n := len(np.unique(of_item[good]))) > held:
            main, held, values = good, n, found
    if not main:
        return of_item[:0], 0
    before = (place < place[main].min()) & (of_item < of_item[main].min())
    after = (place > place[main].max()) & (of_item > of_item[main].max())
    rest = np.flatnonzero(before | after)
    _, which, windows = np.unique(shift[rest], return_inverse=True, return_counts=True)
    good = main + agreeing(rest[np.lexsort((place[rest], which, -windows[which]))], *values)
    return np.unique(of_item[good]), len(values[2])
