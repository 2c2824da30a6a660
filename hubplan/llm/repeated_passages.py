"""Passages that repeat across documents, found by MinHash banding of short paragraphs.

Copied passages begin and end inside lines, so every run of PARAGRAPH_WORDS words is a paragraph. Its band
is the smallest hash among its runs of BAND_WORDS words. Neighbouring paragraphs mostly share that run,
so it is posted once for all of them. The lengths are tuned for recall: any PARAGRAPH_WORDS words in a row
that two texts share give a common band. A changed word leaves such a row in nearly every passage of 40
or more words that is still 75 % alike.

* join: each band is joined with the first document that holds it, so a passage costs as many rows as it
  has copies, however common it is. Other documents lose nothing by that: the words of a band are the same
  in all of them, and the bands of a shared row leave no word between them;
* extend: bands that overlap at one shift form a run of equal words, which is extended word by word, and
  past a few changed words to the next equal ones;
* verify: runs with few changed words between them form one passage if their sets of five-word shingles
  are similar enough, and count singly if not;
* cluster: passages that are connected by copies, edited ones included, form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import SHINGLE_WORDS, Words, mix, slices
from hubplan.operators.spatial import connected_components
from hubplan.session import reliable, ship_package

BAND_WORDS = 12
PARAGRAPH_WORDS = 23
#: Bands that begin in one paragraph, and so the furthest that neighbouring bands of a text are apart.
_BANDS = PARAGRAPH_WORDS - BAND_WORDS + 1
#: Words looked at beyond each end of a run.
REACH_WORDS = 29
#: Runs of equal words this many words apart or less, in both texts, are compared as one edited passage.
EDITED_WORDS = 8

_FACTORS = mix(np.arange(401, 401 + BAND_WORDS, dtype=np.uint64)) | np.uint64(1)


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75,
                      least_words: int = 30) -> DataFrame:
    """(id, start, end, first_id): passages that earlier documents hold too, by bytes of the UTF-8 text.

    Earlier means a smaller id. A passage has least_words words or more; parts of it may come from
    different documents. first_id is the smallest id among the documents connected with it by copies.
    Repeats within one document are left alone, as are shorter and null texts and rows without an id.
    Rows that repeat an id count as one document. Other columns are not read.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    pieces = _pieces(_extended(texts, _runs(texts)), similarity)
    # parts from different documents make one passage if they touch
    by_start = Window.partitionBy("id").orderBy("start", "end")
    begins = F.coalesce(F.col("start") > _furthest("end", by_start), F.lit(True))
    passage = Window.partitionBy("id", "passage")
    pieces = reliable(pieces.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(by_start)).withColumn(
        "from", F.min("start").over(passage)).withColumn("to", F.max("end").over(passage)).filter(F.col("to") - F.col("from") >= least_words))
    passages = pieces.groupBy("id", "from").agg(F.min("first_byte").alias("start"), F.max("last_byte").alias("end"))
    return passages.join(_clusters(pieces), ["id", "from"]).select(F.col("id").alias(id_col), "start", "end", "first_id")


def _furthest(column: str, window) -> Column:
    return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _runs(texts: DataFrame) -> DataFrame:
    """(id, first_id, shift, from, to, opens, closes): words from..to of a text that an earlier one has `shift` words before.

    opens and closes tell whether no other run of the text covers or touches the words before and after.
    """
    posted = texts.mapInArrow(_post, "band long, id long, place int")
    # stored, so that the join deals out both sides anew and Spark can split a band with very many copies
    first = reliable(posted.groupBy("band").agg(F.min("id").alias("first_id"), F.min_by("place", "id").alias("first_place"),
                                                F.max("id").alias("last")).filter("first_id < last").drop("last"))
    copied = posted.join(first, "band").filter("id > first_id").select("id", "first_id", "place", (F.col("place") - F.col("first_place")).alias("shift"))
    key = ["id", "first_id", "shift"]
    by_place = Window.partitionBy(*key).orderBy("place")
    begins = F.coalesce(F.col("place") - F.lag("place").over(by_place) > BAND_WORDS, F.lit(True))
    runs = copied.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_place)).groupBy(*key, "run").agg(
        F.min("place").alias("from"), (F.max("place") + BAND_WORDS).alias("to")).drop("run")
    by_start = Window.partitionBy("id").orderBy("from", "to", "first_id", "shift")
    opens = F.coalesce(F.col("from") > _furthest("to", by_start), F.lit(True))
    stretch = Window.partitionBy("id", "stretch")
    return reliable(runs.withColumn("opens", opens).withColumn("stretch", F.sum(F.col("opens").cast("int")).over(by_start)).withColumn(
        "closes", F.col("to") == F.max("to").over(stretch)).drop("stretch"))


def _extended(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs with all equal words before and after them, the next equal words beyond changed ones, and their bytes.

    Only ends that no other run touches are extended; other ends have no bytes.
    """
    key = ["id", "first_id", "shift", "from", "to"]
    # an end is a place between two words and a direction: twice the place, plus 1 to look ahead
    ends = runs.select(*key, F.explode(F.array_compact(F.array(
        F.when(F.col("opens"), F.col("from") * 2), F.when(F.col("closes"), F.col("to") * 2 + 1)))).alias("end")).withColumn("first_end", F.col("end") - 2 * F.col("shift"))
    wanted = ends.select("id", "end").unionByName(ends.select(F.col("first_id").alias("id"), F.col("first_end").alias("end")))
    wanted = wanted.groupBy("id").agg(F.collect_set("end").alias("ends"))  # no more than a text has
    around = reliable(texts.join(wanted, "id").mapInArrow(_around, "id long, end int, words array<int>, bytes array<int>").dropDuplicates(["id", "end"]))
    theirs = around.select(F.col("id").alias("first_id"), F.col("end").alias("first_end"), F.col("words").alias("theirs"))
    ahead = F.col("end") % 2 == 1
    found = ends.join(around, ["id", "end"]).join(theirs, ["first_id", "first_end"]).select(
        *key, ahead.alias("ahead"), "bytes", F.zip_with("words", "theirs", lambda a, b: a.eqNullSafe(b)).alias("equal"))
    found = found.withColumn("more", _leading(F.col("equal"), True)).withColumn("rest", F.slice("equal", F.col("more") + 1, REACH_WORDS))
    found = found.withColumn("changed", _leading(F.col("rest"), False)).withColumn(
        "next", _leading(F.slice("rest", F.col("changed") + 1, REACH_WORDS), True))
    near, far = F.col("more") + F.col("changed"), F.col("more") + F.col("changed") + F.col("next")
    part = lambda *columns: F.struct(*[c.alias(n) for c, n in zip(columns, ("start", "end", "first_byte", "last_byte"), strict=True)])
    beyond = F.when((F.col("next") >= SHINGLE_WORDS) & (F.col("changed") <= EDITED_WORDS), F.when(
        F.col("ahead"), part(F.col("to") + near, F.col("to") + far, F.get("bytes", near), F.get("bytes", far))).otherwise(
        part(F.col("from") - far, F.col("from") - near, F.get("bytes", far), F.get("bytes", near))))
    at = lambda side, value: F.max(F.when(F.col("ahead") == side, value))
    byte = F.get("bytes", F.col("more"))
    further = lambda side: F.coalesce(at(side, F.col("more")), F.lit(0))
    run = part(F.col("from") - further(False), F.col("to") + further(True), at(False, byte), at(True, byte))
    extended = found.groupBy(*key).agg(F.array_compact(F.array(run, at(False, beyond), at(True, beyond))).alias("parts")).select(
        "id", "first_id", "shift", F.inline("parts"))
    inner = runs.filter("NOT opens AND NOT closes").select("id", "first_id", "shift", F.col("from").alias("start"), F.col("to").alias("end"))
    return extended.unionByName(inner, allowMissingColumns=True)


def _leading(flags: Column, value: bool) -> Column:
    """How many flags at the beginning of an array have this value."""
    other = F.array_position(flags, not value)
    return F.when(other > 0, other - 1).otherwise(F.size(flags)).cast("int")


def _pieces(runs: DataFrame, similarity: float) -> DataFrame:
    """Runs of one pair of documents, joined over edited words where the whole stays similar."""
    by_start = Window.partitionBy("id", "first_id").orderBy("start", "end", "shift")
    before = _furthest("end", by_start)
    begins = F.coalesce((F.col("start") - before > EDITED_WORDS) | (F.abs(F.col("shift") - F.lag("shift").over(by_start)) > EDITED_WORDS), F.lit(True))
    rest = SHINGLE_WORDS - 1
    new = F.greatest(F.lit(0), F.col("end") - rest - F.when(F.col("begins") == 1, F.col("start")).otherwise(F.greatest("start", F.col("before") - rest)))
    chain = Window.partitionBy("id", "first_id", "chain")
    size = lambda start, end: F.max(end).over(chain) - F.min(start).over(chain) - rest
    common = F.sum("new").over(chain)
    both = size(F.col("start"), F.col("end")) + size(F.col("start") - F.col("shift"), F.col("end") - F.col("shift"))
    chained = runs.withColumn("before", before).withColumn("begins", begins.cast("int")).withColumn("new", new).withColumn(
        "chain", F.sum("begins").over(by_start)).withColumn("similar", common >= similarity * (both - common))
    return chained.groupBy("id", "first_id", "chain", F.when(~F.col("similar"), F.struct("start", "shift")).alias("single")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_byte").alias("first_byte"), F.max("last_byte").alias("last_byte"),
        F.min(F.col("start") - F.col("shift")).alias("first_start"), F.max(F.col("end") - F.col("shift")).alias("first_end")).drop("chain", "single")


def _clusters(pieces: DataFrame) -> DataFrame:
    """(id, from, first_id): the smallest id in the component of each passage."""
    # where passages of one document overlap, be they copies or what others copy, they are one node
    sides = pieces.select("id", "from", "to").unionByName(pieces.select(
        F.col("first_id").alias("id"), F.col("first_start").alias("from"), F.col("first_end").alias("to")))
    by_start = Window.partitionBy("id").orderBy("from")
    places = sides.groupBy("id", "from").agg(F.max("to").alias("to")).withColumn("before", _furthest("to", by_start))
    begins = F.when(F.col("before").isNull() | (F.col("from") >= F.col("before")), F.col("from"))
    nodes = reliable(places.select("id", "from", F.struct("id", F.max(begins).over(by_start).alias("at")).alias("node")))
    theirs = nodes.select(F.col("id").alias("first_id"), F.col("from").alias("first_start"), F.col("node").alias("id_b"))
    links = pieces.select("id", "from", "first_id", "first_start").distinct().join(nodes.withColumnRenamed("node", "id_a"), ["id", "from"]).join(
        theirs, ["first_id", "first_start"]).select("id_a", "id_b").distinct()
    parts = connected_components(nodes.select(F.col("node").alias("id")), reliable(links)).select(F.col("id").alias("node"), F.col("comp.id").alias("first_id"))
    return nodes.join(parts, "node").select("id", "from", "first_id")


def lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash in every run of `width` neighbours, the last one of equals."""
    if len(hashes) < width:
        return np.unique([len(hashes) - 1 - np.argmin(hashes[::-1])]) if len(hashes) else np.zeros(0, int)
    runs = np.lib.stride_tricks.sliding_window_view(hashes[::-1], width)
    return np.unique(len(hashes) - 1 - np.arange(len(runs)) - np.argmin(runs, axis=1))


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        n = max(0, len(words.hash) - BAND_WORDS + 1)
        bands = np.zeros(n, np.uint64)
        for k in range(BAND_WORDS if n else 0):
            bands += words.hash[k:n + k] * _FACTORS[k]
        bands = mix(bands)
        places = [lowest(bands[a:b - BAND_WORDS + 1], _BANDS) if b - a >= BAND_WORDS else np.zeros(0, int)
                  for a, b in zip(words.row_at[:-1].tolist(), words.row_at[1:].tolist(), strict=True)]
        row, place = np.repeat(np.arange(len(places)), [len(p) for p in places]), np.concatenate(places)
        yield pa.record_batch([pa.array(bands[place + words.row_at[row]].view(np.int64)), batch.column("id").take(pa.array(row)),
                               pa.array(place, pa.int32())], ["band", "id", "place"])


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each end the hashes of the next words in its direction, and the byte reached with 0, 1, 2, ... of them."""
    steps = np.arange(REACH_WORDS + 1)
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        ends = batch.column("ends").flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), batch.column("ends").value_lengths().to_numpy())
        length = np.diff(words.row_at)[row]
        inside = np.where(ends & 1, (ends >> 1 > 0) & (ends >> 1 <= length), ends >> 1 < length)  # else the end is in another text of this id
        ends, row, length = ends[inside], row[inside], length[inside]
        place, ahead = ends >> 1, (ends & 1).astype(bool)
        left = np.minimum(np.where(ahead, length - place, place), REACH_WORDS)
        at = (place + words.row_at[row])[:, None]
        # word k + 1 in this direction, and the word that is last with k of them
        has, reached = steps < left[:, None], steps <= left[:, None]
        following = np.where(ahead[:, None], at + steps, at - 1 - steps)[has]
        last = np.where(ahead[:, None], at - 1 + steps, at - steps)[reached]
        forward = np.repeat(ahead, left + 1)
        byte = np.where(forward, words.end[last], words.start[last]) - np.repeat(words.offsets[row], left + 1)
        lists = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, pa.int32()))
        yield pa.record_batch([batch.column("id").take(pa.array(row)), pa.array(ends, pa.int32()),
                               lists((words.hash[following] >> np.uint64(33)).astype(np.int32), left), lists(byte, left + 1)], ["id", "end", "words", "bytes"])
