"""Log-probability of texts over all their segmentations into pieces, beside a plain word model.

A text is words and an end, drawn one after another with chances learnt from training texts. A word is drawn
whole, as often as it occurs there, or composed of the pieces of a given unigram vocabulary. Its probability
adds up all ways to compose it. A forward recursion over the lattice of pieces gives them in log space: what
reaches a place passes on along every piece that starts there. Any byte is a piece too, so every text has a
probability. As no piece has a space after another character, words can be treated one by one, and each distinct
word of a batch once. A-Z count as a-z, and white space as one space.

Pieces mostly spell words that were never seen, so their chances come from the distinct training words, each
counted once: the best segmentations by the vocabulary's own scores give chances, and those give better ones.

Frequent words, of which there can only be a limited number, are shared with all tasks; the counts of all
others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import Words, slices
from hubplan.llm.pieces import Encoder, Trie, Vocabulary
from hubplan.session import reliable, ship_package

#: A word is frequent if it makes up at least this share of all words, so at most a million words are.
FREQUENT = 1 / (1 << 20)
BATCH_BYTES = 1 << 20
#: Bytes of words whose lattices are held at once; longer words are followed in windows.
LATTICE_BYTES = 1 << 17
LONGEST_PIECE = 1 << 10
#: How often the chances of pieces are learnt from the best segmentations by the chances before.
LEARNING_PASSES = 2


def text_likelihoods(documents: DataFrame, vocabulary: Vocabulary, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for each row; null texts count as empty.

    Tokens are the words of a text and its end. base_score adds up log10((c + 1) / (N + V + 1)) over them,
    with c the occurrences of the token in training rows, N those of all tokens and V the distinct ones;
    n_known counts tokens with c > 0. score is the log10-probability by whole words and all segmentations.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
    counts = reliable(rows.select("text", "train").mapInArrow(_count, "word long, spelled string, n long, c long").groupBy("word", "spelled").agg(
        F.sum("n").alias("n"), F.sum("c").alias("c")))
    of_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1)).first()
    texts = rows.agg(F.count_if("train")).first()[0]
    total, distinct = of_words[1] + texts, of_words[2] + (texts > 0)
    end = (texts + 1) / (total + 2)
    # new words are about as frequent as those seen once
    composed = (of_words[3] + 1) / (of_words[1] + of_words[3] + 1)
    whole_chance = math.log((1 - end) * (1 - composed) / of_words[1]) if of_words[1] else 0.0  # of a word that occurs once
    composed_chance = math.log((1 - end) * composed)
    is_frequent = F.col("n") >= of_words[0] * FREQUENT
    frequent = counts.filter(is_frequent).select("word", "c").toArrow().sort_by("word")
    trie = Trie(vocabulary)
    shared = spark.sparkContext.broadcast((
        frequent.column("word").to_numpy(), frequent.column("c").to_numpy(), trie, *learnt_chances(counts.filter("c > 0"), vocabulary, trie)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, occurrences, trie, chances, byte_chance = shared.value
        for batch in slices(batches, "text", BATCH_BYTES):
            words = Words(batch.column("text"))
            hashes, first, which = np.unique(words.hash.view(np.int64), return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            c = np.where(found, occurrences[at], 0) if len(known) else np.zeros(len(hashes), np.int64)
            lattice = composed_chance + word_chances(words.data, words.start[first], words.end[first], trie, chances, byte_chance)
            whole = np.where(c > 0, whole_chance + np.log(np.maximum(c, 1)), -np.inf)
            row = np.repeat(np.arange(batch.num_rows), np.diff(words.row_at))
            add = lambda values: np.bincount(row, weights=values[which], minlength=batch.num_rows).astype(float)  # without words they are integers
            rare = ~found[which]
            rare_at = np.concatenate(([0], np.cumsum(rare)))[words.row_at]
            rare_words = pa.StructArray.from_arrays([pa.array(hashes[which[rare]]), pa.array(lattice[which[rare]])], ["word", "composed"])
            yield pa.record_batch([
                batch.column("id"), pa.array(np.diff(words.row_at) + 1), pa.array(add(c > 0).astype(np.int64)), pa.array(add(np.log10(c + 1))),
                pa.array(add(np.logaddexp(lattice, whole)) + math.log(end)), pa.ListArray.from_arrays(pa.array(rare_at, pa.int32()), rare_words)],
                ["id", "n_tokens", "known", "base", "score", "rare"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, known long, base double, score double, rare array<struct<word: long, composed: double>>"
    scored = rows.select("id", "text").mapInArrow(score, schema)
    scored = reliable(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.inline("rare")).join(counts.filter(~is_frequent & (F.col("c") > 0)).select("word", "c"), "word")
    # ln(e^whole + e^composed) - composed, without overflow
    more = whole_chance + F.log("c") - F.col("composed")
    rare = rare.groupBy("row").agg(F.count("c").alias("rare_known"), F.sum(F.log10(F.col("c") + 1)).alias("rare_base"),
                                   F.sum(F.greatest(more, F.lit(0.0)) + F.log1p(F.exp(-F.abs(more)))).alias("rare_whole"))
    zero = F.lit(0)
    base = F.col("base") + F.coalesce("rare_base", zero) + math.log10(texts + 1) - F.col("n_tokens") * math.log10(total + distinct + 1)
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("rare_known", zero) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        ((F.col("score") + F.coalesce("rare_whole", zero)) / math.log(10)).alias("score"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", BATCH_BYTES):
        words = Words(batch.column("text"))
        found, first, which = np.unique(words.hash.view(np.int64), return_index=True, return_inverse=True)
        train = np.repeat(batch.column("train").to_numpy(zero_copy_only=False), np.diff(words.row_at))
        yield pa.record_batch([pa.array(found), _spelled(words.data, words.start[first], words.end[first]), pa.array(np.bincount(which, minlength=len(found))),
                               pa.array(np.bincount(which[train], minlength=len(found)))], ["word", "spelled", "n", "c"])


def _spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words data[start:end] with a-z for A-Z."""
    at = np.concatenate(([0], np.cumsum(end - start)))
    text = data[np.repeat(start - at[:-1], end - start) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(_lower(text))])


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def learnt_chances(words: DataFrame, vocabulary: Vocabulary, trie: Trie) -> tuple[np.ndarray, float]:
    """Natural logarithms of the chances of each piece and of any one byte, learnt from distinct words (spelled)."""
    byte = None
    for _ in range(LEARNING_PASSES):
        shared = words.sparkSession.sparkContext.broadcast((vocabulary, trie))

        def used(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            encoder, n = Encoder(*shared.value), np.zeros(len(shared.value[0].pieces), np.int64)
            for batch in slices(batches, "spelled", BATCH_BYTES):
                n += np.bincount(encoder.encode(batch.column("spelled")).flatten().to_numpy(), minlength=len(n))
            piece = np.flatnonzero(n)
            yield pa.record_batch([pa.array(piece), pa.array(n[piece])], ["piece", "n"])

        found = words.select("spelled").mapInArrow(used, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        n = np.ones(len(vocabulary.pieces))
        n[found.column("piece").to_numpy()] += found.column("n").to_numpy()
        vocabulary, byte = Vocabulary(vocabulary.pieces, np.log(n / n.sum()), vocabulary.byte_ids), math.log(n[vocabulary.byte_ids].mean() / n.sum())
    return piece_chances(vocabulary, byte=byte)[:2]


def piece_chances(vocabulary: Vocabulary, end: float = 0.0, byte: float | None = None) -> tuple[np.ndarray, float, float]:
    """Natural logarithms of the chances of each piece, of any one byte and of the end; together they make up 1.

    Without a score of its own, a byte is as likely as the least likely piece.
    """
    if max((len(p) for p in vocabulary.pieces if p), default=0) > LONGEST_PIECE:
        raise ValueError(f"a piece has more than {LONGEST_PIECE} bytes")
    ordinary = np.array([bool(p) for p in vocabulary.pieces])
    scores = np.where(ordinary, vocabulary.scores, -np.inf)
    byte = scores[ordinary].min(initial=0.0) if byte is None else byte
    whole = np.logaddexp(np.logaddexp.reduce(scores), byte + math.log(256)) - math.log1p(-end)
    return scores - whole, byte - whole, math.log(end) if end else -math.inf


def word_chances(data: np.ndarray, start: np.ndarray, end: np.ndarray, trie: Trie, chances: np.ndarray, byte_chance: float) -> np.ndarray:
    """Natural logarithm of the chance of each word data[start:end] with a space before it, over all segmentations."""
    data = _lower(data)
    found = np.zeros(len(start))
    ends = np.cumsum(end - start + 1)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LATTICE_BYTES, "right")))
        lengths = end[at:to] - start[at:to] + 1
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
        text = np.where(place == 0, 32, data[np.repeat(start[at:to] - 1, lengths) + place]).astype(np.uint8)
        found[at:to] = _forward(text, offsets, trie, chances, byte_chance) if to > at + 1 else _forward_in_windows(text, trie, chances, byte_chance)
        at = to
    return found


def _forward(text: np.ndarray, offsets: np.ndarray, trie: Trie, chances: np.ndarray, byte_chance: float) -> np.ndarray:
    """Chance of each unit text[offsets[i]:offsets[i + 1]]."""
    units = np.arange(len(offsets) - 1)
    reach = np.full(len(text) + len(offsets), -np.inf)
    reach[offsets[:-1] + units] = 0  # units have own places for their ends
    _pass_on(text, offsets, reach, int(np.diff(offsets).max(initial=0)), trie, chances, byte_chance)
    return reach[offsets[1:] + units]


def _forward_in_windows(text: np.ndarray, trie: Trie, chances: np.ndarray, byte_chance: float) -> float:
    """Chance of one unit of any length: each window hands over what has reached the places after it."""
    held = np.zeros(1)
    for at in range(0, len(text), LATTICE_BYTES):
        window = text[at:at + LATTICE_BYTES + LONGEST_PIECE]
        reach = np.full(len(window) + 1, -np.inf)
        reach[:len(held)] = held
        _pass_on(window, np.array([0, len(window)]), reach, LATTICE_BYTES, trie, chances, byte_chance)
        held = reach[LATTICE_BYTES:] if at + LATTICE_BYTES < len(text) else reach[-1:]
    return float(held[-1])


def _pass_on(text: np.ndarray, offsets: np.ndarray, reach: np.ndarray, stop: int, trie: Trie, chances: np.ndarray, byte_chance: float) -> None:
    """Add to `reach` along all pieces and bytes that start less than `stop` places into a unit, in this order."""
    unit = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start, end, piece = trie.matches(text, offsets[1:][unit])
    into = np.arange(len(text)) - offsets[:-1][unit]
    by_piece, by_byte = np.argsort(into[start], kind="stable"), np.argsort(into, kind="stable")
    start, end, piece = start[by_piece], end[by_piece], piece[by_piece]
    steps = np.arange(min(stop, int(into.max(initial=-1)) + 1) + 1)
    piece_at, byte_at = np.searchsorted(into[start], steps), np.searchsorted(into[by_byte], steps)
    start, end, score, byte = start + unit[start], end + unit[start], chances[piece], by_byte + unit[by_byte]
    for k in steps[:-1].tolist():
        # pieces that start at the same place end at different ones
        edge = slice(piece_at[k], piece_at[k + 1])
        reach[end[edge]] = np.logaddexp(reach[end[edge]], reach[start[edge]] + score[edge])
        here = byte[byte_at[k]:byte_at[k + 1]]
        reach[here + 1] = np.logaddexp(reach[here + 1], reach[here] + byte_chance)
