"""Language of texts by prediction by partial matching over bytes.

Each language has a context tree: how often each byte followed the last three, two, one and no bytes
in labelled texts. A byte that a context has not seen costs an escape to the next shorter context,
where bytes that the longer one would have coded are ruled out, so the costs are exact code lengths.
The statistics are frozen after training; the tree then unfolds into code lengths for the runs of bytes
that occurred, and a text's language is the one that would compress it best.

All byte values are kept, so that a script with few labelled texts is learnt as well as any other; only
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import slices, text_bytes
from hubplan.session import reliable, ship_package

#: Bytes that a byte's chance depends on.
ORDER = 3
#: Bytes of text whose code lengths are held at once.
PIECE_BYTES = 1 << 17
#: Labelled documents that a language is learnt from, on average, chosen by a hash of their ids.
DOCUMENTS_PER_LANGUAGE = 3000
UNKNOWN = "und"


class Runs:
    """Row of each run of bytes, given as a number, in a hash table with open addresses."""

    def __init__(self, runs: np.ndarray):
        self.runs = runs.astype(np.uint32)
        self.bits = max(4, len(runs).bit_length() + 2)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        at, left = self._first(self.runs), np.arange(len(runs))
        while len(left):
            free = left[self.rows[at[left]] < 0]
            self.rows[at[free]] = free
            left = left[self.rows[at[left]] != left]
            at[left] = (at[left] + 1) % len(self.rows)

    def _first(self, runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, runs: np.ndarray) -> np.ndarray:
        """The row of each run, -1 for those not held."""
        if not len(self.runs):
            return np.full(len(runs), -1, np.int32)
        at = self._first(runs)
        row = self.rows[at]
        left = np.flatnonzero((row >= 0) & (self.runs[row] != runs))
        while len(left):
            at[left] = (at[left] + 1) % len(self.rows)
            row[left] = self.rows[at[left]]
            left = left[(row[left] >= 0) & (self.runs[row[left]] != runs[left])]
        return row


@dataclass
class LanguageModel:
    """Code lengths in bits by number of bytes before, with a row for each run and a column for each language.

    bits[k] has the last byte of each of runs[k], which are k + 1 bytes long. A byte that no language has
    after its last k bytes, contexts[k], costs escapes[k] and its code length after one byte less.
    """

    languages: list[str]
    runs: list[Runs]
    bits: list[np.ndarray]
    contexts: list[Runs]
    escapes: list[np.ndarray]


def detect_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text", language_col: str = "lang_pred",
                     score_col: str = "score") -> DataFrame:
    """The rows with a language and its probability (0 to 1) added, in place of any columns of those names.

    Texts that are null or without letters, and all texts if no language was learnt, get "und" and 0.
    Of languages that compress a text equally well, the first by name is taken.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in (language_col, score_col)]

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = shared.value
        names = np.array([*learnt.languages, UNKNOWN], object)
        for batch in slices(batches, text_col):
            bits = _code_lengths(batch.column(text_col), learnt)
            best = np.argmin(bits, axis=1) if len(learnt.languages) else np.zeros(len(bits), int)
            chance = 1 / np.exp2(bits.min(axis=1, initial=np.inf, keepdims=True) - bits).sum(axis=1) if len(learnt.languages) else np.zeros(len(bits))
            silent = ~_has_letter(batch.column(text_col))
            best[silent], chance[silent] = len(learnt.languages), 0
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(names[best], pa.string()), pa.array(chance)], [*kept, language_col, score_col])

    schema = documents.select(*[f"`{c}`" for c in kept]).withColumn(language_col, F.lit(None).cast("string")).withColumn(score_col, F.lit(0.0)).schema
    return documents.mapInArrow(detect, schema)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                  per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language that labels a text; rows without text or language are left out."""
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language")).filter(
        "text IS NOT NULL AND language IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}  # a row for each language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [], [], [], [])
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, per_language / sizes[l])])
    number = F.create_map(*[F.lit(x) for i, l in enumerate(languages) for x in (l, i)])
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("language")] * (1 << 20)
    sample = reliable(rows.filter(chosen).select("text", number[F.col("language")].alias("language")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, ends = _runs(batch.column("text"))
            owner = np.repeat(batch.column("language").to_numpy(), np.diff(ends))
            found, n = np.unique(owner.astype(np.int64) << 32 | runs, return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n.astype(np.int64))], ["run", "n"])

    counted = sample.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    run, n = counted["run"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    return language_model(languages, run >> 32, run & 0xFFFFFFFF, n)


def language_model(languages: list[str], language: np.ndarray, run: np.ndarray, n: np.ndarray) -> LanguageModel:
    """The model of runs of ORDER + 1 bytes that each language, by its number, has n times.

    A context with n bytes counted, d of them different, gives a seen byte its count / (n + d) and
    the escape d / (n + d); the shorter context's chances are divided among the unseen bytes.
    """
    model = LanguageModel(languages, [], [], [], [])
    shorter = [(np.arange(256), np.full(256, 1 / 256)) for _ in languages]  # chances of the last bytes by run
    for k in range(ORDER + 1):
        own = run & (1 << 8 * (k + 1)) - 1
        runs = np.unique(own) if k else np.arange(256)
        contexts = np.unique(runs >> 8)
        escapes = np.zeros((len(contexts), len(languages)))
        before = model.bits[-1][model.runs[-1].find(runs & (1 << 8 * k) - 1)] if k else np.full((256, len(languages)), 8.0)
        seen = []
        for i in range(len(languages)):
            held, of_run = np.unique(own[language == i], return_inverse=True)
            counts = np.bincount(of_run, weights=n[language == i], minlength=len(held))
            context, at = np.unique(held >> 8, return_inverse=True)
            different = np.bincount(at, minlength=len(context))
            total = np.bincount(at, weights=counts, minlength=len(context)) + different
            known, chance = shorter[i]
            # A-Z are never seen, so there is always room
            room = 1 - np.bincount(at, weights=chance[np.searchsorted(known, held & (1 << 8 * max(k, 1)) - 1)], minlength=len(context))
            escapes[np.searchsorted(contexts, context), i] = -np.log2(different / total / room)
            shorter[i] = held, counts / total[at]
            seen.append((np.searchsorted(runs, held), -np.log2(shorter[i][1])))
        bits = before + escapes[np.searchsorted(contexts, runs >> 8)]
        for i, (rows, own_bits) in enumerate(seen):
            bits[rows, i] = own_bits
        model.runs.append(Runs(runs))
        model.bits.append(bits.astype(np.float32))
        model.contexts.append(Runs(contexts))
        model.escapes.append(escapes.astype(np.float32))
    return model


def code_lengths(model: LanguageModel, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Bits of the last byte of each run of order + 1 bytes, with a column for each language."""
    row = model.runs[order].find(runs)
    bits = model.bits[order][row]
    new = np.flatnonzero(row < 0)
    if len(new):
        context = model.contexts[order].find(runs[new] >> np.uint32(8))
        escape = np.where(context[:, None] >= 0, model.escapes[order][context], 0)
        bits[new] = escape + code_lengths(model, runs[new] & np.uint32((1 << 8 * order) - 1), order - 1)
    return bits


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the number of it and the three before it, and where each text ends. Texts begin after three spaces."""
    data, offsets = text_bytes(column)
    s = np.concatenate((np.full(ORDER, 32, np.uint8), data)).astype(np.uint32)
    s[(s >= 65) & (s <= 90)] += 32
    found = s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]
    for k in (0, 1, 2):  # bytes near a text's start must not see the text before
        at = offsets[:-1][np.diff(offsets) > k] + k
        own = [s[at + 3 - j] if j <= k else np.uint32(32) for j in (3, 2, 1, 0)]
        found[at] = own[0] << 24 | own[1] << 16 | own[2] << 8 | own[3]
    return found, offsets


def _code_lengths(column: pa.Array, model: LanguageModel) -> np.ndarray:
    total = np.zeros((len(column), len(model.languages)))
    runs, offsets = _runs(column) if model.languages else (np.zeros(0, np.uint32), np.zeros(len(column) + 1, int))
    for at in range(0, len(runs), PIECE_BYTES):
        bits = code_lengths(model, runs[at:at + PIECE_BYTES])
        sums = np.zeros((len(bits) + 1, len(model.languages)))
        np.cumsum(bits, axis=0, dtype=float, out=sums[1:])
        ends = np.clip(offsets - at, 0, len(bits))
        total += sums[ends[1:]] - sums[ends[:-1]]
    return total


def _has_letter(column: pa.Array) -> np.ndarray:
    found = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in column[int(i)].as_py() or "")
    return found
