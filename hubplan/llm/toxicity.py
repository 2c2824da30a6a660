"""Toxicity scores from a linear model that does not react to which group a sentence mentions.

Features are whole words and word beginnings. Labels belong to documents, insults to sentences, so
training goes in two steps: features that stand out in toxic documents are found by document counts,
then each labelled document is represented by its most suspect sentence. A logistic model is fitted
to those sentences. For every identity term in them the sentence is read again with each other term
of the same kind in its place, and the squared change of the score is added to the loss: the model
cannot use the mere mention of a group as evidence. A document scores as its most toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import PUNCTUATION, Words, slices
from hubplan.session import reliable, ship_package

#: Terms of a kind can stand for each other in a sentence: faiths, origins, sexes, orientations.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("gay", "straight", "lesbian", "heterosexual", "transgender"),
    ("cristiano", "musulmán", "judío"), ("mujeres", "hombres"),
    ("chrétien", "musulman", "juif"), ("femmes", "hommes"),
    ("christlich", "muslimisch", "jüdisch"), ("frauen", "männer"),
)
FEATURE_BITS = 22
BEGINNINGS = (4, 5, 6)  # bytes
#: Labelled documents of each class that a model is fitted to, chosen by a hash of their ids.
LABELLED_PER_CLASS = 8000
_SENTENCE_ENDS = np.isin(np.arange(256), [10, 33, 46, 63])


class ToxicityModel:
    """Weight of each hashed feature and the score of a sentence without any."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def toxicity_scores(documents: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows with a score from 0 to 1 added, in place of any column of that name; at 0.5 toxic is as likely as not.

    Null, empty and wordless texts get the score of a sentence without any known feature.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.features, model.weights, model.bias))
    kept = [c for c in documents.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(*shared.value)
        table = fitted.table()
        for batch in slices(batches, text_col):
            words, sentence, first = _sentences(batch.column(text_col))
            z = np.full(batch.num_rows, fitted.bias)
            if len(first):
                of_word = table[_features(words)].sum(axis=1, dtype=float)
                rows = np.searchsorted(words.row_at, first, "right") - 1
                np.maximum.at(z, rows, fitted.bias + np.add.reduceat(of_word, first))
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(1 / (1 + np.exp(-z)))], [*kept, score_col])

    schema = documents.select(*[f"`{c}`" for c in kept]).withColumn(score_col, F.lit(0.0)).schema
    return documents.mapInArrow(score, schema)


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = LABELLED_PER_CLASS, penalty: float = 10.0) -> ToxicityModel:
    """Fit a model to documents whose label is 1 or 0; other labels are ignored.

    At most `per_class` documents of each class are read, chosen by a hash of the id. Without toxic
    or without clean documents the model scores all texts alike, as the share of toxic ones (0.5 without any).
    """
    ship_package(documents.sparkSession)
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().distinct()
    order = F.xxhash64("id")
    chosen = known.filter("toxic = 1").orderBy(order, "id").limit(per_class).unionByName(
        known.filter("toxic = 0").orderBy(order, "id").limit(per_class))
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = reliable(texts.join(F.broadcast(chosen), "id"))  # at most 2 * per_class ids are sent
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2) if toxic + clean else 0.5
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    counts = sample.mapInArrow(_count, "feature int, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    suspect = counts.filter(F.col("toxic") >= max(2, toxic // 1000)).withColumn("odds", odds).filter("odds > 1.5").orderBy(
        F.desc("odds"), "feature").limit(50_000).toPandas()
    kinds = [[_term_features(t) for t in kind] for kind in IDENTITY_TERMS]
    identity = np.unique(np.concatenate([f for kind in kinds for f in kind]))
    features = np.union1d(suspect["feature"].to_numpy(np.int64), identity)
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[suspect["feature"]] = suspect["odds"]
    table[identity] = np.maximum(table[identity], 1e-3)  # mentions of groups stay in view
    shared = documents.sparkSession.sparkContext.broadcast((np.flatnonzero(table), table[np.flatnonzero(table)]))
    rows = sample.mapInArrow(lambda batches: _most_suspect(batches, shared.value), "toxic int, features array<int>").toPandas()
    return _fit(rows["toxic"].to_numpy(float), list(rows["features"]), features, kinds, penalty)


def _features(words: Words) -> np.ndarray:
    """A row of features for each word: itself and its beginnings; shorter words repeat feature 0, which has no weight."""
    found = [words.hash] + [np.where(words.end - words.start >= n, words.span_hashes(
        words.start, np.minimum(words.start + n, words.end)) ^ np.uint64(n << 50), np.uint64(0)) for n in BEGINNINGS]
    return (np.stack(found, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _term_features(term: str) -> np.ndarray:
    found = _features(Words(pa.array([term]), PUNCTUATION))
    return found[found > 0]


def _sentences(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the sentence of each word, and the first word of each sentence."""
    words = Words(column, PUNCTUATION)
    ends = np.concatenate(([0], np.cumsum(_SENTENCE_ENDS[words.data])))
    new = np.ones(len(words.start), bool)
    new[1:] = ends[words.start[1:]] > ends[words.end[:-1]]
    new[words.row_at[:-1][np.diff(words.row_at) > 0]] = True
    return words, np.cumsum(new) - 1, np.flatnonzero(new)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), PUNCTUATION)
        features = _features(words)
        for a, b, toxic in zip(words.row_at[:-1], words.row_at[1:], batch.column("toxic").to_pylist(), strict=True):
            counts[toxic, np.unique(features[a:b])] += 1
    counts[:, 0] = 0
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 100_000):
        part = seen[at:at + 100_000]
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(counts[1, part], pa.int64()), pa.array(counts[0, part], pa.int64())],
                              ["feature", "toxic", "clean"])


def _most_suspect(batches: Iterator[pa.RecordBatch], known: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[known[0]] = known[1]
    for batch in slices(batches, "text"):
        words, sentence, first = _sentences(batch.column("text"))
        features = _features(words)
        odds = table[features]
        of_sentence = np.add.reduceat(odds.sum(axis=1), first) if len(first) else np.zeros(0)
        lasts, chosen = np.append(first, len(words.start)), []
        for a, b in zip(words.row_at[:-1], words.row_at[1:], strict=True):
            if a == b:
                chosen.append([])
                continue
            own = np.arange(sentence[a], sentence[b - 1] + 1)
            best = own[np.argmax(of_sentence[own])]
            part = features[lasts[best]:lasts[best + 1]]
            chosen.append(part[odds[lasts[best]:lasts[best + 1]] > 0])
        yield pa.record_batch([batch.column("toxic"), pa.array(chosen, pa.list_(pa.int32()))], ["toxic", "features"])


def _fit(toxic: np.ndarray, found: list[np.ndarray], features: np.ndarray, kinds: list[list[np.ndarray]],
         penalty: float, ridge: float = 1e-4, steps: int = 400) -> ToxicityModel:
    """Gradient descent with momentum on log loss, ridge and counterfactual penalty."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.searchsorted(features, np.concatenate([*found, np.zeros(0)]).astype(np.int64))
    # all swaps within a kind, weighted by how often labelled sentences hold the replaced term
    times = np.bincount(column, minlength=len(features))
    swaps = [(np.searchsorted(features, a), np.searchsorted(features, b), 1 + times[np.searchsorted(features, a[0])])
             for kind in kinds for a in kind for b in kind if a is not b]
    identity = np.unique(np.concatenate([np.concatenate(s[:2]) for s in swaps]))
    changes = np.zeros((len(swaps), len(identity)))
    for k, (a, b, _) in enumerate(swaps):
        np.add.at(changes[k], np.searchsorted(identity, a), 1)
        np.add.at(changes[k], np.searchsorted(identity, b), -1)
    weight = np.array([s[2] for s in swaps]) / len(toxic)
    # the penalty's step is taken implicitly, so that it is stable however strong the penalty
    shrink = np.linalg.inv(np.eye(len(identity)) + 2 * penalty * (changes.T * weight) @ changes)
    w, bias, speed, bias_speed = np.zeros(len(features)), 0.0, np.zeros(len(features)), 0.0
    for _ in range(steps):
        z = bias + np.bincount(row, weights=w[column], minlength=len(found))
        error = (1 / (1 + np.exp(-z)) - toxic) / len(toxic)
        slope = np.bincount(column, weights=error[row], minlength=len(features)) + ridge * w
        speed, bias_speed = 0.9 * speed - slope, 0.9 * bias_speed - error.sum()
        w, bias = w + speed, bias + bias_speed
        w[identity] = shrink @ w[identity]
    return ToxicityModel(features, w, float(bias))
