"""Hard negatives by exact inner products, multiplied in a residue number system.

Vectors become whole numbers. Their remainders by a few small primes are small enough for float32
matrix products to be exact, so each product gives the scores' remainders by one prime. Since the
primes together exceed every possible score, the Chinese remainder theorem gives back the exact scores,
signs included, at the speed of float32 arithmetic.

Anchors are shared with all tasks in blocks of bounded size, and every block meets all rows twice: once
for each anchor's positives, and once for the negatives whose scores lie in a window below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubplan.session import reliable, ship_package

#: 256 products of centred remainders by these primes add up to less than 2^24, which float32 holds exactly.
PRIMES = (509, 503, 499, 491, 487, 479)
EXACT_DIMENSIONS = 256
#: Components beyond this size would need more primes than there are.
LARGEST = 1 << 20
#: Anchors shared with all tasks at once, and anchors and rows multiplied at once.
BLOCK_ANCHORS = 1 << 15
TILE = 512, 4096
#: Beyond every score.
ALL = np.iinfo(np.int64).max


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(scale * x). An anchor's positives are the other rows of its label with the
    highest scores. For each, the negatives are the highest-scoring rows of other labels with
    low * positive_score <= 100 * negative_score <= high * positive_score. Equal scores go by smaller id.
    Rows without id or label, or with a vector that is null, empty or has null or non-finite components, take
    no part, nor do vectors whose length isn't that of most. Components beyond a million end the job.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    number = lambda x: F.floor(x.cast("double") * scale).cast("long")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
    rows = reliable(rows.select("id", F.xxhash64("label").alias("label"), F.transform("v", number).alias("v"), "is_anchor"))
    sizes = rows.groupBy(F.size("v").alias("n")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.greatest(F.array_max("v"), -F.array_min("v"))).alias("largest"), F.count_if("is_anchor").alias("anchors"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if common is None or not common["anchors"]:
        return spark.createDataFrame([], empty)
    rows = rows.filter(F.size("v") == common["n"])
    primes = enough_primes(common["n"], common["largest"])
    blocks = math.ceil(common["anchors"] / BLOCK_ANCHORS)
    found = []
    for block in range(blocks):
        chosen = rows.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "label", "v").toArrow()
        if not len(chosen):
            continue
        chosen = chosen.sort_by("id")
        anchors = tuple(chosen.column(c).to_numpy() for c in ("id", "label")) + (_matrix(chosen.column("v").combine_chunks()),)
        others = rows.select("id", "label", "v")
        every = np.tile(np.array([-ALL, ALL]), (len(chosen), 1, 1))
        near = reliable(_best(others, anchors, every, positives, True, primes).select(
            "anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("window")))
        held = near.toArrow()
        anchor, window, score = (held.column(c).to_numpy() for c in ("anchor", "window", "positive_score"))
        windows = np.tile(np.array([ALL, -ALL]), (len(chosen), positives, 1))  # empty for anchors with fewer positives
        windows[anchor, window - 1] = np.stack((-(-low * score // 100), high * score // 100), axis=1)
        hard = _best(others, anchors, windows, negatives, False, primes)
        ids = spark.createDataFrame(pa.table({"anchor": np.arange(len(chosen)), "anchor_id": anchors[0]}))
        found.append(hard.join(near, ["anchor", "window"]).join(ids, "anchor").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, found)


def enough_primes(dimensions: int, largest: int) -> tuple[int, ...]:
    """The first primes whose product exceeds the number of possible scores."""
    if largest > LARGEST:
        raise ValueError(f"a component of {largest} exceeds {LARGEST}: use a smaller scale")
    for n in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:n]) > 2 * dimensions * largest * largest:
            return PRIMES[:n]
    raise ValueError(f"scores of {dimensions} components up to {largest} exceed the range of the primes: use a smaller scale")


def remainders(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Centred remainders, from -(prime - 1) / 2 on, as float32."""
    half = prime // 2
    return ((matrix + half) % prime - half).astype(np.float32)


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two matrices, given as their remainders by each prime."""
    score, product = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, prime in zip(a, b, primes, strict=True):
        own = np.zeros(score.shape, np.int64)
        for d in range(0, x.shape[1], EXACT_DIMENSIONS):
            own += (x[:, d:d + EXACT_DIMENSIONS] @ y[:, d:d + EXACT_DIMENSIONS].T).astype(np.int64)
        # the multiple of the product so far that gives the remainder by this prime too
        score += (own - score) % prime * pow(product, -1, prime) % prime * product
        product *= prime
    return np.where(score > product // 2, score - product, score)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(rows: DataFrame, anchors: tuple, windows: np.ndarray, k: int, same_label: bool, primes: tuple[int, ...]) -> DataFrame:
    """(anchor, window, id, score, rank): per anchor, by its number, and window of scores the k best rows.

    Each task keeps the k best of its rows; these are then ranked for each window.
    """
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, matrix, spans = shared.value
        parts = [remainders(matrix, p) for p in primes]
        score = np.full((*spans.shape[:2], k), -ALL)
        owner = np.full(score.shape, ALL)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE[1]):
                piece = batch.slice(at, TILE[1])
                own_id, own_label = (piece.column(c).to_numpy() for c in ("id", "label"))
                own = [remainders(_matrix(piece.column("v")), p) for p in primes]
                for a in range(0, len(ids), TILE[0]):
                    tile = slice(a, a + TILE[0])
                    scores = exact_scores([p[tile] for p in parts], own, primes)
                    alike = labels[tile, None] == own_label
                    fits = alike & (ids[tile, None] != own_id) if same_label else ~alike
                    for w in range(spans.shape[1]):
                        inside = fits & (scores >= np.maximum(score[tile, w, -1:], spans[tile, w, :1])) & (scores <= spans[tile, w, 1:])
                        _keep(score[tile, w], owner[tile, w], *np.nonzero(inside), scores, own_id)
        anchor, window, place = np.nonzero(owner != ALL)
        yield pa.record_batch([pa.array(anchor), pa.array(window + 1), pa.array(owner[anchor, window, place]), pa.array(score[anchor, window, place])],
                              ["anchor", "window", "id", "score"])

    ranked = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    best = rows.mapInArrow(search, "anchor long, window long, id long, score long").withColumn("rank", F.row_number().over(ranked))
    return best.filter(F.col("rank") <= k)


def _keep(score: np.ndarray, owner: np.ndarray, anchor: np.ndarray, column: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Put the best of the kept rows and the new ones (anchor, column) in place, best first."""
    touched = np.unique(anchor)
    if not len(touched):
        return
    k = score.shape[1]
    all_anchor = np.concatenate((np.repeat(touched, k), anchor))
    all_score = np.concatenate((score[touched].ravel(), scores[anchor, column]))
    all_owner = np.concatenate((owner[touched].ravel(), ids[column]))
    order = np.lexsort((all_owner, -all_score, all_anchor))
    first = np.searchsorted(all_anchor[order], touched)
    best = order[first[:, None] + np.arange(k)]
    score[touched], owner[touched] = all_score[best], all_owner[best]
