"""Nearest neighbours by an adaptive scan of rotated vectors within probed lists.

Vectors are dealt into lists around centres fitted to a bounded sample; every vector is indexed. A
query looks into the lists nearest to it; how many it takes to find nearly all neighbours is measured on
the sample, so clustered vectors need few and vectors without clusters many. There it does not compute whole distances: after a random
rotation the first d of D coordinates hold about d / D of a squared distance, so block after block of
coordinates a hypothesis test drops the candidates whose partial distance is already too large to be
among the nearest found. Distances of those that remain are computed exactly on the original vectors.

Queries and lists meet in blocks of bounded size, so one crowded list spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import groups
from hubplan.session import reliable, ship_package

#: Fewest and most lists. Their number grows with the root of the rows, as each query is sent to a share of them.
LISTS = 64, 256
#: Share of neighbours whose lists a query looks into, as measured on the sample.
AIM = 0.985
#: Vectors that the centres are fitted to, chosen by a hash of their ids.
SAMPLE = 20_000
BLOCK_ROWS = 10_000
COLUMN_BLOCK = 16
#: Strictness of the test: a candidate at the distance of the k-th nearest fails it in about 1 of 50 cases at most.
EPSILON = 2.1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       lists: int | None = None, probes: int | None = None) -> DataFrame:
    """(query_id, rank, id, score): for each query the k nearest vectors found, by Euclidean distance.

    Rank counts from 1, ties go to the smaller id, and a vector is no neighbour of the query with its
    id. Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part; a query without any candidate gives no rows. Repeated rows count once.
    """
    ship_package(vectors.sparkSession)
    rows = _usable(vectors, id_col, vector_col)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    schema = "query_id long, rank int, id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = int(sample["vector"].str.len().mode()[0])
    known = np.stack(sample.loc[sample["vector"].str.len() == width, "vector"].to_numpy())
    total = len(sample) if len(sample) < SAMPLE else rows.count()
    centres = _centres(known, min(lists or int(np.clip(total ** 0.5 / 3.5, *LISTS)), len(known)))
    # the k nearest of all rows are about as near as this many in the sample
    probes = probes or _probes(known, centres, -(-k * len(sample) // total))
    same = F.size("vector") == width
    found = reliable(rows.filter(same).mapInArrow(lambda b: _nearest_lists(b, centres, 1), _LISTED))
    asked = _usable(queries, id_col, vector_col).filter(same).mapInArrow(lambda b: _nearest_lists(b, centres, probes), _LISTED)
    # how many blocks of vectors and of queries each list needs: at most `lists` rows
    blocks = found.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("query_blocks")), "list")

    def dealt(side: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        mine, all_others = F.pmod(F.xxhash64("id"), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        cells = side.join(F.broadcast(blocks), "list").select("list", mine.alias("mine"), all_others.alias("theirs"), "id", "vector")
        pair = ("theirs", "mine") if query else ("mine", "theirs")
        return cells.select(F.xxhash64("list", *pair).alias("cell"), F.lit(query).alias("query"), "id", "vector")

    met = dealt(found, "blocks", "query_blocks", False).unionByName(dealt(asked, "query_blocks", "blocks", True))
    near = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        lambda b: _scan(b, k, width), "query_id long, id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")).cast("int")
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


_LISTED = "list int, id long, vector array<double>"


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        vector.isNotNull() & sound)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centres(known: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    centres = known[np.linspace(0, len(known) - 1, lists).astype(int)]
    for _ in range(rounds):
        of = _order(known, centres)[:, 0]
        centres = np.stack([known[of == c].mean(axis=0) if (of == c).any() else centres[c] for c in range(lists)])
    return centres


def _probes(known: np.ndarray, centres: np.ndarray, k: int, queries: int = 500) -> int:
    """How many lists hold the k nearest of nearly all vectors."""
    if len(known) <= k:
        return len(centres)
    asked = known[::max(1, len(known) // queries)]
    lists = np.concatenate([_order(known[at:at + 1000], centres)[:, 0] for at in range(0, len(known), 1000)])
    place = np.argsort(_order(asked, centres), axis=1)
    size, needed = (known ** 2).sum(axis=1), []
    for at in range(0, len(asked), 100):
        near = np.argpartition(size - 2 * asked[at:at + 100] @ known.T, k, axis=1)[:, :k + 1]  # with the vector itself
        needed.append(np.take_along_axis(place[at:at + 100], lists[near], axis=1))
    own = np.sort(np.concatenate(needed), axis=1)[:, 1:]  # the vector's own list is nearest to it
    return int(np.quantile(own, AIM, method="higher")) + 1


def _order(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T, axis=1, kind="stable")


def _nearest_lists(batches: Iterator[pa.RecordBatch], centres: np.ndarray, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            near = _order(_matrix(part.column("vector"), centres.shape[1]), centres)[:, :probes]
            rows = pa.array(np.repeat(np.arange(part.num_rows), near.shape[1]))
            yield pa.record_batch([pa.array(near.ravel(), pa.int32()), part.column("id").take(rows), part.column("vector").take(rows)],
                                  ["list", "id", "vector"])


def _scan(batches: Iterator[pa.RecordBatch], k: int, width: int) -> Iterator[pa.RecordBatch]:
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(width, width)))[0]
    for cell in groups(batches, "cell"):
        cell = cell.combine_chunks()
        asks = cell.column("query").to_numpy()
        ids, vectors = cell.column("id").to_numpy(), _matrix(cell.column("vector").combine_chunks(), width)
        order = np.argsort(ids[~asks], kind="stable")  # ties then go to the smaller id
        own, of = ids[~asks][order], vectors[~asks][order]
        new = np.append(True, (own[1:] != own[:-1]) | (of[1:] != of[:-1]).any(axis=1))[:len(own)]  # repeated rows
        own, of = own[new], of[new]
        turned = (of @ turn).astype(np.float32)
        for at in range(0, asks.sum() if len(own) else 0, 256):
            names, queries = ids[asks][at:at + 256], vectors[asks][at:at + 256]
            query, candidate = _survivors((queries @ turn).astype(np.float32), turned, k)
            other = names[query] != own[candidate]
            query, candidate = query[other], candidate[other]
            score = np.sqrt(((queries[query] - of[candidate]) ** 2).sum(axis=1))
            best = np.lexsort((own[candidate], score, query))
            place = np.arange(len(best)) - np.searchsorted(query[best], query[best])
            best = best[place < k]
            yield pa.record_batch([pa.array(names[query[best]]), pa.array(own[candidate[best]]), pa.array(score[best])],
                                  ["query_id", "id", "score"])


def _survivors(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector that pass every test, block of columns after block."""
    width = vectors.shape[1]
    # the k-th smallest distance to some of the vectors bounds that to all; one more, for the query itself
    some = vectors[::max(1, len(vectors) // (30 * k))]
    squares = lambda x: (x ** 2).sum(axis=1)
    distance = squares(queries)[:, None] + squares(some) - 2 * queries @ some.T
    bound = np.partition(distance, k, axis=1)[:, k] if len(some) > k else np.full(len(queries), np.inf, np.float32)
    slack = 1e-5 * (squares(queries) + squares(vectors).max())  # rounding of single-precision sums
    done = min(COLUMN_BLOCK, width)
    partial = squares(queries[:, :done])[:, None] + squares(vectors[:, :done]) - 2 * queries[:, :done] @ vectors[:, :done].T
    limit = lambda d: np.maximum(bound, 0) * min(1.0, d / width * (1 + EPSILON / np.sqrt(d)) ** 2) + slack
    query, candidate = np.nonzero(partial <= limit(done)[:, None])
    partial = partial[query, candidate]
    while done < width:
        to = min(done + COLUMN_BLOCK, width)
        partial = partial + squares(queries[query, done:to] - vectors[candidate, done:to])
        stay = partial <= limit(to)[query]
        query, candidate, partial, done = query[stay], candidate[stay], partial[stay], to
    return query, candidate
