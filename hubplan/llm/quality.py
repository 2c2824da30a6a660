"""Selecting documents like a set of good ones, by importance resampling.

Words and pairs of neighbouring words are hashed into BUCKETS. Their frequencies in the target texts
and in the raw texts make two generative models; the ratio of the chances they give a document is its
importance weight. Adding Gumbel noise to the logarithm of the weights and taking the k largest sums
draws k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import Words, mix, slices
from hubplan.session import reliable, ship_package

BUCKETS = 10_000


def resampled(documents: DataFrame, target: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """(id, log_weight, selected) for every row of `documents`; k rows are selected, all if there are fewer.

    The draw depends on the ids and the seed alone. Texts without words have the weight 1. Rows that
    repeat an id get the same noise; ties in the sum go to the smaller id, then to any of the rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    good, raw = (_frequencies(rows) for rows in (target.select(F.col(text_col).alias("text")), texts.select("text")))
    shared = spark.sparkContext.broadcast(np.log(good) - np.log(raw))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, row = _features(batch.column("text"))
            weight = np.bincount(row, weights=shared.value[features], minlength=batch.num_rows)
            yield pa.record_batch([batch.column("id"), pa.array(weight)], ["id", "log_weight"])

    # 53 bits of a hash make a number between 0 and 1
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = reliable(texts.mapInArrow(weigh, "id long, log_weight double").withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    return _largest(drawn, k).select(F.col("id").alias(id_col), "log_weight", "selected")


def _largest(drawn: DataFrame, k: int, steps: int = 200) -> DataFrame:
    """Mark the k rows with the largest keys: whole steps of the keys' distribution, and a part of one step by rank."""
    edges = drawn.agg(F.percentile_approx("key", F.array(*[F.lit(i / steps) for i in range(1, steps)]), F.lit(20 * steps))).first()[0] or []
    step = F.size(F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e <= F.col("key")))
    stepped = drawn.withColumn("step", step)
    counts = {r["step"]: r["count"] for r in stepped.groupBy("step").count().collect()}  # a row for each step
    left, cut = k, -1
    for s in sorted(counts, reverse=True):
        if counts[s] > left:
            cut = s
            break
        left -= counts[s]
    rank = F.row_number().over(Window.partitionBy("step").orderBy(F.desc("key"), "id"))
    return stepped.filter(F.col("step") != cut).withColumn("selected", F.col("step") > cut).unionByName(
        stepped.filter(F.col("step") == cut).withColumn("selected", rank <= left))


def _frequencies(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(_features(batch.column("text"))[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS), pa.int32()), pa.array(counts)], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(BUCKETS)
    counts[found["bucket"]] += found["n"]
    return counts / counts.sum()


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of words, and the row of each."""
    words = Words(column)
    row = np.repeat(np.arange(len(column)), np.diff(words.row_at))
    pair = row[1:] == row[:-1]
    pairs = mix(words.hash[:-1] * np.uint64(3) + words.hash[1:])[pair]
    hashes = np.concatenate((words.hash, pairs))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((row, row[1:][pair]))
