"""Near-duplicate documents: an inverted join on MinHash coordinates, confirmed on full shingle sets.

Each distinct text gets COORDINATES MinHash values and is posted under each (coordinate, value)
pair. Two texts of Jaccard similarity s agree in about s of their coordinates, so only texts that
agree in MATCHES or more with others are of interest:

* count: a text that meets other texts under fewer than MATCHES of its postings is left out;
* prefix: two texts that agree in MATCHES of n coordinates share one of the n - MATCHES + 1 rarest
  postings of each, so the common postings (shared passages) are never opened;
* skip: postings that list the same texts are opened once, and texts known to be connected are not
  compared again.

What remains is compared on whole shingle sets, so every link reported is exact. A pair at the
similarity of 0.75 is overlooked with a probability of about 4 in a million, a closer pair more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubplan.llm.arrow_text import Words, groups, mix, slices
from hubplan.operators.spatial import connected_components
from hubplan.session import reliable, ship_package

COORDINATES = 16
MATCHES = 4
#: Shingles of the texts that one task compares at once; larger postings are compared block by block.
BLOCK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))
_FACTORS = _SEEDS | np.uint64(1)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    Two documents are linked if 100 * common shingles >= percent * all shingles of both. component_id
    is the smallest id reachable over links, kept marks that document. Documents without words (null,
    empty or blank texts) are linked with nothing. Rows that repeat an id with the same text give one
    row; with different texts, one row with the largest set and the smallest of their components.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    signed = reliable(texts.mapInArrow(_sign, "id long, n_shingles long, content binary, signature array<long>"))
    # stored, so that the join below deals out both sides anew and Spark can split a text with very many copies
    of_content = reliable(signed.filter("n_shingles > 0").groupBy("content").agg(
        F.min_by(F.struct("n_shingles", "signature"), "id").alias("s"), F.min("id").alias("first")))
    distinct = of_content.select(F.col("first").alias("id"), "s.n_shingles", "s.signature")
    links = reliable(_links(texts, _posted(distinct), percent))
    ends = links.select(F.col("id_a").alias("id")).unionByName(links.select(F.col("id_b").alias("id")))
    parts = connected_components(ends, links).withColumnRenamed("id", "first")
    # copies take the component of their first document
    found = signed.join(of_content.select("content", "first"), "content", "left").join(parts, "first", "left")
    return found.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("comp", "first", "id")).alias("component_id")).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"))
        sets = list(words.shingle_sets())
        yield pa.record_batch([
            batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([c.tobytes() for c in words.content_hashes()], pa.binary()),
            pa.array([_signature(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["id", "n_shingles", "content", "signature"])


def _signature(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[None, at:at + 4096] ^ _SEEDS[:, None]) * _FACTORS[:, None]
        lowest = np.minimum(lowest, part.min(axis=1))
    return lowest.view(np.int64)


def _posted(distinct: DataFrame) -> DataFrame:
    """(posting, id, block, other): the texts to compare, by posting and pair of blocks."""
    posted = distinct.select("id", "n_shingles", F.posexplode("signature").alias("coordinate", "value"))
    key = ["coordinate", "value"]
    common = posted.groupBy(*key).agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    met = posted.join(common, key)
    by_text = Window.partitionBy("id")
    rarest = Window.partitionBy("id").orderBy("texts", *key)
    # postings without another text are the rarest of all: they take the first places of the prefix
    prefix = met.withColumn("met", F.count(F.lit(1)).over(by_text)).withColumn("place", F.row_number().over(rarest)).filter(
        (F.col("met") >= MATCHES) & (F.col("place") + COORDINATES - F.col("met") <= COORDINATES - MATCHES + 1))
    prefix = reliable(prefix.select(*key, "id", "n_shingles"))
    lists = prefix.groupBy(*key).agg(F.count(F.lit(1)).alias("texts"), F.sum("n_shingles").alias("shingles"),
                                     F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")).filter("texts > 1")
    opened = lists.groupBy("texts", "members").agg(F.min(F.struct(*key, "shingles")).alias("k")).select("k.*")
    blocks = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("long")
    return prefix.join(opened.withColumn("blocks", blocks), key).withColumn(
        "own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")).alias("list"), "id")


def _links(texts: DataFrame, posted: DataFrame, percent: int) -> DataFrame:
    """(id_a, id_b): for each posting, links that connect all of its texts that any links connect."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "list"):
            ids = table.column("id").to_numpy()
            sets = [s for part in table.column("text").chunks for s in Words(part).shingle_sets()]
            pairs = np.array(connecting_links(sets, percent), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["id_a", "id_b"])

    compared = posted.join(texts, "id").repartition("list").sortWithinPartitions("list")
    return compared.mapInArrow(compare, "id_a long, id_b long").filter("id_a <> id_b").distinct()


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, by index, that connect all that similar pairs connect; no more than len(sets) - 1.

    Elements that no other set has cannot be common, so sets with too many of them are put aside
    first. Of the rest, only sets not yet connected with the most typical one are compared with all.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if common and 100 * common >= percent * (sizes.sum() - common) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    while True:
        shared = np.bincount(element)[element]
        enough = np.bincount(owner[shared > 1], minlength=len(sets)) * 100 >= percent * sizes
        stay = enough[owner]
        if stay.all():
            break
        owner, element = owner[stay], element[stay]
    if not len(owner):
        return []
    by_element = np.argsort(element, kind="stable")
    holders, first = owner[by_element], np.searchsorted(element[by_element], np.arange(element.max() + 2))
    at = np.searchsorted(owner, np.arange(len(sets) + 1))
    typical = np.bincount(owner, weights=shared, minlength=len(sets))
    part, links = np.arange(len(sets)), []
    order = np.argsort(-typical, kind="stable")
    for i in order[:len(np.unique(owner))].tolist():
        if i != order[0] and part[i] == part[order[0]]:
            continue
        own = element[at[i]:at[i + 1]]
        counts = first[own + 1] - first[own]
        where = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(holders[where], minlength=len(sets))
        for j in np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[i] + sizes - common))).tolist():
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                links.append((i, j))
    return links
