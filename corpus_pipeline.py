"""Clean and encode a corpus: each stage reads what the one before kept, and stores its own result.

Run all stages with `run(spark, folder)`, where the folder holds the tables documents, labels and
benchmark; the result is the encoded corpus.

Null and empty texts pass every stage. Near-duplicates and documents with benchmark items are dropped by
doc_id: all rows of such an id go, and rows without one stay. Further columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.llm.contamination import benchmark_leaks
from hubplan.llm.near_duplicates import near_duplicates
from hubplan.llm.personal_data import personal_data, redacted
from hubplan.llm.pieces import default_model, encode, read_vocabulary
from hubplan.llm.toxicity import fit_toxicity, toxicity_scores
from hubplan.session import scratch_path

#: Words of the shortest benchmark item for which documents are dropped.
ITEM_WORDS = 5


def _unused(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def _all(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = _unused(docs, "toxicity")
    return toxicity_scores(docs, model, score_col=score).filter(F.col(score) < 0.5).select(_all(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    others = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(_all(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark.

    Items under ITEM_WORDS words are everyday phrases, which say nothing about where a document is from.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").filter(F.size(F.split(F.trim("text"), r"\s+")) >= ITEM_WORDS)
    leaks = benchmark_leaks(docs, items)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(_all(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place; n_chars follows the new text."""
    spans = _unused(docs, "found")
    found = personal_data(docs, spans_col=spans, strict_col=_unused(docs, "strict"))
    text = found.withColumn("text", redacted(F.col("text"), F.col(spans)))
    changed = F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return text.withColumn("n_chars", changed).select(_all(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the piece ids of their texts."""
    return encode(docs, read_vocabulary(default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages. Results between stages are stored beside the checkpoints."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
