"""Corpus jobs over stored tables: each reads a folder of Parquet tables and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubplan.llm.contamination import benchmark_leaks
from hubplan.llm.languages import detect_languages, fit_languages
from hubplan.llm.likelihood import text_likelihoods
from hubplan.llm.near_duplicates import near_duplicates
from hubplan.llm.neighbours import nearest_neighbours
from hubplan.llm.personal_data import KINDS, personal_data
from hubplan.llm.pieces import decode, default_model, encode, read_vocabulary
from hubplan.llm.quality import resampled
from hubplan.llm.repeated_passages import repeated_passages
from hubplan.llm.toxicity import fit_toxicity, toxicity_scores
from hubplan.llm.warc import read_archives, write_archives
from hubplan.session import scratch_path


#: Documents labelled as good that the target model of resampling is fitted to, chosen by a hash of their ids.
GOOD_DOCUMENTS = 20_000


def _held_out(id_col: str = "doc_id"):
    """Every fifth document by a checksum of its id is kept from training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count, group and keeper of every document; groups are linked at a similarity of 0.75."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model fitted to labelled documents that are not held out."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").filter(~_held_out())
    scores = toxicity_scores(documents.select("doc_id", "text"), fit_toxicity(documents, labels))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold an item of the benchmark, as it stands or with other numbers, names and units."""
    return benchmark_leaks(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: strict spans counted by kind and as a digest, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    vocabulary = read_vocabulary(default_model())
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    restored = decode(encode(documents, vocabulary), vocabulary)
    return restored.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """What the archives say of every page after writing all pages to them: payload size, digest and record type."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{base}/pages.parquet"), path)
    return read_archives(spark, path, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document by its text, learnt from the languages of documents that are not held out."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(documents.filter(~_held_out()))
    return detect_languages(documents.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its importance weight, and whether it is drawn to match the good ones.

    As many documents are drawn as are good by the labels' share of good ones.
    """
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").filter("quality IS NOT NULL").select("doc_id", "quality")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    good = labels.filter("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(GOOD_DOCUMENTS).select("doc_id")
    target = documents.join(F.broadcast(good), "doc_id", "left_semi")
    return resampled(documents, target, round(share * documents.count()))


def repeated_document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of documents that a document with a smaller id holds too."""
    return repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document by pieces and by words; every seventh is kept from training."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = text_likelihoods(documents, read_vocabulary(default_model()), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
