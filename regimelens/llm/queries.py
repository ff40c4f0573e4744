"""Named queries of the text operators: each reads its tables from a folder and runs on all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm import (
    decontaminate,
    passages,
    pieces,
    pii,
    quality,
    ranked_search,
    rendering,
    secret_scan,
    simhash,
    token_counts,
    topk,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def toxicity_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, fitted on the labelled ones."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    return toxicity.toxicity(docs, toxicity.fit_model(docs, labels))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: a fixed quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality.fit_model(docs, labels.where(~held_out("doc_id")))
    return quality.quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data: finds of the format rules, and all spans."""
    docs = _table(spark, base_dir, "documents")
    return pii.personal_data(docs, pii.fit_model(docs))


def leaked_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials: finds of the format rules, and all spans."""
    docs = _table(spark, base_dir, "documents")
    return secret_scan.secrets(docs, secret_scan.fit_model(docs))


def piece_tokens(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document's whole text, and whether decoding gives the text again."""
    vocabulary = pieces.Pieces.load(model_file or pieces.default_model())
    return pieces.tokenized(_table(spark, base_dir, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other figures and names."""
    return decontaminate.leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier document or place."""
    return passages.without_repeats(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by exact inner product."""
    return topk.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visible text of every web page, with its layout."""
    return rendering.visible_text(_table(spark, base_dir, "pages"))


def document_tokens(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """How many bytes and tokens every document has, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.token_counts(_table(spark, base_dir, "documents"), model_file)


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return ranked_search.ranked(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the 32 strongest uncorrelated components, each scaled to variance one."""
    return whitening.whitened(_table(spark, base_dir, "embeddings"))
