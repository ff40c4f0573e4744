"""From raw documents to piece tokens: the stages of a training corpus, run one after another.

Each stage takes the session, the documents as the stage before left them, and the
folder of the input tables. All but the last return the documents' own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens.llm import decontaminate, pieces, pii, quality, simhash
from regimelens.session import output_root

ACCEPTED_QUALITY = 0.7


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that tells documents apart by id and text, under a name that no column has."""
    name = "document_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the labelled ones, accepts.

    A null text is scored like an empty one, and repeated rows alike. Without labels of
    both kinds nothing can be told apart, and all documents stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    known = labels.where(F.col("quality").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
    if known.select("quality").distinct().count() < 2:
        return docs
    model = quality.fit_model(docs, labels)
    return docs.where(quality.quality_score(model)(F.col("text")) >= ACCEPTED_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates.

    Of rows alike in id and text one stays. Different texts under one id are different
    documents. Texts without words, null ones included, are near-duplicates of each other.
    """
    keyed, key = _with_key(docs)
    removed = (simhash.near_duplicates(keyed, id_col=key).where("doc_id != component_id")
               .select(F.col("doc_id").alias(key)).distinct())
    return keyed.join(removed, key, "left_anti").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question; a null text holds none."""
    keyed, key = _with_key(docs)
    found = decontaminate.leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew; a null text becomes empty."""
    redacted = docs.withColumn("text", pii.redacted(pii.fit_model(docs))(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's piece ids; a null text has none."""
    return pieces.tokenized(docs, pieces.Pieces.load(pieces.default_model()))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result.

    Every stage's result is written under the session's shared output folder and read
    from there by the next one, so a lost executor never costs an earlier stage. The
    stored results stay there, in a folder of their own for each run.
    """
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
