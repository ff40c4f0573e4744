"""All stages of the corpus pipeline on a small made-up table with nulls, repeats and one id used twice."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, removed_id long, n_chars long"


def prose(rng, words=60):
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(16)
    question = "Which of the nine old towers beside the river Olm was built before the great fire of the harbour"
    own = [prose(rng) for _ in range(8)]
    rows = [(1, own[0]), (2, own[0]), (3, own[1]), (3, own[2]), (4, own[3]), (4, own[3]), (5, own[3]), (6, None), (7, ""),
            (None, own[4]), (8, f"{own[5]} {question}? {own[6]}"), (9, f"{own[7]} Write to ann.lee@example.org now."), (8, own[6])]
    return rows, question, own


@pytest.fixture(scope="module")
def folder(spark, texts):
    base = tempfile.mkdtemp(prefix="regimelens-corpus-")
    rows, question, _ = texts
    spark.createDataFrame([(i, t, "en", i, len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_no_text_of_its_own_is_lost(spark, texts, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, _, own = texts
    columns = docs.columns
    # No labels, no rejected documents.
    docs = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert docs.count() == len(rows)
    docs = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    kept = [r.text or "" for r in docs.collect()]
    assert sorted(kept) == sorted({t or "" for _, t in rows}) and docs.columns == columns
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    # The other text under the leaking document's id stays.
    assert sorted(r.text or "" for r in docs.collect()) == sorted({t or "" for _, t in rows} - {rows[10][1]})
    docs = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert docs.columns == columns and not any("ann.lee" in r.text for r in docs.collect())
    assert {own[i] for i in (0, 1, 2, 3, 4, 6)} < {r.text for r in docs.collect()}


def test_whole_run_and_empty_tables(spark, texts, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert len(found) == len({t or "" for _, t in texts[0]}) - 1 and all(r.lossless for r in found)
    empty = tempfile.mkdtemp(prefix="regimelens-empty-")
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_labelled_junk_is_rejected(spark):
    rng = random.Random(17)
    rows = [(i, prose(rng, 80) if i % 2 else "".join(rng.choice("#$%{}<>0123456789|~") for _ in range(500))) for i in range(120)]
    base = tempfile.mkdtemp(prefix="regimelens-junk-")
    docs = spark.createDataFrame([(i, t, "en", 0, len(t)) for i, t in rows], SCHEMA)
    spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, base).collect()} == set(range(1, 120, 2))
