"""Token counts against the piece model's own encodings."""

from __future__ import annotations

import random

import sentencepiece
from frames import data_dir

from regimelens.llm import token_counts
from regimelens.llm.pieces import default_model


def expected(rows):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    return sorted(((i, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in rows), key=str)


def found(docs):
    return sorted((tuple(r) for r in token_counts.token_counts(docs).collect()), key=str)


def test_counts_equal_the_models_encodings(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "SAMPLE", 40)
    rng = random.Random(3)
    texts = [None, "", " ", "  a", "\n\t\0", "▁▁x ▁", "日本語のテキスト 取数据", "a <s> </s><unk> <0x0A>", "é" * 50 + "é", "x" * 70_000,
             "word " * 5000, "12 3.5,6%  = 7\r\n", "a​b c", "😀👩‍👩‍👧"]
    texts += ["".join(rng.choice("abT eéß\n.▁ 1日ж’-") for _ in range(80)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, "other"), (5, texts[5]), (5, texts[5]), (None, "a b"), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, token string")
    assert found(docs) == expected(rows)
    assert found(docs.limit(0)) == []


def test_counts_of_whole_tables(spark):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
        assert found(docs) == expected([tuple(r) for r in docs.collect()])
