"""Ranked search against the score's definition in SQL, and the list reading against full sums."""

from __future__ import annotations

import duckdb
import numpy as np
from frames import data_dir

from regimelens.llm import ranked_search


def in_sql(documents, benchmark):
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    return sorted(con.execute(ranked_search.RANKED_DOCUMENTS_SQL).fetchall())


def found(docs, items):
    return sorted(tuple(r) for r in ranked_search.ranked(docs, items).collect())


def test_ranks_equal_the_definition(spark, monkeypatch):
    for name, value in (("ENTRIES", 5000), ("DEPTH", 4), ("ITEMS", 15)):
        monkeypatch.setattr(ranked_search, name, value)
    for folder in ("sf0.01", "odd"):
        docs, items = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark"))
        expected = in_sql(docs.select("doc_id", "text").toPandas(), items.toPandas())
        assert len(expected) > 300 and found(docs, items) == expected


def test_odd_texts_ties_and_repeats(spark):
    texts = [(1, "Red fox."), (2, "red FOX"), (2, "red FOX"), (3, None), (4, ""), (5, "... \x1f"), (None, "red fox"),
             (6, "ÉTÉ été É2"), (7, "fox " * 3000), (8, "blue whale"), (9, "a_b red-x")]
    docs = spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "Red fox, red"), (2, "ÉtÉ"), (3, None), (4, "unknown"), (5, "fox"), (5, "whale"),
                                   (5, "whale"), (None, "fox")], "item_id long, text string")
    expected = in_sql(docs.toPandas(), items.toPandas())
    assert found(docs, items) == expected
    assert [r[2] for r in expected if r[0] == 1][:3] == [1, 2, 2]
    assert found(docs.limit(0), items) == found(docs, items.limit(0)) == []


def test_reading_stops_early_but_not_too_early(monkeypatch):
    monkeypatch.setattr(ranked_search, "DEPTH", 3)
    rng = np.random.default_rng(6)
    for _ in range(200):
        size, k = int(rng.integers(1, 60)), int(rng.integers(1, 8))
        full, lists = np.zeros(size, np.int64), []
        for _ in range(rng.integers(1, 6)):
            documents = rng.permutation(size)[:rng.integers(1, size + 1)]
            impacts = np.sort(rng.integers(0, 6, len(documents)))[::-1]
            full[documents] += impacts
            lists.append((documents, impacts))
        ids = rng.integers(0, size, size)
        best = [(full[i], ids[i]) for i in np.lexsort((ids, -full))[:k] if full[i] > 0]
        assert [(s, ids[d]) for s, d in ranked_search.best_documents(lists, size, ids, k)] == best
