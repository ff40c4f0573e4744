"""Exact search for the vectors with the highest inner products, by MaxScore.

Each component of a query is a term, and a shard's values of that component are its
postings. A term can raise a score by at most the range of its contributions. Taken from
the smallest range on, the terms whose ranges together cannot reach the k-th best score
are non-essential: only the other terms' postings are traversed, and the non-essential
ones are probed for as long as a vector can still get among the best. The shards' results
are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, queries in a block, and vectors between two updates of the k-th best score.
SHARD, BLOCK, STRIDE = 8192, 8192, 2048


def max_score(query: np.ndarray, postings: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of a shard for one query, the query's own id left out; ties go to smaller ids.

    ``postings`` holds one row per component.
    """
    low, high = postings.min(axis=1) * query, postings.max(axis=1) * query
    low, high = np.minimum(low, high), np.maximum(low, high)
    order = np.argsort(high - low)
    query, low, high, rows = query[order], low[order], high[order], order
    # What the terms before each one can give at most, all in all.
    reach = np.append(0, np.cumsum(high))
    best_scores, best_ids, least = np.zeros(0, query.dtype), np.zeros(0, np.int64), -np.inf
    for start in range(0, len(ids), STRIDE):
        part = slice(start, start + STRIDE)
        # Non-essential: even with the lowest possible rest, they alone cannot reach the k-th best.
        rest = low[::-1].cumsum()[::-1]
        essential = int(np.searchsorted(reach[:-1] + rest > least, True)) if np.isfinite(least) else 0
        score = query[essential:] @ postings[rows[essential:], part]
        found = np.flatnonzero((score + reach[essential] >= least) & (ids[part] != own))
        score = score[found]
        for term in range(essential - 1, -1, -1):
            score = score + query[term] * postings[rows[term], start + found]
            kept = score + reach[term] >= least
            score, found = score[kept], found[kept]
        best_scores, best_ids = np.append(best_scores, score), np.append(best_ids, ids[part][found])
        top = np.lexsort((best_ids, -best_scores))[:k]
        best_scores, best_ids = best_scores[top], best_ids[top]
        if len(top) == k:
            least = best_scores[-1]
    return list(zip(best_scores.astype(np.int64).tolist(), best_ids.tolist(), strict=True))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best other rows for every query row.

    A component x counts as floor(scale * x), and a score is the inner product of these
    integers. Ties go to the smaller vec_id. Rows with a null id, a null vector, or a
    null or non-finite component take no part; a shorter vector counts as filled up
    with zeros. Other columns are not read.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, query_blocks = -(-n // SHARD) or 1, -(-asking // BLOCK) or 1

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Give each row its part by a hash of its id, and a copy for every part of the other side."""
        return frame.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(queries):
            width = max(shard["vector"].map(len).max(), queries["vector"].map(len).max())
            postings, ids = np.ascontiguousarray(_matrix(shard["vector"], width).T), shard["id"].to_numpy()
            asked = _matrix(queries["vector"], width)
            # Doubles are faster, and exact as long as no sum of products can pass 2 ** 53.
            if 2.0 * width * np.abs(postings).max(initial=0) * np.abs(asked).max(initial=0) < 2.0 ** 53:
                postings, asked = postings.astype(np.float64), asked.astype(np.float64)
            for own, query in zip(queries["id"], asked, strict=True):
                out += [(own, i, s) for s, i in max_score(query, postings, ids, own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (dealt(rows, "shard", shards, "part", query_blocks).groupBy("shard", "part")
             .cogroup(dealt(rows.where("asks"), "part", query_blocks, "shard", shards).groupBy("shard", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
