"""Ranked search for the documents that answer an item best, by NRA (no random access).

Every document is reduced to the item terms it holds. A task turns a run of documents into
lists, one per term, sorted by what the term adds to a document's score. For an item, the
lists of its terms are read from the top, all to the same depth. What has been read of a
document is the lower end of its score; what the lists may still add is the upper end.
Reading goes on until the best documents, their order and their scores are certain. The
tasks' results are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.session import cut_lineage

#: Items searched for in one pass, list entries in memory at a time, and depth of the first read of a list.
ITEMS, ENTRIES, DEPTH = 10_000, 2_000_000, 512

_LETTERS = bytes(range(0x41, 0x5B))
#: Bytes of terms stay, with A-Z in lower case; all others become spaces.
_TERMS = bytes(c + 32 if c in _LETTERS else c if c > 127 or bytes([c]).isalnum() else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """The runs of digits, letters A-Z in lower case, and characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_TERMS).split()


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, document number) with a score above 0, by sequential reads of impact-sorted lists.

    A list holds document numbers below ``size`` and their impacts, falling. Of equal
    scores the smaller of ``ids`` comes first.
    """
    low, seen = np.zeros(size, np.int64), np.zeros((len(lists), size), bool)
    at, depth = 0, DEPTH
    while True:
        for own, (documents, impacts) in zip(seen, lists, strict=True):
            read = documents[at:at + depth]
            low[read] += impacts[at:at + depth]
            own[read] = True
        at, depth = at + depth, 2 * depth
        # No unread entry of a list exceeds its next one.
        ahead = np.array([impacts[at] if at < len(impacts) else 0 for _, impacts in lists], np.int64)
        least = np.partition(low, -k)[-k] if size >= k else 0
        open_ = np.flatnonzero(low + ahead.sum() >= max(least, 1))
        more = ahead @ ~seen[:, open_]
        able = low[open_] + more >= max(least, 1)
        if not more[able].any():
            found = open_[able]
            best = found[np.lexsort((ids[found], -low[found]))[:k]]
            return list(zip(low[best].tolist(), best.tolist(), strict=True))


def _held(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and which item terms it holds how often."""
    @F.pandas_udf("struct<n long, terms array<int>, times array<int>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            own = terms(text)
            found = Counter(map(wanted.get, own))
            found.pop(None, None)
            out.append((len(own), list(found), list(found.values())))
        return pd.DataFrame(out, columns=["n", "terms", "times"], index=texts.index)

    return docs.select("doc_id", counted("text").alias("of")).select("doc_id", "of.*").where("n > 0")


def _ranked(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """The k best documents of each item, for a bounded list of items."""
    own: dict[int, set[bytes]] = {}
    for item, text in items:
        own.setdefault(item, set()).update(terms(text or ""))
    wanted = {term: i for i, term in enumerate(sorted(set().union(*own.values())))}
    # Stored, as the statistics of all documents are needed before the first list can be sorted.
    held = cut_lineage(_held(docs, wanted))
    n, length = held.agg(F.count("*"), F.sum("n")).first()
    documents = np.zeros(len(wanted), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        documents[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in documents.tolist()], np.int64)
    searches = [(item, [wanted[t] for t in found]) for item, found in own.items()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _joined(batches):
            ids, sizes = part["doc_id"].to_numpy(np.int64), part["terms"].map(len).to_numpy()
            term, times = (np.concatenate(part[c].to_numpy()).astype(np.int64) for c in ("terms", "times"))
            document = np.repeat(np.arange(len(part)), sizes)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * part["m"].to_numpy()[document]))
            order = np.lexsort((-impact, term))
            bounds = np.searchsorted(term[order], np.arange(len(weights) + 1))
            document, impact = document[order], impact[order]
            lists = [(document[a:b], impact[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            out = [(item, ids[d], score) for item, found in searches
                   for score, d in best_documents([lists[t] for t in found if len(lists[t][0])], len(part), ids, k)]
            yield pd.DataFrame(out, columns=["item_id", "doc_id", "score"])

    # In decimals: the product of a document's length and the number of documents can pass 64 bits.
    m = F.expr(f"10 + (90 * cast(n as decimal(16,0)) * {n}BD) div {length or 1}BD")
    return (held.where("doc_id is not null and size(terms) > 0").withColumn("m", m)
            .mapInPandas(search, "item_id long, doc_id long, score long"))


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches until they hold about ``ENTRIES`` list entries."""
    parts, entries = [], 0
    for batch in batches:
        parts.append(batch)
        entries += int(batch["terms"].map(len).sum())
        if entries >= ENTRIES:
            yield pd.concat(parts, ignore_index=True)
            parts, entries = [], 0
    if entries:
        yield pd.concat(parts, ignore_index=True)


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every item, among all documents.

    A score sums, over the item's terms, the term's rarity times how often the document
    holds it, with falling returns and less for long documents, in whole numbers. Equal
    scores go by ascending doc_id. Documents that share no term with an item, or only
    terms that nearly all documents hold, have score 0 and are not returned.

    Rows under one item_id make one item; items without an id or terms find nothing.
    Every document row counts by itself, repeated ones too. Null and empty texts have no
    terms and do not count. Documents without an id count in the statistics but are never
    returned. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    passes = -(-asked.select("item_id").distinct().count() // ITEMS) or 1
    found = None
    for number in range(passes):
        block = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()]
        own = _ranked(texts, block, k)
        found = own if found is None else found.unionByName(own)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


#: The ten best documents of every benchmark item, straight from the definition of the score.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT row, doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS row, doc_id, text FROM documents)
), held AS (
  SELECT row, doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
  SELECT row, sum(tf)::BIGINT AS n FROM held GROUP BY row
), totals AS (
  SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM lengths
), weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM held, totals GROUP BY term, docs
), asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scores AS (
  SELECT item_id, row, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // length))))::BIGINT AS score
  FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN lengths USING (row), totals
  WHERE item_id IS NOT NULL AND doc_id IS NOT NULL
  GROUP BY item_id, row, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
