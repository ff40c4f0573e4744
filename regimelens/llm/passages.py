"""Removal of passages that repeat within or across documents.

Runs of several consecutive sentences are hashed: the shortest one from every sentence on,
and the shortest one up to every sentence, so that a passage is covered from its first
sentence to its last. A run that stands in more than one place is kept where it stands
first, by document id and position; elsewhere all its sentences are removed. Long sentences
are also cut after words picked by their hash, so that they are cut alike wherever a
passage stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.llm.texts import blocks
from regimelens.llm.wordtable import Words
from regimelens.session import cut_lineage

#: A run has at least so many sentences and so many words; a text too short for that is one run.
SENTENCES, WORDS = 2, 20
#: A sentence of more than _LONG words is also cut after one in _CUT words, and after _LONGEST words without a cut.
_LONG, _CUT, _LONGEST = 12, 5, 64
#: Documents in the sample that names frequent runs, how often these stand there at least, and tasks they are dealt to.
SAMPLE, OFTEN, DEALS = 20_000, 5, 1024


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every sentence, and the word behind its last."""
    ends = words.stops.copy()
    ends[words.bounds[1:][words.bounds[1:] > 0] - 1] = True
    stops = np.flatnonzero(ends) + 1
    long_ = np.repeat(np.diff(stops, prepend=0) > _LONG, np.diff(stops, prepend=0))
    ends |= long_ & (words.hash % np.uint64(_CUT) == 0)
    at = np.arange(len(ends))
    since = at - np.maximum.accumulate(np.where(np.append(True, ends[:-1])[:len(ends)], at, 0))
    behind = np.flatnonzero(ends | (since % _LONGEST == _LONGEST - 1)) + 1
    return np.append(0, behind)[:-1][:len(behind)], behind


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first sentence, sentence behind the last, and hash of every run; sentences count within their text.

    Runs are ordered by text, first and last sentence.
    """
    first, behind = _sentences(words)
    n = len(first)
    at = np.arange(n)
    bounds = np.searchsorted(first, words.bounds)
    of = words.text[first]
    last = np.maximum(np.searchsorted(behind, first + WORDS), at + SENTENCES - 1)
    start = np.minimum(np.searchsorted(first, behind - WORDS, "right") - 1, at - SENTENCES + 1)
    onward, upto = last < bounds[of + 1], start >= bounds[of]
    whole = np.flatnonzero(np.diff(bounds) > 0)
    whole = whole[~upto[bounds[whole + 1] - 1]]
    start = np.concatenate([at[onward], start[upto], bounds[whole]])
    last = np.concatenate([last[onward], at[upto], bounds[whole + 1] - 1])
    start, last = np.divmod(np.unique(start * n + last), max(1, n))
    base = bounds[of[start]]
    return of[start], start - base, last + 1 - base, words.runs(first[start], behind[last]).view(np.int64)


def _without(text: str, removed: list[int]) -> str:
    """The text without the runs of the given numbers.

    A sentence goes with the white space and marks before the next one.
    """
    words = Words.of([text])
    first, _ = _sentences(words)
    _, starts, ends, _ = _runs(words)
    raw = text.encode("utf-8", "replace")
    places = np.append(words.start[first], len(raw))
    places[0] = 0
    gone = np.zeros(len(places), int)
    run = np.asarray(removed, int)
    run = run[run < len(starts)]
    np.add.at(gone, starts[run], 1)
    np.add.at(gone, ends[run], -1)
    kept = np.flatnonzero(gone[:-1].cumsum() == 0)
    return b"".join(raw[places[i]:places[i + 1]] for i in kept).decode("utf-8", "replace")


def runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of sentences: its hash, its document (id and checksum of the text), and its number within the text."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, sums, at = batch["id"].to_numpy(), batch["sum"].to_numpy(), 0
            for texts in blocks(batch["text"].tolist(), 1 << 20):
                text, _, _, found = _runs(Words.of(texts))
                number = np.arange(len(text)) - np.searchsorted(text, text)
                yield pd.DataFrame({"hash": found, "doc_id": ids[at:][text], "sum": sums[at:][text], "run": number})
                at += len(texts)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("sum"), F.col(text_col).alias("text"))
            .where("id is not null and text is not null")
            .mapInPandas(hashed, "hash long, doc_id long, sum int, run int"))


def _frequent(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Hashes of runs that stand in many documents, by a sample of the documents."""
    every = F.lit(max(1, docs.count() // SAMPLE))
    sample = docs.where(F.pmod(F.xxhash64(id_col), every) == 0).limit(2 * SAMPLE)
    return runs(sample, id_col, text_col).groupBy("hash").count().where(F.col("count") >= OFTEN).select("hash")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, sum and run of every run that stands in an earlier place too.

    The runs are shuffled once, and sorted by hash and place. Runs found often in a bounded
    sample are dealt over many tasks; the first places that these find are then compared
    among each other. The sample decides the way of a run, never whether it is a repeat.
    """
    place = ["doc_id", "sum", "run"]
    often = F.broadcast(cut_lineage(_frequent(docs, id_col, text_col)).withColumn("often", F.lit(True)))
    deal = F.when(F.col("often"), F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).cast("int"))
    dealt = runs(docs, id_col, text_col).join(often, "hash", "left").select("hash", deal.alias("deal"), *place)
    first = F.rank().over(Window.partitionBy("hash", "deal").orderBy(*place)) == 1
    found = cut_lineage(dealt.withColumn("first", first).where("not first or deal is not null"))
    heads = found.where("first").withColumn("first", F.rank().over(Window.partitionBy("hash").orderBy(*place)) == 1)
    return found.where("not first").unionByName(heads.where("not first")).select(*place)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, the text without repeated passages, and how many runs were repeats.

    A text that repeats an earlier one as a whole becomes empty. A null text counts as
    an empty one. Rows without an id keep their text. Different texts under one id are
    different documents; rows alike in id and text count as one, and are cut alike. Other
    columns of ``docs`` are not read.
    """
    removed = (repeated_runs(docs, id_col, text_col).groupBy("doc_id", "sum").agg(F.collect_set("run").alias("runs"))
               .withColumnsRenamed({"doc_id": "of", "sum": "of_sum"}))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([_without(t, found) for t, found in zip(texts, numbers, strict=True)], dtype=object)

    text = F.coalesce(F.col("text"), F.lit(""))
    joined = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.hash(text_col).alias("sum"))
              .join(removed, (F.col("doc_id") == F.col("of")) & (F.col("sum") == F.col("of_sum")), "left"))
    found = F.coalesce("runs", F.array().cast("array<int>"))
    return joined.select("doc_id", F.when(F.size(found) > 0, cut(text, found)).otherwise(text).alias("text"),
                         F.size(found).alias("repeats"))
