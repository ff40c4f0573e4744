"""Token counts of documents without encoding them one by one.

No merge of a byte-pair vocabulary crosses certain places of a text: the border before a
space, and both sides of any character that no longer piece holds, such as a digit. Cut
there, a text falls into pre-tokens whose piece counts add up to the text's own. The
documents' pre-token frequencies are dealt and sorted by pre-token, so that each distinct
one is counted once and its count is joined to all documents that hold it.

The pre-tokens found most often in a bounded sample have their counts broadcast and are
added up where the text is read, so only the others are shuffled. The sample decides which
way a pre-token takes, never its count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.pieces import SPACE, default_model

#: About so many documents are in the sample.
SAMPLE = 5_000
#: Pre-tokens with a broadcast count: how many at most, and their length.
COMMON, COMMON_CHARS = 200_000, 32


class PreTokens:
    """Cuts texts for a byte-pair piece model, and counts the pieces of the parts."""

    def __init__(self, model_file: str):
        self.model_file = model_file
        model = _model(model_file)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        probe = "  \n ﬁ  "
        if any(SPACE in p.lstrip(SPACE) for p in pieces) or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{model_file} joins words or rewrites texts, so its pieces cannot be counted by words")
        joining = {c for p in pieces if len(p) > 1 for c in p} - {SPACE}
        letters = "".join(map(re.escape, sorted(joining)))
        self.pattern = f"[ {SPACE}]*[{letters}]+|[ {SPACE}]+|."
        # The model puts a space before every text. Behind a character that joins no piece,
        # a part is encoded as in the middle of a text.
        self.mark = next(c for c in "0\n\t\0" if c not in joining)

    def frequencies(self, text: str) -> Counter[str]:
        """How often each pre-token stands in the text."""
        return Counter(_pattern(self.pattern).findall(" " + text)) if text else Counter()

    def pieces(self, tokens: list[str]) -> list[int]:
        """How many pieces each pre-token has."""
        model = _model(self.model_file)
        before = len(model.encode(self.mark))
        return [len(ids) - before for ids in model.encode([self.mark + t for t in tokens], num_threads=1)]


@cache
def _model(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@cache
def _pattern(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.DOTALL)


def _common(texts: DataFrame, cut: PreTokens) -> dict[str, int]:
    """Piece counts of the pre-tokens that stand in the sample more than once, the most frequent first."""
    @F.pandas_udf("array<struct<token string, n long>>")
    def frequencies(batch: pd.Series) -> pd.Series:
        return pd.Series([list(cut.frequencies(text).items()) for text in batch], index=batch.index, dtype=object)

    every = max(1, texts.count() // SAMPLE)
    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(every)) == 0)
    found = (sample.select(F.inline_outer(frequencies("text"))).where(F.length("token") <= COMMON_CHARS)
             .groupBy("token").agg(F.sum("n").alias("n")).where("n > 1")
             .orderBy(F.desc("n"), "token").limit(COMMON).select("token").collect())
    tokens = [r.token for r in found]
    return dict(zip(tokens, cut.pieces(tokens), strict=True))


def token_counts(docs: DataFrame, model_file: str | None = None, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit`` tokens).

    ``n_tokens`` is the length of the piece model's own encoding of the whole text, without
    special tokens. A null text counts as an empty one, with 0 tokens. Repeated rows, rows
    without an id and different texts under one id each keep a row of their own. Other
    columns of ``docs`` are not read.
    """
    cut = PreTokens(model_file or default_model())
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common(texts, cut))

    @F.pandas_udf("array<struct<token string, n long>>")
    def frequencies(batch: pd.Series) -> pd.Series:
        """The rare pre-tokens with their frequencies, and under no name all pieces of the common ones."""
        known, out = common.value, []
        for text in batch:
            rare, pieces = [], 0
            for token, n in cut.frequencies(text).items():
                if (each := known.get(token)) is None:
                    rare.append((token, n))
                else:
                    pieces += n * each
            out.append([*rare, (None, pieces)])
        return pd.Series(out, index=batch.index, dtype=object)

    @F.pandas_udf("long")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Pieces of sorted pre-tokens; the last one of a batch may go on in the next."""
        last: dict[str | None, int] = {None: 1}
        for batch in batches:
            new = [t for t in batch.unique() if t not in last]
            found = last | dict(zip(new, cut.pieces(new), strict=True))
            yield batch.map(found.__getitem__).astype("int64")
            last = {None: 1} | {t: found[t] for t in batch[-1:]}

    # A row is known by its id and the hash of its text; rows alike in both have equal counts.
    rare, hashed = F.col("token").isNotNull(), F.xxhash64("text").alias("hash")
    parts = (texts.select("doc_id", hashed, F.octet_length("text").cast("long").alias("size"), frequencies("text").alias("found"))
             .select("doc_id", "hash", "size", F.inline_outer("found"))
             .withColumn("size", F.when(~rare, F.col("size"))))
    # Called non-deterministic, as the sort it relies on would be optimized away otherwise.
    counted = (parts.repartition(F.col("token"), F.when(~rare, F.col("hash"))).sortWithinPartitions("token")
               .withColumn("pieces", pieces.asNondeterministic()("token")))
    summed = counted.groupBy("doc_id", "hash").agg(F.sum(F.col("n") * F.col("pieces")).alias("pieces"),
                                                   F.max("size").alias("n_bytes"), F.count("size").alias("copies"))
    n_tokens = F.expr("pieces div copies")
    return (summed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")))
