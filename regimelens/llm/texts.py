"""Helpers shared by the text operators: column functions over text and bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_function(fn: Callable[[list[str]], list], returns: str) -> Callable[[Column], Column]:
    """A column function from a Python function over a list of texts.

    Spark sends the text column in Arrow batches; a null text arrives as an
    empty one. ``fn`` returns one value per text, in order.
    """
    @F.pandas_udf(returns)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(fn(texts.tolist()), index=texts.index, dtype=object)

    return lambda text: apply(F.coalesce(text.cast("string"), F.lit("")))


def struct_function(fn: Callable[[list[str]], list[tuple]], returns: str) -> Callable[[Column], Column]:
    """Like :func:`text_function` for functions that return one tuple per text."""
    names = [field.split(":")[0].strip() for field in returns.split(",")]

    @F.pandas_udf(f"struct<{returns}>")
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(fn(texts.tolist()), columns=names, index=texts.index)

    return lambda text: apply(F.coalesce(text.cast("string"), F.lit("")))


def blocks(texts: list[str], chars: int) -> Iterator[list[str]]:
    """Cut a batch into runs of texts of about ``chars`` characters, one text at least."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= chars or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def _drawn(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if fewer, picked by a hash of their id: the same ones at every run."""
    every = max(1, rows.count() // size)
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0)


def _window(text: Column, middle: Column, chars: int) -> Column:
    """The text, or of a longer one the ``chars`` characters around a place in it."""
    start = F.greatest(F.lit(1), F.least(middle - chars // 2, F.length(text) - chars + 1))
    return F.when(F.length(text) <= chars, text).otherwise(F.substr(text, start.cast("int"), F.lit(chars)))


def training_sample(docs: DataFrame, holding: str, limit: int, id_col: str = "doc_id", text_col: str = "text",
                    max_chars: int = 100_000) -> list[str]:
    """At most ``limit`` texts that match the pattern ``holding``, to fit a model on.

    All documents are looked through, so rare matches are found too, and the sample is
    drawn from those that match. Of a text over ``max_chars`` characters the sample holds
    the part around its first match.
    """
    text = F.col(text_col)
    rows = _drawn(docs.select(id_col, text_col).where(text.rlike(holding)), id_col, limit)
    part = _window(text, F.regexp_instr(text, F.lit(holding)), max_chars)
    return [r[0] for r in rows.select(F.xxhash64(id_col).alias("order"), part.alias("part"))
            .orderBy("order", "part").limit(limit).select("part").collect()]


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id",
                    text_col: str = "text", max_chars: int = 100_000) -> list[tuple[str, int]]:
    """(text, label) of at most ``per_label`` documents of label 0 and as many of label 1.

    The ids are drawn first, so only that bounded list is sent to where the texts are.
    Unknown labels and documents without text or label are left out. A text over
    ``max_chars`` characters is read from a place drawn by its id on, for so many characters.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = [_drawn(known.where(F.col("label") == value), "id", per_label).orderBy(F.xxhash64("id"), "id")
             .limit(per_label) for value in (0, 1)]
    text = F.col(text_col)
    part = _window(text, F.pmod(F.xxhash64(id_col), F.greatest(F.length(text), F.lit(1))), max_chars)
    texts = docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), part.alias("text"))
    found = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").collect()
    return [(r.text, r.label) for r in sorted(found, key=lambda r: (r.id, r.text))]
