"""Benchmark questions in documents, found by their templates.

Numbers, names and units become typed placeholders, so a question whose figures or
people were changed keeps its template. Windows of template words are joined by hash,
and beside them windows of the plain words, so that a copy is found whatever it holds.
A window counts only if its placeholders are filled consistently: equal values in the
question must be equal in the document, and different ones different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.texts import blocks
from regimelens.llm.wordtable import Words, mixed

#: Units of measure that become a placeholder behind a number.
UNITS = ("mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet yard yards "
         "mg g kg t gram grams kilogram kilograms ton tons lb lbs pound pounds oz ounce ounces ml l litre litres "
         "liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks "
         "month months year years percent degrees dollars cents euros w kw v hz mph kmh").split()
WINDOW = 8
SHORTEST = 5
_FILTER_BITS = 24
_FIELDS = "id long, place int, hash long, slots array<long>"


def _template(words: Words) -> tuple[Words, np.ndarray]:
    """The words with placeholders for numbers, names and units, and which of them are slots with a value."""
    number = words.digit
    units = Words.of([" ".join(UNITS)]).hash
    first = np.zeros(len(number), bool)
    first[words.bounds[:-1][words.bounds[:-1] < len(number)]] = True
    before = np.concatenate([[False], number[:-1]]) & ~first
    starts = np.concatenate([[True], words.stops[:-1]]) | first
    unit = before & np.isin(words.hash, units)
    name = words.capital & ~starts & ~number & ~unit
    replaced = np.select([number, name, unit], [np.uint64(1), np.uint64(2), np.uint64(3)], words.hash)
    return Words(**{**{k: getattr(words, k) for k in Words.__dataclass_fields__}, "hash": replaced}), number | name


def _hashes(first: Words, rest: Words, start: np.ndarray, size: int) -> np.ndarray:
    """Hashes of windows whose first word is read from one table and the others from another."""
    return mixed(first.hash[start] + np.uint64(3) * rest.runs(start + 1, start + size)).view(np.int64)


def _windows(texts: list[str], sizes: list[int] | None) -> Iterator[tuple]:
    """(words, slots, words before the first slot, size, start, hash) of windows, in up to three readings.

    Every window is read as a template and as plain words. A template that begins with a
    name is also read with that word plain: a capital at the start of a question may stand
    behind a colon or a quote elsewhere. Without ``sizes``, a text has windows of one size,
    its own length up to WINDOW.
    """
    words = Words.of(texts)
    template, slots = _template(words)
    filled = np.concatenate([[0], np.cumsum(slots)])
    changed = np.concatenate([[0], np.cumsum(template.hash != words.hash)])
    name = slots & ~words.digit
    length = np.diff(words.bounds)
    for size in sizes if sizes is not None else range(SHORTEST, WINDOW + 1):
        start = np.arange(max(0, len(slots) - size + 1))
        own = words.text[start] if len(start) else start
        fits = start + size <= words.bounds[own + 1] if len(start) else np.zeros(0, bool)
        if sizes is None:
            fits &= np.minimum(length[own], WINDOW) == size
        start = start[fits]
        end = start + size
        # A template of placeholders says nothing about the question.
        found = start[2 * (filled[end] - filled[start]) <= size]
        yield words, slots, 0, size, found, _hashes(template, template, found, size)
        found = start[name[start] & (2 * (filled[end] - filled[start + 1]) <= size)]
        yield words, slots, 1, size, found, _hashes(words, template, found, size)
        found = start[changed[end] > changed[start]]
        yield words, slots, size, size, found, _hashes(words, words, found, size)


def _rows(ids: np.ndarray, words: Words, slots: np.ndarray, plain: int, size: int, start: np.ndarray, found: np.ndarray):
    values = [words.hash[s + plain:s + size][slots[s + plain:s + size]].view(np.int64) for s in start]
    return pd.DataFrame({"id": ids[words.text[start]], "place": start - words.bounds[words.text[start]],
                         "hash": found, "slots": pd.Series(values, dtype=object)})


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every window of every question, with its size; a question shorter than a window is one whole.

    Questions of fewer than five words cannot be told from ordinary text and have none.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _windows(batch["text"].tolist(), None):
                yield _rows(batch["id"].to_numpy(), *part).assign(size=part[3])

    return (benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .where("id is not null and text is not null").mapInPandas(windows, f"{_FIELDS}, size int"))


def _hash_filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of all window hashes. Its size is fixed: a large benchmark only lets more windows through."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    words = windows.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(hash & {31} as int))")).alias("bits")).toPandas()
    out = np.zeros(1 << _FILTER_BITS - 5, np.uint32)
    out[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id") -> DataFrame:
    """One row per document and question found in it: doc_id, item_id, windows, first_word.

    ``windows`` counts the places where a window of the question stands, and
    first_word is the earliest. Documents without a find, without an id or with a null
    text have no row. Other columns of either table are not read.
    """
    wanted = benchmark_windows(benchmark, item_col)
    sizes = [r[0] for r in wanted.select("size").distinct().collect()]
    known = _hash_filter(wanted)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, at = batch["id"].to_numpy(), 0
            for texts in blocks(batch["text"].tolist(), 1 << 20):
                for words, slots, plain, size, start, found in _windows(texts, sizes):
                    low = found & ((1 << _FILTER_BITS) - 1)
                    hit = (known[low >> 5] >> (low & 31).astype(np.uint32) & 1).astype(bool)
                    if hit.any():
                        yield _rows(ids[at:], words, slots, plain, size, start[hit], found[hit])
                at += len(texts)

    held = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .where("id is not null and text is not null").mapInPandas(windows, _FIELDS))
    a, b = held.alias("a"), wanted.alias("b")
    pairs = F.arrays_zip(F.col("a.slots"), F.col("b.slots"))
    different = [F.size(F.array_distinct(c)) for c in (pairs, F.col("a.slots"), F.col("b.slots"))]
    return (a.join(b, F.col("a.hash") == F.col("b.hash"))
            .where((different[0] == different[1]) & (different[0] == different[2]))
            .groupBy(F.col("a.id").alias("doc_id"), F.col("b.id").alias("item_id"))
            .agg(F.count_distinct("a.place").alias("windows"), F.min("a.place").alias("first_word")))
