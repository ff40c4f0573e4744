"""Small combinators for one-row aggregates: side by side, or attached to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame is widened with NULLs for the others' columns, the frames are
    unioned and a max per column folds them into one row; no join is needed.
    """
    names = [c for f in frames for c in f.columns]
    types = {f.name: f.dataType for fr in frames for f in fr.schema.fields}
    wide = [fr.select(*[F.col(c) if c in fr.columns else F.lit(None).cast(types[c]).alias(c)
                        for c in names]) for fr in frames]
    return union_all(wide).agg(*[F.max(c).alias(c) for c in names])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global ``agg``) to every row of ``df``.

    The aggregate has exactly one row by construction, so it is broadcast and met
    through an equi-join on a constant key: a map-side lookup, no shuffle of ``df``.
    """
    key = "__one"
    right = one_row.withColumn(key, F.lit(1))
    return df.withColumn(key, F.lit(1)).join(F.broadcast(right), key, "inner").drop(key)
