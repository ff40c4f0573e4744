"""Whitened embeddings: uncorrelated components of variance one, the strongest first.

The covariance is summed up where the vectors lie, from whole numbers, so that no order of
the tasks changes it. Its eigenvectors are first found in single precision, then corrected
in extended precision by the matrix multiplications of Ogita and Aishima. Eigenvalues that
lie too close together for that are parted by solving their own small problem.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Corrections made at most; each squares the error, so three or four are the rule.
CORRECTIONS = 20


def _clusters(values: np.ndarray, near: float) -> Iterator[np.ndarray]:
    """Numbers of the eigenvalues that follow each other at most ``near`` apart, two at least."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > near) + 1):
        if len(group) > 1:
            yield group


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns, to double precision.

    Of each vector the largest entry is positive.
    """
    a = matrix.astype(np.longdouble)
    size = np.abs(a).max() or 1
    a, one = a / size, np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        r, s = one - x.T @ x, x.T @ a @ x
        # Rounding must not tell the two halves apart, or close eigenvalues would magnify it.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        near = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        step = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ step
        mixed = False
        for group in _clusters(values, near):
            # With their common part taken off, the differences fill the whole double precision.
            part, middle = x[:, group], values[group].mean()
            inner = part.T @ (a @ part - middle * part)
            left = np.abs(inner - np.diag(np.diag(inner))).max()
            if left > 8 * np.finfo(np.longdouble).eps:
                x[:, group] = part @ np.linalg.eigh((inner / np.abs(inner).max()).astype(np.float64))[1]
                mixed = True
        if not mixed and np.abs(step).max() < 1e-16:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    x, values = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0)), values[order] * size
    x *= np.where(np.take_along_axis(x, np.abs(x).argmax(axis=0)[None], 0) < 0, -1, 1)
    return values.astype(np.float64), x.astype(np.float64)


def _entries(vectors: pd.Series, scale: int, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and the usable ones as whole numbers, filled up with zeros."""
    usable = np.array([v is not None and bool(np.isfinite(v).all()) for v in vectors], bool)
    kept = vectors[usable].tolist()
    width = max([width, *map(len, kept)])
    if any(len(v) < width for v in kept):
        kept = [np.pad(v, (0, width - len(v))) for v in kept]
    c = np.array(kept, np.float64).reshape(len(kept), width)
    return usable, np.floor(scale * c).astype(np.int64)


def _sums(rows: DataFrame, scale: int) -> tuple[int, np.ndarray]:
    """How many vectors are usable, and the sum of each entry."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _entries(batch["vector"], scale)[1]
            yield pd.DataFrame({"i": range(-1, x.shape[1]), "part": [len(x), *x.sum(axis=0)]})

    found = dict(rows.select("vector").mapInPandas(summed, "i int, part long").groupBy("i").agg(F.sum("part")).collect())
    return found.pop(-1, 0), np.array([found[i] for i in sorted(found)], np.int64)


def _products(rows: DataFrame, placed: Callable[[np.ndarray], np.ndarray], scale: int, width: int, size: int) -> np.ndarray:
    """Sums, over all rows, of the products of every two of the ``size`` values that ``placed`` gives."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            y = placed(_entries(batch["vector"], scale, width)[1])
            total += y.T @ y
        yield pd.DataFrame({"i": range(size), "sums": list(total)})

    found = (rows.select("vector").mapInPandas(summed, "i int, sums array<double>")
             .select("i", F.posexplode("sums").alias("j", "part")).groupBy("i", "j").agg(F.sum("part")).collect())
    out = np.zeros((size, size))
    for i, j, total in found:
        out[i, j] = total
    return out


def whitened(vectors: DataFrame, components: int = 32, scale: int = 64, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its place along the component, in standard deviations.

    An entry c counts as x = floor(scale * c); a constant added to all x would change
    nothing. Returns vec_id, component (from 1, by falling variance), n (vectors),
    deviation (the sum over dimensions of (n * x - sum of x) ** 2, null if it exceeds 64
    bits), whitened, explained (the component's share of the variance) and identity_error
    (how far the covariance of ``whitened``, measured over all rows, is from the identity
    at most).

    Null vectors and those with null or non-finite entries are left out. Every other row
    counts, repeated ones and those without an id too; a shorter vector counts as filled up
    with zeros. Components without variance are left out, so vectors that are all alike
    give no row. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    n, sums = _sums(rows, scale)
    width = len(sums)
    k, project, shares, error = 0, np.zeros((width, 0)), [], 0.0
    # Centred by the nearest whole number, sums of products stay exact; what is left of the mean comes off after.
    middle = (2 * sums + n) // (2 * n) if n else sums
    rest = (sums - n * middle) / max(n, 1)
    if width:
        products = _products(rows, lambda x: (x - middle).astype(np.float64), scale, width, width)
        covariance = products.astype(np.longdouble) / n - np.outer(rest, rest)
        values, axes = eigenvectors(covariance)
        k = int((values[:components] > max(values[0], 0) * width * np.finfo(float).eps).sum())
        project = axes[:, :k] / np.sqrt(values[:k])
        shares = (values[:k] / float(np.trace(covariance))).tolist()

    def placed(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - rest) @ project

    if k:
        error = float(np.abs(_products(rows, placed, scale, width, k) / n - np.eye(k)).max())

    @F.pandas_udf("struct<deviation long, whitened array<double>>")
    def described(batch: pd.Series) -> pd.DataFrame:
        usable, x = _entries(batch, scale, width)
        out = pd.DataFrame({"deviation": pd.Series(pd.NA, batch.index, "Int64"), "whitened": None}, index=batch.index)
        far = n * x - sums
        fits = np.square(far.astype(np.float64)).sum(axis=1) < 2.0 ** 63
        out.loc[usable, "deviation"] = pd.Series(np.square(far).sum(axis=1), dtype="Int64").where(fits).array
        out.loc[usable, "whitened"] = pd.Series(list(placed(x)), batch.index[usable], object)
        return out

    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return (rows.select("vec_id", described("vector").alias("of"))
            .select("vec_id", "of.deviation", F.posexplode_outer("of.whitened").alias("place", "whitened"))
            .where("place is not null")
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
