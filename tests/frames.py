"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """Folder of one test table set, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(base_dir: str, sql: str, tables=("fills", "sentiment_index", "regime_guidance",
                                               "archetype_guidance", "view_filters")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x in map(_norm, row))


def _one_rounding_step(x: float, y: float) -> bool:
    """True when x and y are both rounded to d places and differ by one step.

    A mean whose exact value sits on a rounding tie can land on either side
    depending on summation order, so the two engines may differ by one step.
    """
    for d in (2, 3, 4):
        unit = 10.0 ** -d
        on_grid = all(abs(v / unit - round(v / unit)) < 1e-6 for v in (x, y))
        if on_grid and abs(abs(x - y) - unit) < unit * 1e-6:
            return True
    return False


def assert_rows_match(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Multiset equality of rows; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            nx, ny = _norm(x), _norm(y)
            if nx[0] == "n" and ny[0] == "n" and isinstance(nx[1], float) and isinstance(ny[1], float):
                assert (math.isclose(nx[1], ny[1], rel_tol=rel, abs_tol=abs_tol)
                        or _one_rounding_step(nx[1], ny[1])), (ra, re_)
            else:
                assert nx == ny, (ra, re_)
