"""Exact linear-interpolation quantiles without buffering a whole group in one task.

``percentile``/``median`` keep every distinct value of a group in one aggregation
buffer. A regime group holds a large share of all account-days, so at scale that
buffer does not fit. The ``select`` method here is exact with bounded memory:

1. per group, ``percentile_approx`` gives a value ``lo`` just below and ``hi`` just
   above each target rank (its rank error is at most n / accuracy);
2. where so many values may lie between them that gathering them would grow with the
   table, further passes over the rows move ``lo`` and ``hi`` closer together, each to
   about a 250th of the values;
3. a last aggregate counts the values below ``lo``, the values equal to ``lo`` and
   ``hi``, and collects only the values strictly between them;
4. the target order statistics are read from that band (or the single values
   just outside it, which covers rank rounding in small groups).

Where rows belong to many overlapping groups, such as saved selections, the approximate
summaries of all groups do not fit into a task, and Spark sorts every row instead. There
the values are put into buckets before the rows are repeated for their groups (see
:func:`with_bucket`). Counts per group and bucket then tell which few values to sort.

The result interpolates like pandas and DuckDB: position q·(n-1) in ascending order.
If the approximate bounds ever missed the target rank, the query fails loudly
rather than return a wrong value.
"""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.operators.combine import attach_one_row
from regimelens.session import cut_lineage

DEFAULT_ACCURACY = 10000
#: About this many values per group and probability are gathered at most.
GATHERED = 100_000
#: A narrowing pass cuts the values between two bounds into this many parts and keeps about four.
_PARTS = 1000
#: Bounds of this many groups at most are broadcast to the rows.
_BROADCAST_GROUPS = 100_000
#: Buckets of values. For one group, about a hundredth as many values as the table has rows are sorted at most.
BUCKETS = 100


def _interpolate(position: Column, v_low: Column, v_high: Column) -> Column:
    frac = position - F.floor(position)
    return F.when(frac == 0, v_low).otherwise(v_low + (v_high - v_low) * frac)


def _with_bounds(df: DataFrame, bounds: DataFrame, keys: list[str], value: str, groups: int) -> DataFrame:
    """The rows' keys and values beside their group's bounds; a NULL key is a group of its own."""
    renamed = bounds.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)],
                            *[c for c in bounds.columns if c not in keys])
    cond = F.lit(True)
    for j, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{j}"))
    return df.select(*keys, value).join(F.broadcast(renamed) if groups <= _BROADCAST_GROUPS else renamed, cond)


def _target_ranks(q: float) -> tuple[Column, Column, Column]:
    """Position of a quantile among a group's ``n`` ascending values, and the ranks on both sides of it."""
    position = (F.col("n") - 1).cast("double") * F.lit(q)
    low = F.floor(position).cast("long")
    return position, low, F.when(position > low, F.least(low + 1, F.col("n") - 1)).otherwise(low)


def _narrowed(df: DataFrame, bounds: DataFrame, keys: list[str], value: str, probs: list[float],
              groups: int) -> DataFrame:
    """Closer bounds around the same ranks, from one more pass over the rows."""
    x = F.col(value)
    edges = [i / _PARTS for i in range(_PARTS + 1)]
    aggs = [F.first("n").alias("n")]
    for i in range(len(probs)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        inside = (x >= lo) & (x <= hi)
        aggs += [F.first(lo).alias(f"_lo{i}"), F.first(hi).alias(f"_hi{i}"),
                 F.count(F.when(x < lo, 1)).alias(f"_below{i}"), F.count(F.when(inside, 1)).alias(f"_inside{i}"),
                 F.percentile_approx(F.when(inside, x), edges, 10 * _PARTS).alias(f"_edges{i}")]
    counted = _with_bounds(df, bounds, keys, value, groups).groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for i, q in enumerate(probs):
        _, low, high = _target_ranks(q)

        def part(rank: Column, i: int = i) -> Column:
            return (rank - F.col(f"_below{i}")) * F.lit(float(_PARTS)) / F.nullif(F.col(f"_inside{i}"), F.lit(0))

        first, last = F.floor(part(low)) - 1, F.ceil(part(high + 1)) + 1
        at = F.col(f"_edges{i}")
        cols += [F.when(first > 0, F.get(at, first.cast("int"))).otherwise(F.col(f"_lo{i}")).alias(f"_lo{i}"),
                 F.when(last < _PARTS, F.get(at, last.cast("int"))).otherwise(F.col(f"_hi{i}")).alias(f"_hi{i}")]
    return counted.select(*cols)


def rank_bounds(df: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = DEFAULT_ACCURACY,
                gathered: float = GATHERED) -> tuple[DataFrame, int]:
    """Per group: ``n`` and, for each probability i, values ``_lo{i}`` and ``_hi{i}`` around its ranks.

    About ``gathered`` values of a group at most lie strictly between them, however
    large the group is. Also returns the number of groups.
    """
    eps = 3.0 / accuracy
    around = [p for q in probs for p in (max(q - eps, 0.0), min(q + eps, 1.0))]
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.percentile_approx(F.col(value), around, accuracy).alias("_b"))
    cols = [*keys, "n"]
    for i in range(len(probs)):
        cols += [(F.col("_min") if around[2 * i] == 0.0 else F.col("_b")[2 * i]).alias(f"_lo{i}"),
                 (F.col("_max") if around[2 * i + 1] == 1.0 else F.col("_b")[2 * i + 1]).alias(f"_hi{i}")]
    bounds = cut_lineage(stats.select(*cols))
    groups, largest = bounds.agg(F.count("*"), F.max("n")).first()
    between = (largest or 0) * 8 / accuracy
    while between > gathered:
        bounds = cut_lineage(_narrowed(df, bounds, keys, value, probs, groups))
        between *= 5 / _PARTS
    return bounds, groups


def with_bucket(df: DataFrame, value: str, bucket: str, buckets: int = BUCKETS) -> DataFrame:
    """Add the number of the value's bucket: ascending, with about equally many rows in each.

    Equal values share a bucket, so results do not depend on where the buckets end.
    """
    bounds, _ = rank_bounds(df, [], value, [i / buckets for i in range(1, buckets)], gathered=inf)
    ends = F.array_distinct(F.array(*[f"_lo{i}" for i in range(buckets - 1)]))
    joined = attach_one_row(df, bounds.select(ends.alias("_ends")))
    return joined.withColumn(bucket, F.size(F.filter("_ends", lambda e: e < F.col(value)))).drop("_ends")


def _by_buckets(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], bucket: str) -> DataFrame:
    """Quantiles from counts per group and bucket; only the buckets around the target ranks are sorted.

    Equal values are counted before that, however many there are.
    """
    group = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, bucket).agg(
        F.count(value).alias("_c"), F.min(value).alias("_min"), F.max(value).alias("_max"))
    counts = counts.select("*", F.sum("_c").over(group).alias("n"),
                           (F.sum("_c").over(group.orderBy(bucket)) - F.col("_c")).alias("_below"))
    targets = {name: _target_ranks(float(q)) for name, q in probs.items()}
    wanted = reduce(lambda a, b: a | b, [(F.col("_below") <= high) & (F.col("_below") + F.col("_c") > low)
                                         for _, low, high in targets.values()])
    bounds = cut_lineage(counts.groupBy(*keys).agg(
        F.first("n").alias("n"), F.min(F.when(wanted, F.col("_below"))).alias("_below"),
        F.min(F.when(wanted, F.col("_min"))).alias("_lo"), F.max(F.when(wanted, F.col("_max"))).alias("_hi")))
    near = _with_bounds(df, bounds, keys, value, bounds.count()).where(F.col(value).between(F.col("_lo"), F.col("_hi")))
    values = near.groupBy(*keys, "n", "_below", value).agg(F.count("*").alias("_c"))
    end = F.col("_below") + F.sum("_c").over(group.orderBy(value))
    ranked = values.select("*", end.alias("_end"), (end - F.col("_c")).alias("_start"))
    picked = ranked.groupBy(*keys, "n").agg(*[
        F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col(value))).alias(f"_{side}_{name}")
        for name, (_, low, high) in targets.items() for side, rank in (("low", low), ("high", high))])
    found = picked.select(*keys, "n", *[
        _interpolate(position, F.col(f"_low_{name}"), F.col(f"_high_{name}")).alias(name)
        for name, (position, _, _) in targets.items()])
    empty = bounds.where("n = 0").select(*keys, "n", *[F.lit(None).cast("double").alias(name) for name in probs])
    return found.unionByName(empty)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    method: str = "select", accuracy: int = DEFAULT_ACCURACY,
                    gathered: int = GATHERED, bucket: str | None = None) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and one column per named probability.

    ``method="buffer"`` uses Spark's exact ``percentile`` (one buffer per group), which
    is fine for groups known to be small; ``"select"`` is exact with bounded memory.
    Quantiles of a group without values are NULL.

    The groups are counted first. The bounds of up to 100,000 groups are broadcast to
    the rows, so rows are never shuffled by a possibly hot group key; the band aggregate
    then combines map-side.

    ``bucket`` may name the column that :func:`with_bucket` has added to the rows.
    """
    names = list(probs)
    if method == "buffer":
        qs = [float(probs[n]) for n in names]
        agg = df.groupBy(*keys).agg(F.count(value).alias("n"),
                                    F.percentile(F.col(value), qs).alias("_q"))
        return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    if method != "select":
        raise ValueError(f"unknown quantile method {method!r}")
    if bucket:
        return _by_buckets(df, keys, value, probs, bucket)

    bounds, groups = rank_bounds(df, keys, value, [float(probs[n]) for n in names], accuracy, gathered)
    joined = _with_bounds(df, bounds, keys, value, groups)
    x = F.col(value)
    aggs = [F.first("n").alias("n")]
    for i, _ in enumerate(names):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs += [
            F.first(lo).alias(f"_lo{i}"), F.first(hi).alias(f"_hi{i}"),
            F.count(F.when(x < lo, 1)).alias(f"_below{i}"),
            F.max(F.when(x < lo, x)).alias(f"_prev{i}"),
            F.min(F.when(x > hi, x)).alias(f"_next{i}"),
            F.count(F.when(x == lo, 1)).alias(f"_eqlo{i}"),
            F.count(F.when((x == hi) & (hi > lo), 1)).alias(f"_eqhi{i}"),
            F.array_sort(F.collect_list(F.when((x > lo) & (x < hi), x))).alias(f"_band{i}"),
        ]
    banded = joined.groupBy(*keys).agg(*aggs)

    out = [*keys, "n"]
    for i, n in enumerate(names):
        position, k0, k1 = _target_ranks(float(probs[n]))
        below, eqlo = F.col(f"_below{i}"), F.col(f"_eqlo{i}")
        band = F.col(f"_band{i}")
        band_size = eqlo + F.size(band) + F.col(f"_eqhi{i}")

        def at(k: Column) -> Column:
            # Band positions: -1 is the value just below lo, band_size the one just above hi.
            j = k - below
            return (F.when(j == -1, F.col(f"_prev{i}"))
                    .when(j < eqlo, F.col(f"_lo{i}"))
                    .when(j < eqlo + F.size(band), F.element_at(band, (j - eqlo + 1).cast("int")))
                    .when(j < band_size, F.col(f"_hi{i}"))
                    .otherwise(F.col(f"_next{i}")))

        inside = (k0 >= below - 1) & (k1 <= below + band_size)
        result = _interpolate(position, at(k0), at(k1))
        out.append(
            F.when(F.col("n") == 0, F.lit(None).cast("double"))
            .when(inside, result)
            .otherwise(F.raise_error(F.lit(f"quantile band missed the target rank for {n}"))
                       .cast("double"))
            .alias(n))
    return banded.select(*out)


def median(df: DataFrame, keys: list[str], value: str, name: str = "median",
           method: str = "select") -> DataFrame:
    return exact_quantiles(df, keys, value, {name: 0.5}, method=method)
