"""Order-dependent quantities without a global single-partition window.

A window with no partition key sends every row to one task. Both helpers here
split the ordered domain into buckets first, so only bucket totals (a table
bounded by the bucket count) are ordered globally, and rows are ranked or
summed inside their own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.operators.combine import attach_one_row

DEFAULT_BUCKETS = 256
HASH_BUCKET_BITS = 12


def running_sum_before(df: DataFrame, order_col: str, value_cols: list[str],
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows whose ``order_col`` is strictly smaller.

    Rows with equal ``order_col`` values contribute nothing to each other.
    Bucket edges are approximate quantiles of ``order_col``; equal values always
    share a bucket, so the result is exact whatever the edges are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.agg(F.percentile_approx(order_col, probs, 10 * buckets).alias("_edges"))
    x = F.col(order_col)
    tagged = attach_one_row(df, edges).withColumn(
        "_bucket", F.size(F.filter(F.array_distinct("_edges"), lambda e: e < x))).drop("_edges")
    # Per bucket and value: totals, then strictly-before sums inside the bucket.
    per_value = tagged.groupBy("_bucket", order_col).agg(*[F.sum(v).alias(v) for v in value_cols])
    w_in = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    inside = per_value.select("_bucket", order_col, *[
        F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"_in_{v}") for v in value_cols])
    totals = tagged.groupBy("_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(w_b), F.lit(0)).alias(f"_off_{v}") for v in value_cols])
    joined = (tagged.join(inside, ["_bucket", order_col], "inner")
              .join(F.broadcast(offsets), "_bucket", "inner"))
    return joined.select(*df.columns, *[
        (F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"{v}_before") for v in value_cols])


def hash_rank(df: DataFrame, keys: list[str], hash_col: str, tie_cols: list[str],
              bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``rank``: 1-based position within ``keys`` in (hash, tie columns) order.

    The top ``bits`` of the 64-bit hash bucket the rows; since those bits are
    monotone in the hash, the global order is (bucket, hash, ties). Bucket sizes
    are counted, their running offsets computed over the small count table, and
    each row is numbered inside its own (keys, bucket) partition.
    """
    tagged = df.withColumn("_hb", F.shiftright(F.col(hash_col), 64 - bits))
    counts = tagged.groupBy(*keys, "_hb").agg(F.count(F.lit(1)).alias("_c"))
    w_off = Window.partitionBy(*keys).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_hb", F.coalesce(F.sum("_c").over(w_off), F.lit(0))
                            .alias("_off"))
    w_in = Window.partitionBy(*keys, "_hb").orderBy(hash_col, *tie_cols)
    ranked = tagged.withColumn("_rn", F.row_number().over(w_in))
    return (ranked.join(offsets, [*keys, "_hb"], "inner")
            .withColumn("rank", (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_hb", "_rn", "_off"))
