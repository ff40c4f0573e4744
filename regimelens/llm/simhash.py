"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each of its 32 two-bit
segments. The Manhattan distance of two embeddings is never more than the number
of differing bits, so a range join on the embeddings finds every close pair, and
the bits themselves are compared only for pairs that this lower bound lets through.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimelens.llm.components import connected_components
from regimelens.llm.texts import text_function
from regimelens.session import cut_lineage

#: For every byte value, which of its eight bits are set, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Every second bit of a 64-bit word, lowest first.
_EVEN = 0x5555555555555555


def simhash(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    A text shorter than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        n = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    octets = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def segment_counts(fingerprint: Column) -> Column:
    """The 32 segment counts in one bigint, each written as 00, 01 or 11.

    In this form the Manhattan distance of two embeddings is the number of
    differing bits between them.
    """
    low = fingerprint.bitwiseAND(F.lit(_EVEN))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_EVEN))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in ``max_bits`` bits or fewer.

    The segments are dealt into ``max_bits + 2`` groups. Embeddings within the
    distance differ in at most ``max_bits`` groups, so they share a grid cell on
    two groups at least.
    """
    n = max_bits + 2
    edges = [64 * i // n // 2 * 2 for i in range(n + 1)]
    groups = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b) for a, b in combinations(groups, 2)]
    points = (fingerprints.select("fingerprint").distinct()
              .withColumn("counts", segment_counts(F.col("fingerprint")))
              .select("fingerprint", "counts", F.posexplode(
                  F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("grid", "cell")))
    a, b = points.alias("a"), points.alias("b")
    far = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    pairs = a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(far) <= max_bits)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per input row: doc_id, fingerprint and component_id.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; component_id is the smallest doc_id reachable over such links, the
    document's own included. Equal fingerprints are joined as one, so a large
    group of copies costs no more than a single text. A null text counts as an
    empty one; texts without words have fingerprint zero and are linked to each
    other. Rows with a null id keep their row and get their component's id.
    Other columns of ``docs`` are not read.
    """
    hashed = text_function(lambda texts: [simhash(t, shingle_words) for t in texts], "long")
    marked = cut_lineage(docs.select(F.col(id_col).alias("doc_id"),
                                     hashed(F.col(text_col)).alias("fingerprint")))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(nodes, max_bits), "a", "b")
    rooted = (nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return (marked.join(found, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
