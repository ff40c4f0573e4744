"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from regimelens.llm.simhash import near_duplicates, simhash


def plain_simhash(text: str) -> int:
    """The fingerprint bit by bit, as its definition reads."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over pairs of fingerprints that differ in two bits or fewer."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(100, 400))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [texts[0]] * 6 + ["", None, " \t\n", "One", "one", "two Words", "É x É", "a b c " * 9000]
    rows = [(i * 3 + 1, t, "mine", "theirs") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t or "") for i, t, *_ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == groups(prints)
    assert len({r.component_id for r in got.values()}) < len(rows) - 10


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], docs.schema)
    assert sorted(r.component_id for r in near_duplicates(docs).collect()) == [7, 7, 7]


def test_one_bit_is_one_word():
    assert simhash("a") == (xxhash.xxh64_intdigest(b"a", 42) + 2 ** 63) % 2 ** 64 - 2 ** 63
