import random
import re

import xxhash

from ledgerbook.llm.fingerprints import BITS, covering_masks, near_duplicates, near_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def simhash(text, n=4):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=4):
    """Smallest value of each value's group, by comparing every pair."""
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= radius and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {v: root(v) for v in values}


def brute_force(rows):
    prints = [simhash(text) for _, text in rows]
    group = components(sorted(set(prints)))
    least = {}
    for (key, _), p in zip(rows, prints):
        if key is not None:
            least[group[p]] = min(key, least.get(group[p], key))
    return sorted(((key, f"{p:016x}", least.get(group[p])) for (key, _), p in zip(rows, prints)), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_comparing_every_pair(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(near_duplicates(docs)) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (4, " \t\n"), (9, "one"), (8, "ONE"), (7, "two  Words"), (7, "two words"), (None, "two words"),
            (None, "alone without an id here"), (6, "É é É é"), (2, "a b c"), (1, "x" * 2_000_000 + " y" * 70_000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, fingerprint string")
    assert found(near_duplicates(docs)) == brute_force(rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_masks_cover_every_difference():
    chance = random.Random(1)
    for kept in (0, 0x0123456789ABCDEF, (1 << 57) - 1):
        free = [i for i in range(BITS) if not kept >> i & 1]
        masks = covering_masks(kept, 4)
        assert all(m & kept == kept and m % (1 << BITS) != kept for m in masks)
        for _ in range(2_000):
            differing = sum(1 << i for i in chance.sample(free, 4))
            assert any(not m & differing for m in masks)


def test_dense_groups_of_near_values(spark):
    """Values around a few centres, so that groups under a mask are large and only partly connected."""
    chance = random.Random(2)
    values = set()
    for _ in range(2):
        centre = chance.getrandbits(63)
        values |= {centre ^ sum(1 << i for i in chance.sample(range(36), chance.randrange(12))) for _ in range(900)}
    expected = {(v, c) for v, c in components(values).items()}
    linked = {c for v, c in expected if v != c}
    rows = near_groups(spark.createDataFrame([(v,) for v in values], "value long")).collect()
    assert {tuple(r) for r in rows} == {(v, c) for v, c in expected if c in linked}
