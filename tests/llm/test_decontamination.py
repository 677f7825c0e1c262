import random
import re
from collections import Counter

from ledgerbook.llm.decontamination import find_leaks


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(docs, items):
    """Compare every item with every window of its length that shares a shingle."""
    found = set()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    items = [(i, w, shingles(w)) for i, t in items if len(w := split(t)) >= 5]
    for doc, text in docs:
        words = split(text)
        has = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        for item, own, target in items:
            if has.isdisjoint(target):
                continue
            for s in range(max(1, len(words) - len(own) + 1)):
                window = shingles(words[s:s + len(own)])
                if (window & target).total() >= 0.8 * (window | target).total():
                    found.add((doc, item))
    return found


def test_equals_comparing_every_window(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf_dirty}/benchmark.parquet").select("item_id", "text")
    found = find_leaks(docs, items).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs == brute_force([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()]) and pairs


def test_near_copies_and_odd_rows(spark):
    item = [f"w{i}" for i in range(60)]
    changed = [*item[:30], "other", *item[31:]]
    halved = item[:30]
    texts = [" ".join(["x"] * 7 + w + ["y"] * 9) for w in (item, changed, halved)]
    rows = [(1, texts[0].upper()), (2, texts[1]), (3, texts[2]), (4, None), (5, ""), (6, "w1 w2"), (None, texts[0]),
            (7, "z " * 200_000 + texts[0]), (1, "same id"), (2, texts[1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, " ".join(item)), (11, "w1 w2"), (12, None), (13, "q " * 20)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, round(r.similarity, 2)) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 10): (7, 1.0), (2, 10): (7, 0.84), (None, 10): (7, 1.0), (7, 10): (200_007, 1.0)}
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_items_with_changed_last_words(spark):
    """Every copy that just reaches the similarity is found."""
    made = random.Random(5)
    docs, items = [], []
    for i in range(3000):
        n = made.choice((22, 31, 49))
        words = [f"{made.getrandbits(40):x}" for _ in range(n)]
        changed = (n - 4) // 9  # (m - c) / (m + c) = 0.8 for m runs of which c differ
        items.append((i, " ".join(words)))
        docs.append((i, " ".join(["before", *words[:n - changed], *(f"other{k}" for k in range(changed)), "after"])))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(3000)]
