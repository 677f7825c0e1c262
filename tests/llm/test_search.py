import random
import re
from collections import Counter
from math import floor, log

from ledgerbook.llm import search as module
from ledgerbook.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_force(docs, items, top=10):
    """Score every document for every item."""
    counts = [(key, terms(text)) for key, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in dict.fromkeys(items):
        scored = []
        for key, c in counts:
            m = 25 + (75 * c.total() * n_docs) // max(n_terms, 1)
            score = sum(n * floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t, n in terms(text).items() if c[t])
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        out += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_scoring_every_document(spark, sf_dirty):
    docs, items = (spark.read.parquet(f"{sf_dirty}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()],
                           [(r.item_id, r.text) for r in items.select("item_id", "text").collect()])
    assert found(search(docs.repartition(5), items)) == expected


def test_ties_repeats_and_odd_rows(spark):
    docs = [(9, "Red fox"), (3, "red FOX"), (3, "red fox"), (None, "red fox"), (4, None), (5, ""), (6, "... --"), (7, "É é e"), (8, "fox " * 300_000),
            *((100 + i, "common word") for i in range(20))]
    items = [(1, "red-fox, fox"), (1, "red-fox, fox"), (1, "common"), (2, "absent"), (3, None), (4, ""), (None, "é"), (5, "common word red")]
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, rank int")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    assert found(search(frame, asked)) == brute_force(docs, items)
    assert search(frame.limit(0), asked).count() == search(frame, asked.limit(0)).count() == 0


def test_small_batches_and_blocks(spark, monkeypatch):
    """Many batches in a task and several blocks of items give the same ranking."""
    chance = random.Random(3)
    text = lambda n: " ".join(f"w{int(chance.paretovariate(0.6)) % 400}" for _ in range(n))
    docs, items = [(i, text(chance.randrange(1, 60))) for i in range(700)], [(i, text(40)) for i in range(9)]
    monkeypatch.setattr(module, "BLOCK_BYTES", 500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert found(search(spark.createDataFrame(docs, "doc_id long, text string").coalesce(2),
                            spark.createDataFrame(items, "item_id long, text string"))) == brute_force(docs, items)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
