import re

import pyarrow as pa

from ledgerbook.llm.repetition import longest_repeats, repetition_rules
from ledgerbook.llm.words import split_words

ODD = [None, "", " \n ", "one", "a a a a a a a a a a a a", "x y z " * 40, "é\né\n\n \n \né",
       "a b c d e f g h i\n# <b> | a b c d e f g h i", "w " * 3000 + "x" * 100_000]


def brute_force(text, least=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, longest = len(words), [0] * len(words)
    for i in range(n):
        for j in range(i):
            k = 0
            while i + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    windows = {x for i in range(n) if longest[i] >= 8 for x in range(i, i + 8)}
    spans = {x for i in range(n) if longest[i] >= least for x in range(i, i + longest[i])}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(windows), len(spans), max(longest, default=0))


def test_equals_comparing_every_pair_of_words(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").where("n_chars < 2000 OR text IS NULL").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-i, t) for i, t in enumerate(ODD[:-1])], docs.schema))
    for row in repetition_rules(docs.withColumn("kept", docs.doc_id)).collect():
        assert tuple(
            row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
                             "longest_repeat")) == brute_force(row.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)


def test_long_repeats():
    found = longest_repeats(split_words(pa.array([ODD[-1], "a b", "a b"])))
    assert found.tolist() == [2999, *range(2999, 0, -1), 0, 0, 0, 0, 0]


def test_no_rows(spark):
    assert repetition_rules(spark.createDataFrame([], "text string")).count() == 0
