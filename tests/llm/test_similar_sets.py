import random
import re

from ledgerbook.llm import similar_sets
from ledgerbook.llm.similar_sets import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, n=4):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, percent=85):
    """(id, set size, smallest linked id) by comparing every pair of rows."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) \
                    and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return sorted((key, len(s), least[root(i)]) for i, ((key, _), s) in enumerate(zip(rows, sets)))


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_comparing_every_pair(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").where("doc_id IS NOT NULL")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert found(similar_documents(docs)) == brute_force(rows)


def test_chains_and_odd_rows(spark):
    """Each text of a chain links only to its neighbours; repeated, blank and short texts beside it."""
    words = [f"w{i}" for i in range(260)]
    chain = [(100 - i, " ".join(words[5 * i:5 * i + 150])) for i in range(20)]
    odd = [(200, None), (201, ""), (202, " \t\n"), (203, "Two words"), (204, "two  WORDS"), (205, "one"),
           (206, "É É É É É"), (207, "é é é é é"), (208, "x" * 3_000_000 + " y"), (208, "two words")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in chain + odd], "doc_id long, text string, n_shingles string")
    assert found(similar_documents(docs)) == brute_force(chain + odd)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(None, 2, None), (1, 2, 1)}
    assert similar_documents(docs.limit(0)).count() == 0


def test_copy_without_id_comes_first(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (2, " ".join(words)), (1, " ".join([*words[:-1], "other"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(None, 97, None), (2, 97, 1), (1, 97, 1)}


def test_near_copies_around_the_limit_with_common_passages(spark):
    """Texts of some bases with words changed here and there, and passages that many of them hold."""
    made = random.Random(8)
    word = lambda n: [f"w{made.randrange(10**6)}" for _ in range(n)]
    common = [word(60) for _ in range(3)]
    rows = []
    for base in (word(made.choice((12, 40, 150, 400))) for _ in range(25)):
        for _ in range(10):
            text = list(base)
            for at in made.sample(range(len(text)), len(text) * made.randrange(5) // 100):
                text[at] = word(1)[0]
            rows.append((len(rows), " ".join(text + made.choice(common) * made.randrange(2))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (85, 70):
        assert found(similar_documents(docs, percent=percent)) == brute_force(rows, percent)


def test_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    """Copies of one text with some words changed: those with few changes are similar to each other, others only to the text."""
    made, compared, stage = random.Random(0), [], similar_sets.stage

    def counted(df, label):
        rows = stage(df, label)
        if label == "pairs":
            compared.append(rows.count())
        return rows

    monkeypatch.setattr(similar_sets, "stage", counted)
    rows = [(0, " ".join(f"w{i}" for i in range(300)))]
    for i in range(1, 300):
        text = rows[0][1].split()
        for at in made.sample(range(300), made.choice((1, 1, 2, 2)) * 2):
            text[at] = f"x{i}"
        rows.append((i, " ".join(text)))
    assert found(similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)
    assert sum(compared) < 2 * len(rows)
