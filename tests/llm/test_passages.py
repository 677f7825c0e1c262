import random
import re

from ledgerbook.llm.passages import shared_passages


def brute_force(rows, least=50):
    """Words of each row that lie in a window of ``least`` words which another document has."""
    rows = sorted(set(rows), key=str)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    owners = {}
    for i, words in enumerate(texts):
        for s in range(len(words) - least + 1):
            owners.setdefault(tuple(words[s:s + least]), set()).add(i)
    found = {}
    for i, words in enumerate(texts):
        covered = {x for s in range(len(words) - least + 1) if len(owners[tuple(words[s:s + least])]) > 1 for x in range(s, s + least)}
        if covered:
            found.setdefault(rows[i][0], []).append(covered)
    return found


def spans_of(df):
    found = {}
    for row in df.collect():
        words = {x for s in row.spans for x in range(s.begin, s.end)}
        assert len(words) == row.n_words and {x for s in row.later for x in range(s.begin, s.end)} <= words
        found.setdefault(row.doc_id, []).append(words)
    return found


def test_equals_comparing_every_window(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").select("doc_id", "text")
    assert spans_of(shared_passages(docs)) == brute_force([tuple(r) for r in docs.collect()])


def test_passages_at_the_limit_and_odd_rows(spark):
    made = random.Random(5)
    word = lambda n: [f"w{made.randrange(10**6)}" for _ in range(n)]
    rows = [(1, None), (2, ""), (3, "a b c"), (4, "same " * 300), (5, "same " * 51), (None, "none")]
    for i in range(40):
        passage = word(48 + i % 5)
        rows += [(100 + 2 * i + k, " ".join(word(made.randrange(30)) + passage + word(made.randrange(30)))) for k in (0, 1)]
    inner = word(70)  # three texts share different parts of one passage
    rows += [(10, " ".join(inner)), (11, " ".join(inner[:55] + word(9))), (12, " ".join(word(9) + inner[12:])), (10, " ".join(inner))]
    rows.append((13, " ".join(2 * word(60))))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    assert spans_of(shared_passages(docs)) == brute_force(rows)
    assert shared_passages(docs.limit(0)).count() == 0


def test_a_passage_of_most_documents_with_other_words_around(spark):
    made = random.Random(8)
    word = lambda n: [f"w{made.randrange(10**6)}" for _ in range(n)]
    passage = word(90)
    rows = []
    for i in range(300):  # most hold the whole passage, some a part that reaches the limit or misses it
        first = made.choice((0, 0, 0, made.randrange(60)))
        rows.append((i, " ".join(word(made.randrange(40)) + passage[first:first + made.choice((90, 90, 49, 50))] + word(made.randrange(40)))))
    assert spans_of(shared_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_one_document_keeps_each_passage(spark):
    text = " ".join(f"v{i}" for i in range(80))
    found = shared_passages(spark.createDataFrame([(i, text + f" {i}") for i in range(9)], "doc_id long, text string")).collect()
    assert len(found) == 9 and sum(not r.later for r in found) == 1
