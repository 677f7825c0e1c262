from hashlib import sha256

from ledgerbook.llm.manifest import verify


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of a list of digests, and for each the digests beside it on the way up with its place among them."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for place in range(len(run)):
                for i in below[at + place]:
                    ways[i].append((run[:place], run[place + 1:]))
        nodes = [digest(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
        below = [sum(below[at:at + 8], []) for at in range(0, len(below), 8)]
    return nodes[0], ways


def expected(rows):
    """What a plain walk through every tree gives for (doc_id, source, lang, n_chars, text, found_text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(r[:5]) for r in groups[g]]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    out = []
    for g, further in zip(names, above):
        for row, way in zip(groups[g], trees[g][1]):
            folded, beside = leaf((*row[:4], row[5])), ""
            for before, after in way + further:
                folded = digest(*before, folded, *after)
                beside += "".join(before + after)
            out.append((row[0], leaf(row[:5]), trees[g][0], root, digest(beside), folded, folded == root))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, found_text string")
    assert sorted(map(tuple, verify(docs.repartition(3), "found_text").collect()), key=str) == sorted(expected(rows), key=str)


def test_equals_a_plain_walk(spark, sf_dirty):
    """Every seventh text is found changed."""
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    check(spark, [(*r, (r.text or "") + "!" if i % 7 == 0 else r.text) for i, r in enumerate(docs)])


def test_sizes_of_trees(spark):
    """Groups of one, eight, nine and 65 documents, and more groups than one node has children."""
    sizes = {None: 9, "": 1, "a": 8, "é": 65, "b": 64} | {f"l{i}": 1 for i in range(6)}
    rows = [(100 * k + i, "s", g, i, f"text {i}", f"text {i}") for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (None, None, None, None, None, ""), (1, "s", "en", 3, "abc", "abc"),
            (1, "s", "en", 3, "abc", "abc"), (1, "s", "en", 3, "abd", "abc"), (2, "", "en", 0, "", None), (3, "s", "en", 9, "ü" * 999_999, "ü")]
    check(spark, rows)


def test_one_document_and_none(spark):
    check(spark, [(7, "s", "en", 3, "abc", "abd")])
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string, found_text string")
    assert verify(docs, "found_text").count() == 0
