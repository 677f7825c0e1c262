import hashlib
import random
import time

import pytest
import tiktoken

from ledgerbook.llm import bpe, jobs


@pytest.fixture(scope="module")
def model():
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe._ranks(bpe.read_ranks()), special_tokens={})


def test_stretches_have_the_pieces_of_the_text():
    made = random.Random(7)
    several = 0
    for size in range(0, 600, 3):
        text = "".join(made.choices(["a", "é", " ", "  ", "\n", "7", "!", "'s", "'", "word" * 9], k=size))
        for chunk, overlap in ((5, 2), (17, 6), (40, 40)):
            parts = bpe.stretches(text, chunk, overlap)
            several += len(parts) > 2
            assert "".join(parts) == text
            assert [x for part in parts for x in bpe._split.findall(part)] == bpe._split.findall(text)
    assert several > 300


def test_round_trip_equals_tokenizer(spark, sf_dirty, model, tmp_path):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " \n  "), (-4, "<|endoftext|> 🙂\u0000x"), (-5, "ab c" * 100_000),
           (-6, "x" * 200_000), (-7, " " * 200_000 + "y"), (None, "no id"), (-2, "")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    text = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()): r.text or "" for r in docs.collect()}
    rows = jobs.token_round_trip(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = model.encode_ordinary(text[row.doc_id, row.decoded_sha256])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.token_round_trip(spark, str(tmp_path)).count() == 0


def test_long_runs_take_linear_time(model):
    for text in (" " * 3_000_000 + "y", "a\x1c\n" + "\n " * 400_000 + "\nb", "\u3000" * 3000, "ab \x85" + " \t" * 900 + " 7"):
        ids = [i for part in bpe.stretches(text) for i in bpe._encode(bpe.read_ranks(), part)]
        assert model.decode(ids) == text
        if len(text) < 100_000:
            assert ids == model.encode_ordinary(text)
    started = time.process_time()
    assert "".join(bpe.stretches("x" * 16_000_000)) == "x" * 16_000_000
    assert time.process_time() - started < 15
