import corpus_pipeline
from ledgerbook.llm import bpe


def test_each_stage_takes_effect(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, sf_dirty), "test")
        assert docs.columns == columns
        kept[name] = docs.count()
    sizes = list(kept.values())
    assert sizes == sorted(sizes, reverse=True) and kept["benchmark items"] > 0.75 * kept["language"]
    assert kept["near duplicates"] < kept["language"] and kept["benchmark items"] < kept["near duplicates"]
    assert kept["secrets"] == kept["benchmark items"]
    assert docs.where(r"text rlike 'AKIA[A-Z0-9]{16}|password=[0-9a-f]{18}'").count() == 0
    tokens = corpus_pipeline.token_ids(spark, docs, sf_dirty)
    assert tokens.count() == kept["secrets"] and tokens.where("NOT intact").count() == 0


def test_odd_rows(spark, tmp_path):
    text = " ".join(f"lorem{'abcdefgh'[i % 8]} ipsum{'xyz'[i % 3]}" for i in range(40))
    rows = [(1, text, "aa"), (1, text, "aa"), (2, text, "aa"), (None, text, None), (3, None, "aa"), (4, "", None), (5, "12 34", None)]
    clashing = ["row_key", "row", "_row", "doc", "score", "accepted", "lang_pred", "secrets", "n_candidates"]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in clashing)
    docs = spark.createDataFrame([(*r, None, None, *range(len(clashing))) for r in rows], columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert len(corpus_pipeline.run(spark, str(tmp_path)).collect()) == 1
    for _, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r[c] for c in clashing) for r in kept.collect()} == {tuple(range(len(clashing)))}


def test_no_rows(spark, sf_dirty, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf_dirty}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
