from ledgerbook.llm import jobs, language


def test_held_out_accuracy(spark, sf_dirty):
    docs = spark.read.parquet(f"{sf_dirty}/documents.parquet")
    found = jobs.languages(spark, sf_dirty)
    assert found.count() == docs.count()
    tested = found.where("held_out").join(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in tested) >= 0.97 * len(tested)
    assert sum(r.accepted for r in tested) >= 0.98 * len(tested)


def test_odd_texts(spark):
    rows = [(i, t, lang) for lang, words in (("aa", "lorem ipsum dolor"), ("bb", "xyzzy plugh qwfp")) for i, t in enumerate([words] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "123 !!\n", "Lorem", "PLUGH " * 100_000, "a", "漢字"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, score string")
    found = {r.n: r for r in language.predict(docs, model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values()) and not any(found[i].accepted for i in range(3))
    assert language.predict(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark, tmp_path):
    rows = spark.createDataFrame([(1, "12", "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in language.predict(rows, language.train(rows)).collect()}
    assert found == {1: ("und", 0.0, False), 2: ("und", 0.0, True)}
    rows.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.languages(spark, str(tmp_path)).count() == 0


def test_learns_every_labelled_language(spark):
    rows = [(20 * i + k, chr(0x4E00 + i) * 4, f"l{i:03}") for i in range(230) for k in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), epochs=1)
    assert model.languages == [f"l{i:03}" for i in range(230)]
