from ledgerbook.llm import jobs, quality


def test_held_out_accuracy(spark, sf_dirty, data_root):
    labels = spark.read.parquet(f"{sf_dirty}/labels.parquet").where("quality IS NOT NULL")
    found = jobs.quality_scores(spark, sf_dirty)
    assert found.count() == spark.read.parquet(f"{sf_dirty}/documents.parquet").count()
    assert found.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    rows = found.where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in good for b in bad) > 0.93 * len(good) * len(bad)
    assert sum(r.predicted == r.quality for r in rows) > 0.92 * len(rows)


def test_odd_texts(spark):
    texts = [None, "", " ", "é", "$$$", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rules = quality.Rules(["n_words > 0.0D AND symbols_share <= 0.5D"], [2.0], -1.0)
    found = {r.doc_id: r.predicted for r in quality.score(quality.statistics(docs), rules).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 1}
    assert quality.statistics(docs.limit(0)).count() == 0


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some text") for i in range(8)], "doc_id long, text string")
    rows = quality.statistics(docs)
    scores = [r.score for r in quality.score(rows, quality.fit(rows.withColumn("quality", docs.doc_id * 0))).collect()]
    assert len(scores) == 8 and all(abs(s - 0.1) < 1e-9 for s in scores)
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality").limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.quality_scores(spark, str(tmp_path)).count() == 0
