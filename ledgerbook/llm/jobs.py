"""Jobs of the text operators over the tables of one folder: (spark, tables_dir) to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.llm import (bpe, decontamination, fingerprints, html, language, passages, quality, repetition, search,
                            secrets, similar_sets)
from ledgerbook.llm.staging import stage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three folds of four; ``held_out`` marks the fourth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold(4) == 2)
    return language.predict(docs.drop("lang"), language.train(docs.where("NOT held_out"))).drop("text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two folds of three."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(3) == 1)
    rows = stage(quality.statistics(docs).drop("text"), "statistics")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality.fit(rows.where("NOT held_out").join(labels, "doc_id"))
    return quality.score(rows, rules).select("doc_id", "held_out", "score", "predicted")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_sets.similar_documents(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    ranks = bpe.read_ranks(tokenizer_dir)
    tokens = _table(spark, tables_dir, "documents").select("doc_id", bpe.encoder(ranks)("text").alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2(bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document by how much of it is repeated."""
    return repetition.repetition_rules(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.main_text(_table(spark, tables_dir, "pages"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return secrets.find_secrets(docs, secrets.train(secrets.findings(docs))).drop("text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("row_key")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in four bits at most."""
    return fingerprints.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
