"""Prepare a corpus for language-model training: from raw documents to token ids.

Each stage is a function of (spark, docs, tables_dir) and works on all that the stage before
it kept. ``run`` writes each stage's rows as Parquet and reads them again for the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.llm import bpe, decontamination, language, secrets
from ledgerbook.llm.similar_sets import similar_documents
from ledgerbook.llm.staging import stage


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, so that no name of its columns meets one that a stage adds."""
    return docs.select(F.struct(*docs.columns).alias("doc"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no language that is likely enough.

    Null and empty texts have no letters. Repeated rows are judged alike. Where no document has a
    language to learn from, all with letters stay.
    """
    return language.predict(_packed(docs), language.train(docs), "doc.text").where("accepted").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Documents without words are in no group. Of rows that repeat an id and its text, one stays.
    """
    rows = _packed(docs).withColumn("row", F.xxhash64("doc.doc_id", "doc.text"))
    groups = stage(similar_documents(rows, "row", "doc.text", words=5, percent=80).groupBy("row")
                   .agg(F.count("*").alias("n"), F.min("component_id").alias("kept")), "groups")
    single = rows.join(groups.where("row <> kept OR n > 1").select("row"), "row", "left_anti")
    repeated = rows.join(groups.where("row = kept AND n > 1").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, word for word or nearly so.

    Null and empty texts hold none and stay. Rows that repeat an id and its text stay or go together.
    """
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = stage(leaks.select(F.col("row_key").alias("row")).distinct(), "leaks")
    rows = _packed(docs).withColumn("row", decontamination.row_key("doc.doc_id", "doc.text"))
    return rows.join(found, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of each credential; the documents stay.

    Null and empty texts stay as they are, repeated rows change alike, and n_chars follows the text.
    """
    rows = _packed(docs).withColumn("text", F.col("doc.text"))
    found = secrets.redact(secrets.find_secrets(rows, secrets.train(secrets.findings(docs))))
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return found.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts. ``intact`` says that the ids decode to the same text.

    Null and empty texts have no tokens; each repeated row has its own.
    """
    ranks = bpe.read_ranks()
    rows = docs.select("doc_id", "lang", "source", "text", bpe.encoder(ranks)("text").alias("token_ids"))
    intact = bpe.decoder(ranks)("token_ids") == F.coalesce("text", F.lit("")).cast("binary")
    return rows.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
