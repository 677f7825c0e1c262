"""Find benchmark items within documents, in Spark expressions only.

A document and an item are compared if the document has enough of the item's runs of five words
to reach the similarity at all. Then windows as long as the item are laid over the document
wherever the two share such a run, and compared with the item by all their five-word runs, each
weighted by how often it occurs. No similar window is lost to an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage

SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words; none for fewer words."""
    run = ", ".join(f"get({words}, i + {k})" for k in range(SHINGLE_WORDS))
    return F.expr(f"IF(size({words}) < {SHINGLE_WORDS}, array(), "
                  f"transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({run})))")


def _counted(shingles: str) -> Column:
    """A set in which the n-th occurrence of a shingle is an element of its own."""
    return F.expr(f"transform({shingles}, (h, i) -> xxhash64(h, size(filter(slice({shingles}, 1, i), g -> g = h))))")


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text."""
    return F.xxhash64(id_col, text_col)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Items that a document holds: its id, item_id, start (the first word's place), similarity and row_key.

    A row for each document and item, with the window that is most similar. Rows of ``docs``
    with the same id but another text are documents of their own. Items of fewer than five words
    and null or shorter texts match nothing.
    """
    tests = items.select(F.col(item_col).alias("item"), _words(F.col(item_text_col)).alias("words")) \
        .where(f"size(words) >= {SHINGLE_WORDS}").distinct() \
        .select("item", F.xxhash64("item", "words").alias("test"), F.size("words").alias("n"), _shingles("words").alias("runs"))
    tests = stage(tests.withColumn("item_shingles", _counted("runs")), "items")
    seeds = tests.select("test", "n", F.posexplode("runs").alias("place", "shingle"))
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A similar window has at least this share of the item's runs, and so has its document.
    places = texts.select("key", _words(F.col("text")).alias("words")) \
        .select("key", F.posexplode(_shingles("words")).alias("at", "shingle")).join(seeds, "shingle") \
        .groupBy("key", "test", "n").agg(F.collect_set("place").alias("shared"), F.collect_set(
            F.greatest(F.col("at") - F.col("place"), F.lit(0))).alias("starts")) \
        .where(f"size(shared) >= {similarity} * (n - {SHINGLE_WORDS - 1}) - 1e-6")
    places = stage(places.groupBy("key").agg(F.collect_list(F.struct("test", "n", "starts")).alias("places")), "places")
    windows = texts.join(places, "key").withColumn("all", _words(F.col("text"))) \
        .select("key", "id", "all", F.explode("places").alias("place")) \
        .select("key", "id", "all", "place.test", "place.n", F.explode("place.starts").alias("start")) \
        .select("key", "id", "test", "start", F.expr("slice(all, start + 1, n)").alias("words")) \
        .withColumn("runs", _shingles("words")).select("key", "id", "test", "start", _counted("runs").alias("shingles"))
    near = stage(windows, "windows").join(tests.select("test", "item", "item_shingles"), "test") \
        .withColumn("similarity", F.expr("size(array_intersect(shingles, item_shingles)) / "
                                         "size(array_union(shingles, item_shingles))")) \
        .where(F.col("similarity") >= similarity)
    best = near.groupBy("key", "id", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), (-F.col("best.col2")).alias("start"),
                       "best.similarity", F.col("key").alias("row_key"))
