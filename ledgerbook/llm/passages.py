"""Passages that several documents share word for word, from sparse suffix arrays.

Only suffixes that begin at a minimiser are kept: in each run of ``_SPREAD`` places, the one
with the smallest hash of its next words. The choice depends on nothing but the words, so a
passage has the same suffixes wherever it stands, and one at least begins within its first
``_SPREAD`` words. A repeated passage of ``least`` words therefore shows as suffixes that agree
in ``least - _SPREAD + 1`` words. Suffixes whose beginning no other document has are dropped.

The rest are extended to the left and right, as far as they are the first suffix of a passage.
Suffixes that are equal so far count as one. Where they differ, each passage on the way is looked
up among those of all other suffixes, and those that touch become one span. All of this is grouped
minima and joins, so a passage may stand in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage
from ledgerbook.llm.words import Words, mix, slices, split_words, windows

_SPREAD, _SEED_WORDS = 16, 8


def first_suffixes(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each passage of ``least`` words begins, and the place of the first suffix that is kept in it."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    begins = np.flatnonzero(np.arange(len(ends)) + least <= ends)
    if not len(begins):
        return begins, begins
    seeds = windows(words.hashes, _SEED_WORDS)
    n = len(seeds) - _SPREAD + 1
    smallest, ahead = seeds[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, _SPREAD):
        smaller = seeds[i:i + n] < smallest
        smallest[smaller], ahead[smaller] = seeds[i:i + n][smaller], i
    return begins, begins + ahead[begins]


def _beginnings(hashes: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(len(places), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[places + i]
    return mix(out).view(np.int64)


def _suffixes(least: int):
    """(key, beginnings of the suffixes) of each text; a list each, so that a row stays one text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                places = np.unique(first_suffixes(words, least)[1])
                lists = pa.ListArray.from_arrays(np.searchsorted(places, words.first).astype(np.int32),
                                                 pa.array(_beginnings(words.hashes, places, least - _SPREAD + 1)))
                yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "beginnings"])

    return run


def _extended(least: int):
    """The shared suffixes of each text with the passages that they are the first suffix of.

    These begin at ``begin`` and the places after it. ``extent`` is the same for suffixes with the same passages.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                begins, suffix = first_suffixes(words, least)
                places, first, n = np.unique(suffix, return_index=True, return_counts=True)
                shared = np.isin(_beginnings(words.hashes, places, least - _SPREAD + 1), np.asarray(part.column("shared").flatten()))
                passages = windows(words.hashes, least)[begins[np.repeat(shared, n)]]
                begin, n = begins[first[shared]], n[shared]
                edges = np.append(0, n.cumsum())
                extent = mix(mix(passages[edges[:-1]] + n.astype(np.uint64)) + passages[edges[1:] - 1])
                text = np.searchsorted(words.first, begin, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(begin - words.first[text]), pa.array(extent.view(np.int64)),
                     pa.ListArray.from_arrays(edges.astype(np.int32), pa.array(passages.view(np.int64)))],
                    ["key", "begin", "extent", "passages"])

    return run


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50) -> DataFrame:
    """Documents that share a passage of ``least`` words or more with another document.

    A row has the id, n_words shared, ``spans`` (begin and end in words, end not included) and
    ``later``, the spans that remain to be removed if one document keeps each passage. Rows with
    the same id and text are one document; a passage that only one document repeats isn't shared.
    Null, empty and short texts share nothing.
    """
    if least < _SPREAD + _SEED_WORDS - 1:
        raise ValueError(f"passages need {_SPREAD + _SEED_WORDS - 1} words at least")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    suffixes = texts.select("key", "text").mapInArrow(_suffixes(least), "key bigint, beginnings array<bigint>") \
        .select("key", F.explode("beginnings").alias("beginning"))
    common = stage(suffixes.groupBy("beginning").agg(F.min("key").alias("a"), F.max("key").alias("b"))
                   .where("a <> b").select("beginning"), "beginnings")
    shared = stage(suffixes.join(common, "beginning").groupBy("key").agg(F.collect_set("beginning").alias("shared")), "suffixes")
    extended = stage(texts.select("key", "text").dropDuplicates(["key"]).join(shared, "key").mapInArrow(
        _extended(least), "key bigint, begin bigint, extent bigint, passages array<bigint>"), "extended")

    passages = extended.groupBy("extent", "passages").agg(F.min("key").alias("low"), F.max("key").alias("high")) \
        .select("extent", "low", "high", F.posexplode("passages").alias("at", "passage"))
    several = passages.groupBy("passage").agg(F.min("low").alias("least"), F.max("high").alias("most")) \
        .where("least <> most").select("passage", "least")
    found = stage(passages.join(several, "passage").groupBy("extent").agg(F.collect_list(F.struct("at", "least")).alias("found")), "found")

    def span(found: str) -> F.Column:
        """The passages of one suffix overlap, so together they are one span."""
        return F.expr(f"IF(size({found}) = 0, array(), array(struct(begin + array_min({found}.at) AS begin, "
                      f"begin + array_max({found}.at) + {least} AS end)))")

    lists = extended.select("key", "begin", "extent").join(found, "extent") \
        .withColumn("others", F.expr("filter(found, p -> p.least < key)")) \
        .select("key", span("found").alias("spans"), span("others").alias("later")) \
        .groupBy("key").agg(*(F.sort_array(F.flatten(F.collect_list(n))).alias(n) for n in ("spans", "later")))
    merged = stage(lists.withColumns({n: _merge(n) for n in ("spans", "later")}), "spans")
    return texts.select("key", "id").distinct().join(merged, "key").select(
        F.col("id").alias(id_col), F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_words"),
        "spans", "later")


def _merge(spans: str) -> F.Column:
    """Join sorted spans that touch or overlap."""
    @F.arrow_udf("array<struct<begin: bigint, end: bigint>>")
    def merge(lists: pa.Array) -> pa.Array:
        out = []
        for spans in lists.to_pylist():
            joined: list[dict] = []
            for span in spans:
                if joined and span["begin"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(span)
            out.append(joined)
        return pa.array(out, lists.type)

    return merge(spans)
