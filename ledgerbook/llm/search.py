"""Ranked lexical search: the best documents for each of a set of queries.

Every document is read once: its counts of the queries' terms are stored, and with them the totals that
the scores need. Each task then ranks its documents for every query and keeps the best; a last step ranks
what the tasks have kept. So no document is paired with a query outside a task.

Within a task, the documents of a query are grouped by a bitmap of the terms they hold. The terms of a
bitmap bound the score of its whole group. Groups are scored from the highest bound down, and a query is
finished as soon as no other group can reach its last place.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage
from ledgerbook.llm.words import Words, raw_text, slices, split_words

#: Bytes of query text that are worked through at a time.
BLOCK_BYTES = 8 << 20
#: Documents that are ranked at a time, and groups of tasks in the first of two final rankings.
_DOCUMENTS, _SPREAD = 10_000, 64
#: A term is a longest run of ASCII letters, digits and bytes of other characters; only A-Z are lowered.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_SHAPE = "n bigint, terms array<int>, counts array<bigint>"


def split_terms(texts: pa.Array) -> Words:
    """Hash every term of the texts; null texts have none."""
    data, at = raw_text(texts)
    plain = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(plain)))


def _counted(vocabulary: np.ndarray):
    """Each document's number of terms and its counts of the vocabulary's terms, which are sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_terms(part.column("text"))
                n = np.diff(words.first)
                at = np.searchsorted(vocabulary, words.hashes)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
                cells, counts = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + at[known], return_counts=True)
                rows, terms = np.divmod(cells, max(len(vocabulary), 1))
                offsets = np.searchsorted(rows, np.arange(len(n) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["id", "n", "terms", "counts"])

    return run


class _Postings:
    """A batch of documents by term: which documents hold a term, and how much it is worth in each."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        counts = batch.column("counts")
        rows = np.repeat(np.arange(len(counts)), np.asarray(counts.value_lengths()))
        terms, tf = np.asarray(batch.column("terms").flatten()), np.asarray(counts.flatten())
        length = np.array([25 + 75 * n * n_docs // n_terms for n in batch.column("n").to_pylist()], np.int64)
        worth = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[rows]))
        by_term = np.argsort(terms, kind="stable")
        self.rows, self.worth = rows[by_term], worth[by_term]
        self.edges = np.searchsorted(terms[by_term], np.arange(len(weights) + 1))
        self.ids = batch.column("id")
        self.order = np.asarray(self.ids.fill_null(-(1 << 63)))

    def of(self, terms: np.ndarray) -> np.ndarray:
        """The worth of each of some terms (columns) in each document (rows)."""
        first, n = self.edges[terms], self.edges[terms + 1] - self.edges[terms]
        at = np.repeat(first - n.cumsum() + n, n) + np.arange(n.sum())
        out = np.zeros((len(self.ids), len(terms)), np.int64)
        out[self.rows[at], np.repeat(np.arange(len(terms)), n)] = self.worth[at]
        return out


class _Best:
    """The best documents of one query so far, as (-score, order of the id, id)."""

    def __init__(self, terms: np.ndarray, repeats: np.ndarray, top: int):
        self.terms, self.repeats, self.top = terms, repeats, top
        self.rows: list[tuple[int, int, int | None]] = []

    def least(self) -> int:
        """The score that a further document must reach."""
        return -self.rows[-1][0] if len(self.rows) == self.top else 1

    def rank(self, docs: _Postings) -> None:
        parts = docs.of(self.terms) * self.repeats
        bits = np.packbits(parts > 0, axis=1)
        masks, group = np.unique(bits.view(f"V{bits.shape[1]}").ravel(), return_inverse=True)
        held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(self.terms))
        bound = held @ parts.max(axis=0)
        members, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))
        for mask in np.argsort(-bound, kind="stable"):
            if bound[mask] < self.least():
                return
            rows = members[ends[mask - 1] if mask else 0:ends[mask]]
            score = parts[rows].sum(axis=1)
            rows, score = rows[score >= self.least()], score[score >= self.least()]
            if len(rows):
                best = np.lexsort((docs.order[rows], -score))[:self.top]
                new = [(-int(score[i]), int(docs.order[rows[i]]), docs.ids[int(rows[i])].as_py()) for i in best]
                self.rows = sorted(self.rows + new, key=lambda r: r[:2])[:self.top]


def _ranked(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of a task for each query: (query, id, score)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(*q, top) for q in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCUMENTS):
                docs = _Postings(batch.slice(at, _DOCUMENTS), weights, n_docs, n_terms)
                for query in best:
                    query.rank(docs)
        found = [(k, row[2], -row[0]) for k, query in enumerate(best) for row in query.rows]
        if found:
            query, ids, score = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, pa.int64()), pa.array(score, pa.int64())],
                                             ["query", "id", "score"])

    return run


def _blocks(queries: DataFrame) -> Iterator[pa.Table]:
    """The queries in blocks of about ``BLOCK_BYTES`` of text, divided by hash."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        yield queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).orderBy("item", "text").toArrow()


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` documents with the highest scores for each item: (item id, rank, document id, score).

    Document ids are whole numbers. A score sums, over the terms of the item and with their repeats, the term's
    rarity times its frequency in the document, damped by the document's length. Only scores above 0 count, so an
    item may have fewer documents or none. Equal scores are ranked by ascending id, a null id first. Null and empty
    texts hold no terms. Repeated documents are ranked each on its own; repeated items count once, and items with the
    same id and different texts each have their own ranking.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    queries = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    found = None
    for block in _blocks(queries):
        ranked = _search_block(texts, block, top, queries.schema["item"].dataType.simpleString())
        found = ranked if found is None else found.union(ranked)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(texts: DataFrame, block: pa.Table, top: int, item_type: str) -> DataFrame:
    spark = texts.sparkSession
    words = split_terms(pc.cast(block["text"], pa.large_string()).combine_chunks())
    vocabulary = np.unique(words.hashes)
    counted = stage(texts.mapInArrow(_counted(vocabulary), f"id bigint, {_SHAPE}"), "counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    by_term = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[by_term["term"].to_numpy()] = by_term["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    own = [np.unique(np.searchsorted(vocabulary, words.hashes[a:b]), return_counts=True) for a, b in zip(words.first[:-1], words.first[1:])]
    asked = [k for k, q in enumerate(own) if len(q[0])]
    kept = counted.where(F.size("terms") > 0).mapInArrow(
        _ranked([own[k] for k in asked], weights, n_docs, n_terms, top), "query int, id bigint, score bigint")
    for part in ([F.pmod(F.xxhash64("id"), F.lit(_SPREAD))], []):
        places = Window.partitionBy("query", *part).orderBy(F.desc("score"), "id")
        kept = kept.withColumn("rank", F.row_number().over(places)).where(f"rank <= {top}")
    names = spark.createDataFrame([(k, block["item"][j].as_py()) for k, j in enumerate(asked)], f"query int, item {item_type}")
    return kept.join(F.broadcast(names), "query").select("item", "rank", "id", "score")
