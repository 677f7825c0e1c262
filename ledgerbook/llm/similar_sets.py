"""Exact join of documents by the Jaccard similarity of their word n-grams.

The join enumerates partition signatures. Sets are put in bands by size. Within a band,
two sets that reach the similarity differ in at most k shingles, so when the shingles'
hashes are dealt into more than k parts, at least one part is equal in both. One part
in each pair of neighbouring parts is left out in turn, and what remains is hashed to a
signature. Similar sets therefore always share a signature, and no other pairs are tried.

* There are more parts than can differ, so similar sets share several signatures. Each set leaves
  out as many of its most frequent ones, less one: the rarest that two similar sets share stays in both.
* Equal sets are one set from the start; a task emits the signatures of a set once.
* Each set is first compared with a single one: of those it shares a signature with, the one that
  shares the most with others. In a large group of near copies that is the text they come from or one
  close to it, so this connects nearly all of them. Other pairs are compared after that only where they are not yet connected. A pair that shares
  several signatures is left to an earlier one wherever the few before show that there is one.
* Pairs are left out only if their sizes or parity sketches rule the similarity out. A parity
  differs only where the sets do, so this loses none.
* What is left is checked on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerbook.llm.components import components
from ledgerbook.llm.staging import stage
from ledgerbook.llm.words import mix, shingle_set, slices, split_words

_SKETCH = [f"s{i}" for i in range(8)]
#: Bits of a second sketch, which also tells sets of many thousand shingles apart.
_FINE_BITS = 1 << 13
#: Signatures of a set that are remembered at its next one, to meet a pair once and not at each.
_BEFORE = 16
#: Parts beyond those that can differ, as a share of them.
_SPARE = 0.25


def band_limits(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Largest size of each band; a set's partners lie in its own band or one beside it."""
    limits = [1]
    while limits[-1] < largest:
        limits.append((limits[-1] + 1) * 100 // percent)
    return np.array(limits)


def signatures(shingles: np.ndarray, percent: int, limits: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The signatures of a set for its own band and the next larger one, and how many it may leave out.

    Similar sets have at least ``spare`` equal parts. Empty parts are equal in very many sets, so they
    give signatures only in sets that have ``spare`` of them. In all others the parts that aren't empty
    and equal number at least ``spare`` less the empty ones, and all of these but one may be left out.
    """
    found = []
    own = int(np.searchsorted(limits, len(shingles)))
    for band in (own, own + 1):
        most = (100 - percent) * 2 * int(limits[band]) // (100 + percent)
        differing = (100 - percent) * int(limits[own] + limits[band]) // (100 + percent)
        if differing == 0:  # only equal sets are similar enough
            continue
        parts = 2 * (int(most * (1 + _SPARE)) // 2 + 2)
        spare = parts - differing
        part = (shingles % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mix(shingles))
        sums += np.arange(parts, dtype=np.uint64) << np.uint64(32)
        filled = np.bincount(part, minlength=parts) > 0
        more = spare - (parts - np.count_nonzero(filled))
        if more > 0:
            sums = sums[filled]
        found.append((max(more - 1, 0), mix(mix(sums) + np.uint64(band))))
    return found


def parity_sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Bit i is the parity of the number of shingles that hash to i."""
    at = (mix(shingles) >> np.uint64(20)).astype(np.int64) % bits
    odd = (np.bincount(at, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int | None], list[bool]]]:
    """Rows with their shingle sets, the sets' ids, and whether this task first meets a set, in a row with an id."""
    seen: set[int | None] = {None}
    for batch in batches:
        for part in slices(batch, "text"):
            w = split_words(part.column("text"), lower=True)
            sets = [shingle_set(w.hashes[a:b], words) for a, b in zip(w.first[:-1], w.first[1:])]
            ids = [_set_id(s) if len(s) else None for s in sets]
            new = []
            for key, known in zip(ids, part.column("id").is_valid().to_pylist()):
                new.append(known and key not in seen)
                if known:
                    seen.add(key)
            yield part, sets, ids, new


def _features(words: int):
    """Size, id and sketches of each text's set; the sketches only where a task first meets the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets, ids, new in _sets(batches, words):
            sketch = np.array([parity_sketch(s, 64 * len(_SKETCH)) if n else np.zeros(len(_SKETCH), np.int64)
                               for s, n in zip(sets, new)]).reshape(-1, len(_SKETCH))
            fine = [parity_sketch(s, _FINE_BITS) if n else None for s, n in zip(sets, new)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(ids, pa.int64()),
                 *map(pa.array, sketch.T), pa.array(fine, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_id", *_SKETCH, "fine"])

    return run


def _signatures(words: int, percent: int):
    """The signatures of each set for each band, once for each task that meets it."""
    limits = band_limits(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets, ids, new in _sets(batches, words):
            found = [(i, k, more, s.view(np.int64)) for x, i, n in zip(sets, ids, new) if n
                     for k, (more, s) in enumerate(signatures(x, percent, limits))]
            yield pa.RecordBatch.from_arrays([pa.array([f[j] for f in found], kind) for j, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())))], ["set_id", "band", "more", "signatures"])

    return run


def _compare(words: int, percent: int):
    """Keep the pairs (a, b) of sets that are similar enough by their texts x and y."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "x"):
                sides = [split_words(part.column(c), lower=True) for c in ("x", "y")]
                kept = []
                for i, ids in enumerate(zip(part.column("a").to_pylist(), part.column("b").to_pylist())):
                    x, y = (shingle_set(w.hashes[w.first[i]:w.first[i + 1]], words) for w in sides)
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    # Another text may have the same id.
                    kept.append(ids == (_set_id(x), _set_id(y)) and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are ``percent`` % similar.

    Returns a row for each row of ``docs``: the id, n_shingles (size of its set) and
    component_id (the smallest id that links reach, its own included). Null and blank
    texts have no shingles and link to nothing; a text of fewer words is one shingle.
    Rows without an id take no part and have no component. Rows that repeat an id are
    documents of their own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketch = ", ".join(f"{s} bigint" for s in _SKETCH)
    features = stage(texts.mapInArrow(
        _features(words), f"id {id_type}, n_shingles bigint, set_id bigint, {sketch}, fine array<bigint>"), "features")
    known = features.where("id IS NOT NULL AND set_id IS NOT NULL")
    same = Window.partitionBy("signature")
    frequent = Window.partitionBy("set_id", "band").orderBy(F.desc("n"), "signature")
    members = stage(
        texts.where("id IS NOT NULL").mapInArrow(
            _signatures(words, percent), "set_id bigint, band int, more int, signatures array<bigint>")
        .select("set_id", "band", "more", F.explode("signatures").alias("signature"))
        .withColumns({"first": F.min("set_id").over(same), "last": F.max("set_id").over(same), "n": F.count("*").over(same)})
        .where("first <> last").drop("first", "last").distinct()
        .withColumn("place", F.row_number().over(frequent)).where("place > more")
        .withColumn("shares", F.sum("n").over(Window.partitionBy("set_id", "band"))).select("signature", "set_id", "shares"), "members")
    profiles = stage(
        known.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id")
        .agg(F.min("id").alias("id"), F.min("n_shingles").alias("n"),
             *(F.expr(f"max_by({s}, fine IS NOT NULL)").alias(s) for s in _SKETCH), F.max("fine").alias("fine")), "profiles")

    def compare(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that are similar enough by their whole shingle sets."""
        fine = profiles.select("set_id", "id", "n", "fine")
        pairs = stage(
            pairs.join(fine.toDF("a", "a_id", "m", "x"), "a").join(fine.toDF("b", "b_id", "n", "y"), "b")
            .where(f"{100 + percent} * aggregate(zip_with(x, y, (s, t) -> bit_count(s ^ t)), 0, (s, t) -> s + t) "
                   f"<= {100 - percent} * (m + n)").select("a", "b", "a_id", "b_id"), "pairs")
        ids = stage(pairs.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct(), "compared")
        found = texts.join(ids, "id", "left_semi")
        both = pairs.join(found.toDF("a_id", "x"), "a_id").join(found.toDF("b_id", "y"), "b_id").select("a", "b", "x", "y")
        return stage(both.mapInArrow(_compare(words, percent), "a bigint, b bigint"), "links")

    differing = " + ".join(f"bit_count(p.{s} ^ q.{s})" for s in _SKETCH)
    possible = F.expr(f"{percent} * greatest(p.n, q.n) <= 100 * least(p.n, q.n) AND "
                      f"{100 + percent} * ({differing}) <= {100 - percent} * (p.n + q.n)")
    stars = members.select(F.col("set_id").alias("a"), F.max(F.struct("shares", "set_id")).over(same).alias("centre")) \
        .where("a <> centre.set_id").select("a", "centre.shares", F.col("centre.set_id").alias("b")).distinct()
    links = compare(
        stars.join(profiles.alias("p"), F.expr("a = p.set_id"))
        .join(profiles.alias("q"), F.expr("b = q.set_id") & possible).groupBy("a").agg(F.max(F.struct("shares", "b")).alias("centre")).select("a", "centre.b"))
    joined = profiles.select("set_id").join(components(links).toDF("set_id", "component"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    grouped = members.select("signature", "set_id").join(stage(joined, "joined"), "set_id")
    open_ = grouped.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x <> y").select("signature")
    earlier = Window.partitionBy("set_id").orderBy("signature").rowsBetween(-_BEFORE, -1)
    apart = stage(grouped.join(open_, "signature", "left_semi").withColumn("before", F.collect_list("signature").over(earlier)), "apart") \
        .join(profiles.drop("id", "fine"), "set_id")
    more = compare(
        apart.alias("p").join(apart.alias("q"), F.expr(
            "p.signature = q.signature AND p.set_id < q.set_id AND p.component <> q.component AND "
            "NOT arrays_overlap(p.before, q.before)") & possible)
        .select(F.col("p.set_id").alias("a"), F.col("q.set_id").alias("b")).distinct())

    groups = components(links.union(more)).toDF("set_id", "component")
    smallest = known.groupBy("set_id").agg(F.min("id").alias("least")).join(groups, "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = stage(smallest, "smallest")
    named = smallest.join(smallest.groupBy("component").agg(F.min("least").alias("component_id")), "component") \
        .select("set_id", "component_id")
    return features.select("id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.expr("CASE WHEN id IS NOT NULL THEN coalesce(component_id, id) END").alias("component_id"))
