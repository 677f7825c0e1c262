"""Near duplicates by SimHash, found with masks that cover every pair within the radius.

Each bit of a fingerprint gets a vector of radius + 1 bits. A mask keeps the bits whose vector has an
odd product with the mask's own vector. Any ``radius`` bits have a mask that keeps none of them, so
two fingerprints that differ in no more bits are equal under at least one mask: no near pair is lost.

Fingerprints that are equal under a mask form a group. Groups of no more members than there are masks
are compared pair by pair. In larger ones each member is compared with one other. Where that leaves a
group in several parts, its members get masks for the bits that are still free, which makes smaller
groups, until all near pairs are connected. So the work for a member never grows with its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.components import components
from ledgerbook.llm.staging import stage
from ledgerbook.llm.words import slices

BITS = 64
_SEED = 42
#: Shingles whose bits are counted at a time.
_SHINGLES = 1 << 16
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if it is in over half of the hashes."""
    joined = b" ".join((text or b"").translate(_LOWER).split())
    if not joined:
        return 0
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    n = min(words, len(starts))
    starts, ends = starts[:len(starts) - n + 1], ends[n - 1:]
    view, count = memoryview(joined), np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _SHINGLES):
        part = zip(starts[i:i + _SHINGLES].tolist(), ends[i:i + _SHINGLES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(view[a:b], _SEED) for a, b in part], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [fingerprint(t, words) for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.int64())], ["id", "simhash"])

    return run


@lru_cache(maxsize=100_000)
def covering_masks(kept: int, radius: int) -> list[int]:
    """Masks that keep the bits of ``kept`` and some of the others, as signed 64-bit numbers.

    Values that agree in ``kept`` and differ in at most ``radius`` bits agree under one mask or more.
    Each mask keeps at least one further bit if more than ``radius`` are free.
    """
    free = [i for i in range(BITS) if not kept >> i & 1]
    vectors = sorted(range(1, 2 << radius), key=lambda v: (v.bit_count(), v))
    masks = {sum(1 << bit for k, bit in enumerate(free) if (vectors[k % len(vectors)] & own).bit_count() & 1) | kept % (1 << BITS)
             for own in vectors}
    return sorted(m - (m >> BITS - 1 << BITS) for m in masks)


def near_groups(values: DataFrame, radius: int = 4) -> DataFrame:
    """(value, component) for each value of the column ``value`` that others are near to, directly or through others.

    ``values`` are distinct 64-bit numbers; two are near if they differ in at most ``radius`` bits. ``component``
    is the smallest value of its group. Values without any near one have no row.
    """
    @F.arrow_udf("array<bigint>")
    def masks(kept: pa.Array) -> pa.Array:
        return pa.array([covering_masks(k, radius) for k in kept.to_pylist()], pa.list_(pa.int64()))

    most = (2 << radius) - 1
    links = None
    rest = values.select("value", F.lit(0).cast("bigint").alias("mask"))
    while True:
        signed = rest.select("value", F.explode(masks("mask")).alias("mask")).withColumn("key", F.expr("value & mask")).distinct()
        several = stage(signed.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("value").alias("first")).where("n > 1"), "several")
        members = stage(signed.join(several, ["mask", "key"]), "members")
        pairs = members.where(F.col("n") <= most).groupBy("mask", "key").agg(F.collect_list("value").alias("all")) \
            .select(F.explode("all").alias("a"), "all") \
            .select("a", F.explode(F.expr(f"filter(all, b -> b > a AND bit_count(a ^ b) <= {radius})")).alias("b"))
        stars = members.where(F.col("n") > most).select(F.col("value").alias("a"), F.col("first").alias("b")) \
            .where(f"a <> b AND bit_count(a ^ b) <= {radius}")
        near = pairs.union(stars).distinct()
        links = stage(near if links is None else near.union(links), "links")
        groups = stage(components(links).toDF("value", "component"), "components")
        placed = members.where(F.col("n") > most).join(groups, "value", "left").select(
            "value", "mask", "key", F.coalesce("component", "value").alias("component"))
        apart = placed.groupBy("mask", "key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        rest = stage(placed.join(apart, ["mask", "key"], "left_semi").select("value", "mask"), "apart")
        if rest.isEmpty():
            return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns a row for each row of ``docs``: the id, fingerprint (16 hex digits) and component_id (the smallest id
    of its group, its own included). A text of fewer than ``words`` words is one shingle. Null texts and texts
    without words have fingerprint zero and link like any other. Rows that repeat an id are documents of their own.
    Rows without an id are grouped too, but a group without any id has a null component_id. No rows give no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = stage(texts.mapInArrow(_fingerprints(words), f"id {id_type}, simhash bigint"), "fingerprints")
    least = stage(prints.groupBy(F.col("simhash").alias("value")).agg(F.min("id").alias("least")), "values")
    named = least.join(near_groups(least.select("value"), radius), "value", "left") \
        .withColumn("component", F.coalesce("component", "value"))
    named = stage(named, "named")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select(F.col("value").alias("simhash"), "component_id")
    return prints.join(groups, "simhash").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
