"""Overlapping validity intervals within a key, found without comparing all pairs.

Within one key the versions are sorted by start (starts are distinct, since the
start is part of the version key).  The versions overlapping version i from the
right are exactly the next K_i versions in that order, where K_i counts the later
starts that are <= i's end.  K_i comes from one running count over the merged
start and end events of the key, and the pairs are produced by expanding i to the
positions i+1 .. i+K_i and joining back on (key, position).  The work is
proportional to the versions plus the pairs found, even for a key holding a large
share of the rows, instead of the square of the key's versions that a self-join
on the key would compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Pairs (first, second) of one key with first.start < second.start <= first.end.

    ``end`` is inclusive and NULL means open.  Output: key, first_start, first_end,
    second_start, second_end.
    """
    v = df.select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"))
    by_start = Window.partitionBy("k").orderBy("s")
    v = v.withColumn("pos", F.row_number().over(by_start))

    # events: a start (kind 0) sorts before an end (kind 1) of the same day, and an
    # open end sorts after everything
    events = v.select("k", "pos", F.explode(F.array(
        F.struct(F.col("s").alias("day"), F.lit(0).alias("kind")),
        F.struct(F.col("e").alias("day"), F.lit(1).alias("kind")))).alias("ev"))
    running = Window.partitionBy("k").orderBy(
        F.col("ev.day").asc_nulls_last(), F.col("ev.kind")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn(
        "starts_so_far", F.sum(F.when(F.col("ev.kind") == 0, 1).otherwise(0)).over(running))
    reach = counted.where(F.col("ev.kind") == 1).select(
        "k", "pos", (F.col("starts_so_far") - F.col("pos")).alias("n_after"))

    firsts = v.join(reach, ["k", "pos"]).where(F.col("n_after") > 0)
    expanded = firsts.select(
        "k", F.col("s").alias("first_start"), F.col("e").alias("first_end"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + F.col("n_after"))).alias("pos"))
    seconds = v.select("k", "pos", F.col("s").alias("second_start"),
                       F.col("e").alias("second_end"))
    pairs = expanded.join(seconds, ["k", "pos"])
    return pairs.select(F.col("k").alias(key), "first_start", "first_end", "second_start",
                        "second_end")
