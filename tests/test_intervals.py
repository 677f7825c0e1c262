"""Overlapping version pairs against a brute-force enumeration of all pairs."""

import datetime as dt
import random

from pyspark.sql import types as T

from ledgerbook.operators.intervals import overlapping_pairs

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.DateType()),
                       T.StructField("e", T.DateType())])


def brute_force(rows):
    out = set()
    for k1, s1, e1 in rows:
        for k2, s2, e2 in rows:
            if k1 == k2 and s1 < s2 and (e1 is None or s2 <= e1):
                out.add((k1, s1, e1, s2, e2))
    return out


def random_versions(seed: int):
    rng = random.Random(seed)
    base = dt.date(2018, 1, 1)
    rows = []
    # one hot key with many versions, and many small keys; some versions end before
    # they start, some are open
    for k, n in [(0, 120)] + [(k, rng.randint(1, 4)) for k in range(1, 60)]:
        starts = rng.sample(range(0, 400), n)
        for s in starts:
            start = base + dt.timedelta(days=s)
            r = rng.random()
            end = None if r < 0.15 else start + dt.timedelta(days=rng.randint(-3, 60))
            rows.append((k, start, end))
    return rows


def test_overlapping_pairs_equal_brute_force(spark):
    for seed in (1, 2, 3):
        rows = random_versions(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {tuple(r) for r in overlapping_pairs(df, "k", "s", "e").collect()}
        assert got == brute_force(rows)
        assert len(got) > 0
