"""Join operators of the ledger: bounded broadcasts, as-of joins and lookups.

Which side may be broadcast is decided by a row-count check, never assumed:
``broadcast_if_bounded`` counts at most ``max_rows + 1`` rows of the candidate
side and hints a broadcast only when it fits.  Otherwise the join is left to
Spark (sort-merge, or a broadcast that adaptive execution picks from runtime
sizes), so a dimension that grows with the data never lands whole on every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.functions.dates import valid_on

# Upper bound, in rows, for a side that is hinted for broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, day_col: str,
               start_col: str = "data_actual_date", end_col: str = "data_actual_end_date",
               inclusive_end: bool = False, how: str = "left",
               version_columns: Sequence[str] | None = None) -> DataFrame:
    """Join every fact row to every version of its key valid on the fact's day.

    The join is an equi-join on ``key`` with the validity test as a residual
    condition, so Spark can hash or sort-merge on the key.  ``how='left'`` keeps
    facts that find no version (with NULL version columns).
    """
    vcols = list(version_columns) if version_columns is not None else \
        [c for c in versions.columns if c != key]
    v = versions.select(F.col(key).alias("_v_key"), *[F.col(c).alias(f"_v_{c}") for c in
                                                        set(vcols) | {start_col, end_col}])
    cond = (facts[key] == v["_v_key"]) & valid_on(
        v[f"_v_{start_col}"], v[f"_v_{end_col}"], facts[day_col], inclusive_end)
    joined = facts.join(v, cond, how)
    return joined.select(*[facts[c] for c in facts.columns],
                         *[F.col(f"_v_{c}").alias(c) for c in vcols])


def lookup_or_default(df: DataFrame, dictionary: DataFrame, left_key: str, right_key: str,
                      value: str, default: str, alias: str | None = None) -> DataFrame:
    """Left join a dictionary on a code and take ``value``; ``default`` when missing or NULL.

    Every dictionary row with the code matches (several versions repeat the row).
    """
    d = dictionary.select(F.col(right_key).alias("_d_key"), F.col(value).alias("_d_value"))
    joined = df.join(d, df[left_key] == d["_d_key"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(F.col("_d_value"), F.lit(default)).alias(alias or value))


def join_as_of_skewed(facts: DataFrame, versions: DataFrame, key: str, day_col: str,
                      salt_columns: Sequence[str], buckets: int = 16,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      version_columns: Sequence[str] | None = None,
                      inclusive_end: bool = False) -> DataFrame:
    """``join_as_of`` (left) for facts whose key is hot, e.g. one account on a large
    share of posting legs.

    A versions side within ``max_broadcast_rows`` is broadcast, so no key is ever
    shuffled.  A larger one is joined on (key, salt): every fact row gets a salt
    from a hash of ``salt_columns`` (deterministic, so a retried task salts alike)
    and every version is repeated once per salt, which splits a hot key over
    ``buckets`` tasks while each fact still meets every version of its key.
    """
    n = versions.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        return join_as_of(facts, F.broadcast(versions), key, day_col,
                          version_columns=version_columns, inclusive_end=inclusive_end)
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*salt_columns), F.lit(buckets)))
    spread = versions.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    vcols = list(version_columns) if version_columns is not None else \
        [c for c in versions.columns if c != key]
    v = spread.select(F.col(key).alias("_v_key"), F.col("_salt").alias("_v_salt"),
                      *[F.col(c).alias(f"_v_{c}") for c in
                        set(vcols) | {"data_actual_date", "data_actual_end_date"}])
    cond = ((salted[key] == v["_v_key"]) & (salted["_salt"] == v["_v_salt"])
            & valid_on(v["_v_data_actual_date"], v["_v_data_actual_end_date"], salted[day_col],
                       inclusive_end))
    joined = salted.join(v, cond, "left")
    return joined.select(*[salted[c] for c in facts.columns],
                         *[F.col(f"_v_{c}").alias(c) for c in vcols])
