"""Last-row-wins selection: the upsert semantics of the detail layer.

A key repeated in a load batch keeps the values of its last row in load order.
The choice is a grouped ``max_by`` over the load order, which Spark evaluates as
a partial (map-side) aggregate followed by one shuffle on the key, so a key that
repeats many times costs no more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order``; NULLs of that row kept.

    ``columns`` is the output column list (keys included), in order; it defaults to
    every column of ``df`` except the ordering columns.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in order]
    values = [c for c in columns if c not in keys]
    picked = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]) if values else F.lit(1),
                      F.struct(*[F.col(c) for c in order])).alias("_last"))
    )
    return picked.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c)
                           for c in columns])
