"""Bounded samples for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str | list[str], most: int) -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of ``key``.

    Rows with the same key are taken or left together, so few rows may share one.
    """
    keys = [key] if isinstance(key, str) else key
    share = most / max(rows.count(), 1)
    return rows.where(F.abs(F.xxhash64(*keys, F.lit(17)) % 1_000_000) < share * 1_000_000)
