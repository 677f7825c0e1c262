"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerbook.session import scratch_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written rows.

    The files cut the lineage and survive the loss of an executor. They lie in a new
    folder under ``spark.checkpoint.dir`` for as long as that folder is kept.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
