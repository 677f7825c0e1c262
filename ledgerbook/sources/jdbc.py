"""Reading and writing detail and mart tables in an external relational database.

Reads are split into parallel range queries on a numeric or date column, so a
large table is fetched by many tasks; writes are batched inserts from every
partition.  The connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int = 16) -> DataFrame:
    """A database table as a DataFrame; range-partitioned when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "append", batch_size: int = 10_000,
                truncate: bool = False) -> None:
    """Insert a DataFrame into a database table in batches from every partition.

    ``mode='overwrite'`` with ``truncate=True`` empties the table and keeps its
    definition, the equivalent of a full refresh.
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", str(truncate).lower()))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
