"""Exporting the detail layer to files, and proving that the files hold what the tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse, wall_clock

#: The tables that are exported, and the date that divides the growing ones into months.
EXPORTED = {"ft_posting": "oper_date", "ft_balance": "on_date", "md_account": None, "md_exchange_rate": None,
            "md_ledger_account": None, "dict_currency": None, "product_info": None, "deal_info": None,
            "loan_holiday": None, "rd_account": None, "rd_account_balance": "effective_date"}


class ExportDiffers(RuntimeError):
    """The exported files don't hold the rows of their table."""


def content_digest(df: DataFrame) -> tuple:
    """(rows, sum of row hashes): equal for the same rows in any order, repeats included."""
    # Hashing skips NULL, so the places of NULL values are hashed too.
    row = F.xxhash64(*(F.col(c) for c in df.columns), *(F.col(c).isNull() for c in df.columns))
    return tuple(df.agg(F.count("*"), F.sum(row.cast("decimal(20,0)"))).first())


def content_figures(df: DataFrame, table: str, date_col: str | None) -> DataFrame:
    """Rows, different rows and NULL values of a table, by month if it has a date."""
    period = F.trunc(date_col, "month") if date_col else F.lit(None).cast("date")
    nulls = reduce(lambda n, c: n + F.col(c).isNull().cast("int"), df.columns, F.lit(0))
    return df.groupBy(*df.columns).agg(F.count("*").alias("_n")) \
        .groupBy(F.lit(table).alias("table_name"), period.alias("period")) \
        .agg(F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows"), F.sum(F.col("_n") * nulls).alias("null_cells"))


def export_table(tables: Tables, wh: Warehouse, table: str) -> DataFrame:
    """Write a whole table to files in place of its last export; return the rows as read back.

    Raises ``ExportDiffers``, after logging it, if the files don't hold the table's rows.
    """
    began = wall_clock()
    source = tables.read(table)
    n = wh.overwrite(f"{table}_export", source, source.schema)
    files = wh.read(f"{table}_export")
    same = content_digest(source) == content_digest(files)
    wh.log_loads([(began, wall_clock(), "SUCCESS" if same else "FAILED", None if same else "the files differ from the table",
                   f"{table}_export", n if same else 0)], replace=True)
    if not same:
        raise ExportDiffers(f"the exported files of {table} differ from the table")
    return files


def detail_layer_export(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Export every table of the detail layer and describe the files: rows, different rows and NULL values."""
    wh = warehouse or Warehouse(spark)
    tables = Tables(spark, tables_dir, wh)
    return reduce(DataFrame.unionByName, [content_figures(export_table(tables, wh, t), t, d) for t, d in EXPORTED.items()])
