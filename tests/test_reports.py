"""Subtotals of the trial balance and the export of the detail layer."""

import os

from ledgerbook.plans import exports
from ledgerbook.sources.warehouse import Warehouse

from tests.compare import assert_same_rows


def test_exported_files_hold_the_tables(spark, sf_dirty):
    parts = [f"""SELECT '{table}' AS table_name, {f"CAST(date_trunc('month', {day}) AS DATE)" if day else "CAST(NULL AS DATE)"} AS period,
                 sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows, sum(n * nulls)::BIGINT AS null_cells
                 FROM (SELECT *, count(*) AS n FROM (SELECT *, {" + ".join(f'CAST("{c}" IS NULL AS INT)' for c in columns)} AS nulls FROM {table}) GROUP BY ALL)
                 GROUP BY ALL""" for table, day in exports.EXPORTED.items()
             for columns in [spark.read.parquet(os.path.join(sf_dirty, f"{table}.parquet")).columns]]
    wh = Warehouse(spark)
    assert_same_rows(exports.detail_layer_export(spark, sf_dirty, wh), sf_dirty, " UNION ALL ".join(parts))


def test_digest_notices_each_difference(spark):
    digest = lambda *rows: exports.content_digest(spark.createDataFrame(rows, "a int, b string, c string"))
    rows = [(1, "x", None), (1, "x", None), (2, None, "x")]
    assert digest(*rows) == digest(*reversed(rows))
    others = [rows[1:], [*rows, rows[0]], [rows[0], rows[2], rows[2]], [(1, "X", None), *rows[1:]], [(1, None, "x"), *rows[1:]]]
    assert len({digest(*rows), *(digest(*o) for o in others)}) == 6
