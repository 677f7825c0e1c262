"""Closing months one after the other, and loads that fail or are repeated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerbook.plans import balance, checks, loads
from ledgerbook.sources.warehouse import Warehouse


def multiset(df):
    return sorted(map(repr, df.collect()))


def test_any_day_equals_the_series(spark, sf_small):
    day = dt.date(2018, 3, 15)
    series = balance.account_balance_period(spark, sf_small, dt.date(2018, 1, 1), day)
    found = balance.account_balance_day(spark, sf_small, day)
    assert multiset(found) == multiset(series.where(F.col("on_date") == day))


def test_failed_write_keeps_the_table(spark):
    wh = Warehouse(spark)
    rows = spark.range(5)
    wh.overwrite("kept", rows, rows.schema)
    with pytest.raises(Exception, match="made to fail"):
        wh.overwrite("kept", rows.select(F.expr("IF(id = 3, raise_error('made to fail'), id)").alias("id")), rows.schema)
    assert wh.read("kept").count() == 5
    assert wh.overwrite("kept", rows.limit(2), rows.schema) == 2 and wh.read("kept").count() == 2


def test_rejected_chart_leaves_the_stored_one(spark, sf_small, tmp_path):
    wh = Warehouse(spark)
    stored = multiset(loads.load_ledger_chart_conform(spark, sf_small, wh))
    chart = spark.read.parquet(f"{sf_small}/md_ledger_account.parquet")
    chart.withColumn("start_date", F.lit(None).cast("date")).write.parquet(str(tmp_path / "md_ledger_account.parquet"))
    assert multiset(loads.load_ledger_chart_conform(spark, str(tmp_path), wh)) == stored and stored
    chart.limit(1).withColumn("ledger_account_name", F.lit("new")).write.mode("overwrite").parquet(
        str(tmp_path / "md_ledger_account.parquet"))
    merged = loads.load_ledger_chart_conform(spark, str(tmp_path), wh)
    assert merged.count() == len(stored) and merged.where("ledger_account_name = 'new'").count() == 1


def test_repeated_loads(spark, sf_small):
    wh = Warehouse(spark)
    first, second = ({r[0]: r for r in loads.load_detail_layer(spark, sf_small, wh).collect()} for _ in range(2))
    for table in ("ft_posting", "deal_info"):
        assert second[table].rows_after == first[table].rows_after + first[table].rows_in
    ids = [r.id for r in wh.read("data_load_log").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0


def test_scan_reads_every_kind_of_file(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/landing_lines.parquet").where("line_no > 1 AND line <> X''")
    found = loads.csv_scan_inferred(spark, sf_small)
    assert multiset(found.select("file_name").distinct()) == multiset(lines.select("file_name").distinct())
    assert dict(found.dtypes)["account_rk"] in ("int", "bigint")


def test_code_points(spark):
    row = spark.createDataFrame([("A\n🙂",)], "x string").select(checks._code_points("x")).first()
    assert row[0] == "U+0041 U+000A U+1F642"
