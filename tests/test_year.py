"""Closing months in turn, restating them, and reports on tables that loads have changed."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerbook.plans import balance, loads, year
from ledgerbook.sources.warehouse import Warehouse

from tests.ledger_fixture import D, account, january_ledger, posting, write_ledger
from tests.test_loads import LINES


def multiset(df):
    return sorted(map(repr, df.collect()))


def with_files(spark, folder, files):
    """Put delivered files (made up for the test) into a folder of tables."""
    rows = [(name, i + 1, bytearray(line)) for name, lines in files.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES).write.mode("overwrite").parquet(os.path.join(folder, "landing_lines.parquet"))
    return folder


def test_closes_and_restatement_equal_a_full_rebuild(spark, sf_small):
    """After two closes with late postings, the restated marts are those that all postings give."""
    wh, end = Warehouse(spark), dt.date(2018, 2, 28)
    year.year_close(spark, sf_small, warehouse=wh, last_month=2)
    ends = F.col("on_date").isin(dt.date(2018, 1, 31), end)
    published = {(r.on_date, r.account_rk): r for r in wh.read(balance.BALANCE_MART).where(ends).collect()}
    moved = year.restate_closed_year(spark, sf_small, wh, last_month=2).collect()

    other = Warehouse(spark)
    full = balance.account_balance_period(spark, sf_small, dt.date(2018, 1, 1), end, other)
    assert multiset(wh.read(balance.BALANCE_MART).select(full.columns)) == multiset(full)
    assert multiset(wh.read(balance.LEFT_OUT_TABLE)) == multiset(other.read(balance.LEFT_OUT_TABLE))
    restated = {(r.on_date, r.account_rk): r for r in full.where(ends).collect()}
    values = lambda r: r and (r.balance_out, r.balance_out_rub)
    expected = {k: (values(published.get(k)), values(restated.get(k))) for k in published.keys() | restated.keys()}
    found = {(r.on_date, r.account_rk): tuple(None if pair[0] is None else pair for pair in (
        (r.published_balance, r.published_balance_rub), (r.restated_balance, r.restated_balance_rub))) for r in moved}
    assert found == {k: v for k, v in expected.items() if v[0] != v[1]} and found
    assert all(r.difference == r.restated_balance - r.published_balance for r in moved if None not in (r.restated_balance, r.published_balance))


def test_a_large_day_takes_several_files(spark):
    wh, key = Warehouse(spark), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(40_000).selectExpr("date'2018-01-01' AS on_date", "id AS account_rk", "CAST(id AS DECIMAL(23,8)) AS balance_out",
                                          "CAST(id AS DECIMAL(23,8)) AS balance_out_rub").repartition(8)
    spark.conf.set(key, "64k")
    try:
        counts, written = balance.write_balances(wh, rows, [D(2018, 1, 1), D(2018, 1, 2)], "p"), wh.read(balance.BALANCE_MART)
    finally:
        spark.conf.unset(key)
    assert written.count() == 40_000 and written.select(F.input_file_name()).distinct().count() > 1
    assert [r.row_count for r in wh.procedure_log().collect()] == [40_000]


def test_postings_are_summed_once_for_all_closes(spark, monkeypatch):
    calls = []
    sums = year.known_sums
    monkeypatch.setattr(year, "known_sums", lambda *args: calls.append(args[1:]) or sums(*args))
    year.year_close(spark, january_ledger(spark), last_month=2)
    assert calls == [(D(2018, 1, 1), D(2018, 2, 28))]


def test_closes_and_restatement_sum_postings_once(spark, monkeypatch):
    """A posting that comes too late moves both accounts' balances at its month's end and the next."""
    accounts = [account(1, 30102, "А", "643", end=D(2018, 12, 31)), account(2, 30111, "П", "643", end=D(2018, 12, 31), line=2)]
    late = (D(2018, 1, 9), 2, 1, Decimal(9), Decimal(9), "ft_posting_f_3.csv", dt.datetime(2018, 2, 2))
    postings = [posting(D(2018, 1, 9), 2, 1, 100), posting(D(2018, 1, 9), 1, 2, 1), late]
    seeds = [(D(2017, 12, 31), rk, 1, Decimal(1000), "ft_balance_f_1.csv", rk) for rk in (1, 2)]
    calls, sums, months = [], year.daily_side_sums, year._months
    monkeypatch.setattr(year, "daily_side_sums", lambda *args: calls.append(1) or sums(*args))
    monkeypatch.setattr(year, "_months", lambda y, last_month=12: months(y, 2))
    moved = year.closed_balance_restatement(spark, write_ledger(spark, accounts, postings, seeds, [], [30102, 30111])).collect()
    assert {(r.on_date, r.account_rk): (r.published_balance, r.difference) for r in moved} == {
        (day, rk): (1099, 9) for day in (D(2018, 1, 31), D(2018, 2, 28)) for rk in (1, 2)}
    assert len(calls) == 1
