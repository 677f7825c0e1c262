"""Closing a year month by month, restating closed balances, and reports on loaded tables.

* ``year_close`` closes each month with the postings known on its report date and rolls on from
  the balances that the previous close stored.
* ``closed_balance_restatement`` brings turnover and balances up to date with the postings that came
  too late, for the accounts they touch, and lists the published balances that move.
* ``load_to_report`` loads delivered files and rebuilds the marts and reports from the loaded tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, month_bounds
from ledgerbook.operators.balances import balance_series
from ledgerbook.operators.legs import daily_side_sums
from ledgerbook.plans.balance import (BALANCE_MART, LEFT_OUT, LEFT_OUT_TABLE, PROC_BALANCE, opening_rows,
                                      roll_balances, write_balances)
from ledgerbook.plans.form101 import F101_MART, report_months
from ledgerbook.plans.loads import load_detail_layer
from ledgerbook.plans.turnover import (TURNOVER_MART, account_turnover, account_turnover_full_history, turnover_from_sums,
                                       write_days, write_turnover)
from ledgerbook.schemas import BALANCE_COLUMNS, F101_COLUMNS, MONEY, TURNOVER_COLUMNS
from ledgerbook.sources.landing import ACCOUNT_FILE, BALANCE_FILE, POSTING_FILE
from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse

Month = tuple[dt.date, dt.date]


def _months(year: int, last_month: int = 12) -> list[Month]:
    return [month_bounds(year, m) for m in range(1, last_month + 1)]


def _late() -> Column:
    """Whether a posting was loaded too late for the close of its month.

    The report date is the first day of the next month; what is loaded on it still counts.
    """
    return F.col("loaded_at") >= F.date_add(F.last_day("oper_date"), 2).cast("timestamp_ntz")


def known_sums(postings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sums by day, account and side of the postings that take part in the closes of the months in [first, last]."""
    return daily_side_sums(postings.where(F.col("oper_date").between(as_date(first), as_date(last)) & ~_late()))


def sums_by_arrival(postings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sums by day, account and side of the postings in [first, last], those that came too late (``late``) apart."""
    return daily_side_sums(postings.where(F.col("oper_date").between(as_date(first), as_date(last))).withColumn("late", _late()), ["late"])


def close_month(spark: SparkSession, tables_dir: str, wh: Warehouse, month: Month, sums: DataFrame | None = None) -> DataFrame:
    """Close one month with the postings known on its report date; return its trial balance.

    ``sums`` passes the ``known_sums`` of a period with the month when they are already built.
    """
    tables = Tables(spark, tables_dir, wh)
    sums = known_sums(tables.postings, *month) if sums is None else sums
    turnover = write_turnover(wh, account_turnover(tables, *month, sums=sums), *month)
    seed, days = roll_balances(tables, wh, *month, turnover)
    return report_months(spark, tables_dir, [month], wh, (turnover, seed.unionByName(days)))


def year_close(spark: SparkSession, tables_dir: str, year: int = 2018, warehouse: Warehouse | None = None,
               last_month: int = 12, sums: DataFrame | None = None) -> DataFrame:
    """Close the months of a year in turn, up to ``last_month``; return the trial balances of all closes.

    A posting that is loaded after a month's report date changes neither that month nor later balances.
    The postings are read and summed once for all closes; ``sums`` passes their ``known_sums`` when they
    are already built.
    """
    wh = warehouse or Warehouse(spark)
    months = _months(year, last_month)
    if sums is None:
        sums = known_sums(Tables(spark, tables_dir, wh).postings, months[0][0], months[-1][1])
        sums = wh.stage(sums.sortWithinPartitions("on_date"), "known_sums")  # a close reads the rows of its month only
    for month in months:
        close_month(spark, tables_dir, wh, month, sums)
    return wh.read(F101_MART).where(F.year("from_date") == year).select(*F101_COLUMNS)


def restate_closed_year(spark: SparkSession, tables_dir: str, wh: Warehouse, year: int = 2018, last_month: int = 12,
                        sums: DataFrame | None = None) -> DataFrame:
    """Bring a year's closed months, up to ``last_month``, up to date with late postings: turnover and balance marts.

    Only accounts with late postings are computed again, and of their turnover only the days that late
    postings have. ``sums`` passes the postings' ``sums_by_arrival`` when they are already built.
    Returns the published month-end balances that move (see ``closed_balance_restatement``).
    """
    months = _months(year, last_month)
    start, end = months[0][0], months[-1][1]
    tables = Tables(spark, tables_dir, wh)
    if sums is None:
        sums = wh.stage(sums_by_arrival(tables.postings, start, end), "sums_by_arrival")
    keys = wh.stage(sums.where("late").select("on_date", "account_rk"), "late_days")
    days = [r[0] for r in keys.select("on_date").distinct().collect()]
    accounts = wh.stage(keys.select("account_rk").distinct(), "late_accounts")
    month_ends = F.col("on_date").isin(*[as_date(m[1]) for m in months])
    published = wh.stage(wh.read(BALANCE_MART).where(month_ends).join(accounts, "account_rk", "left_semi"), "published")
    if days:
        whole = sums.join(keys, ["on_date", "account_rk"], "left_semi").groupBy("on_date", "account_rk") \
            .agg(*(F.sum(c).cast(MONEY).alias(c) for c in ("credit_amount", "debet_amount")))
        changed = turnover_from_sums(
            whole, tables.accounts_raw, tables.account_versions("data_actual_end_date", "currency_rk"),
            tables.rate_versions("data_actual_end_date", "reduced_cource", "code_iso_num"), min(days), max(days))
        stored = wh.read(TURNOVER_MART).where(F.col("on_date").isin(*[as_date(d) for d in days]))
        write_days(wh, stored.join(keys, ["on_date", "account_rk"], "left_anti").select(*TURNOVER_COLUMNS).unionByName(changed), days)

        turnover = wh.read(TURNOVER_MART).where(F.col("on_date").between(as_date(start), as_date(end)))
        versions = tables.account_versions("data_actual_end_date", "char_type")
        seed = opening_rows(tables, start - dt.timedelta(days=1))
        balances, left_out = balance_series(
            *(df.join(accounts, "account_rk", "left_semi") for df in (versions, turnover, seed)), start, end, wh.stage)
        period = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        others = wh.read(BALANCE_MART).where(F.col("on_date").between(as_date(start), as_date(end))) \
            .join(accounts, "account_rk", "left_anti")
        write_balances(wh, others.select(*BALANCE_COLUMNS).unionByName(balances), period, PROC_BALANCE)
        known = wh.read(LEFT_OUT_TABLE).join(accounts, "account_rk", "left_anti")
        wh.overwrite(LEFT_OUT_TABLE, known.select(*LEFT_OUT.fieldNames()).unionByName(left_out), LEFT_OUT)
    restated = wh.read(BALANCE_MART).where(month_ends).join(accounts, "account_rk", "left_semi")
    return moved_balances(published, restated)


def moved_balances(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Rows of (on_date, account_rk) whose balances differ, or that only one side has."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("on_date", "account_rk", F.col("balance_out").alias(f"{name}_balance"),
                         F.col("balance_out_rub").alias(f"{name}_balance_rub"), F.lit(True).alias(name))

    both = side(published, "published").join(side(restated, "restated"), ["on_date", "account_rk"], "full")
    same = F.lit(True)
    for c in ("balance", "balance_rub"):
        same = same & F.col(f"published_{c}").eqNullSafe(F.col(f"restated_{c}"))
    return both.where(F.col("published").isNull() | F.col("restated").isNull() | ~same).select(
        "on_date", "account_rk", "published_balance", "published_balance_rub", "restated_balance", "restated_balance_rub",
        (F.col("restated_balance") - F.col("published_balance")).alias("difference"),
        (F.col("restated_balance_rub") - F.col("published_balance_rub")).alias("difference_rub"))


def closed_balance_restatement(spark: SparkSession, tables_dir: str, year: int = 2018,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Close the year, then restate it with late postings and list the month-end balances that move.

    Closes and restatement share one pass over the postings.
    """
    wh = warehouse or Warehouse(spark)
    months = _months(year)
    sums = sums_by_arrival(Tables(spark, tables_dir, wh).postings, months[0][0], months[-1][1])
    sums = wh.stage(sums.sortWithinPartitions("on_date"), "sums_by_arrival")
    year_close(spark, tables_dir, year, wh, sums=sums.where("NOT late").drop("late"))
    return restate_closed_year(spark, tables_dir, wh, year, sums=sums)


def load_to_report(spark: SparkSession, tables_dir: str, year: int = 2018, warehouse: Warehouse | None = None) -> DataFrame:
    """Load delivered files, then rebuild a year's turnover, balances and trial balances from the loaded tables."""
    wh = warehouse or Warehouse(spark)
    load_detail_layer(spark, tables_dir, wh, kinds=(POSTING_FILE, BALANCE_FILE, ACCOUNT_FILE))
    months = _months(year)
    start, end = months[0][0], months[-1][1]
    turnover = account_turnover_full_history(spark, tables_dir, start, end, wh)
    seed, days = roll_balances(Tables(spark, tables_dir, wh), wh, start, end, turnover)
    return report_months(spark, tables_dir, months, wh, (turnover, seed.unionByName(days)))
