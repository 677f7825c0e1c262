"""Daily account turnover: the turnover mart (dm_account_turnover_f).

For a day d and an account, the credit total sums the postings where the account
is the credit account, the debit total those where it is the debit account.  The
day job keeps an account when it exists in some account version and both totals
are non-NULL; it converts both totals to rubles at the rate of the account's
currency valid on d (exclusive end dates), rate 1 when there is none.  Every
matching (account version, rate version) combination gives its own row.

The period jobs run the day rule for every day at once: postings are filtered to
the period at the scan, split into legs and summed per (day, account) in one
grouped pass; the result is joined to account versions valid on its day and to a
per-day rate calendar.  No loop over days, one scan of the postings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.functions.dates import as_date, to_date
from ledgerbook.functions.money import convert, or_zero
from ledgerbook.operators.joins import broadcast_if_bounded, join_as_of
from ledgerbook.operators.legs import daily_side_sums
from ledgerbook.operators.rates import rate_calendar
from ledgerbook.schemas import TURNOVER, TURNOVER_COLUMNS
from ledgerbook.sources.tables import Tables
from ledgerbook.sources.warehouse import Warehouse, wall_clock

PROC_TURNOVER = "ds.fill_account_turnover_f"
TURNOVER_MART = "dm_account_turnover_f"


def turnover_from_sums(sums: DataFrame, accounts_raw: DataFrame, accounts: DataFrame,
                       rates: DataFrame, start: dt.date, end: dt.date,
                       include_one_sided: bool = False) -> DataFrame:
    """Turnover rows from per-(on_date, account_rk) side sums.

    ``accounts_raw`` decides which accounts exist (any version, any dates);
    ``accounts`` are the account versions for the currency, ``rates`` the rate
    versions.  With ``include_one_sided`` an account-day needs only one non-NULL
    side, and the missing side is 0.
    """
    known = accounts_raw.select("account_rk").distinct()
    kept = sums.join(known, "account_rk", "left_semi")
    if include_one_sided:
        kept = (kept.where(F.col("credit_amount").isNotNull() | F.col("debet_amount").isNotNull())
                .withColumn("credit_amount", or_zero("credit_amount"))
                .withColumn("debet_amount", or_zero("debet_amount")))
    else:
        kept = kept.where(F.col("credit_amount").isNotNull() & F.col("debet_amount").isNotNull())
    versions = accounts.select("account_rk", "data_actual_date", "data_actual_end_date",
                               "currency_rk")
    with_currency = join_as_of(kept, versions, "account_rk", "on_date",
                               version_columns=["currency_rk"])
    calendar = broadcast_if_bounded(
        rate_calendar(rates, start, end).select("currency_rk", "on_date",
                                                F.col("reduced_cource").alias("rate")))
    priced = with_currency.join(calendar, ["currency_rk", "on_date"], "left")
    return priced.select(
        "on_date", "account_rk",
        "credit_amount", convert("credit_amount", "rate").alias("credit_amount_rub"),
        "debet_amount", convert("debet_amount", "rate").alias("debet_amount_rub"),
    )


def account_turnover(tables: Tables, start, end, include_one_sided: bool = False,
                     postings: DataFrame | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Turnover rows for every day of [start, end], both included.

    ``sums`` passes the postings' sums by side (``daily_side_sums``) when they are already built.
    """
    start, end = to_date(start), to_date(end)
    if sums is None:
        p = tables.postings if postings is None else postings
        sums = daily_side_sums(p.where(F.col("oper_date").between(as_date(start), as_date(end))))
    else:
        sums = sums.where(F.col("on_date").between(as_date(start), as_date(end)))
    versions = tables.account_versions("data_actual_end_date", "currency_rk")
    rates = tables.rate_versions("data_actual_end_date", "reduced_cource", "code_iso_num")
    return turnover_from_sums(sums, tables.accounts_raw, versions, rates, start, end,
                              include_one_sided)


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def write_days(wh: Warehouse, rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Replace some days in the turnover mart, log each day that wrote rows; return the rows."""
    began = wall_clock()
    counts, written = wh.replace_dates(TURNOVER_MART, rows, TURNOVER, "on_date", days)
    wh.log_procedure(PROC_TURNOVER, counts, began, wall_clock())
    return written.select(*TURNOVER_COLUMNS)


def write_turnover(wh: Warehouse, rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Replace the period's days in the turnover mart, log each day that wrote rows."""
    return write_days(wh, rows, _days(start, end))


def account_turnover_day(spark: SparkSession, tables_dir: str, on_date=dt.date(2018, 3, 15),
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Turnover of one day, written to the turnover mart (the day job)."""
    d = to_date(on_date)
    wh = warehouse or Warehouse(spark)
    rows = account_turnover(Tables(spark, tables_dir, wh), d, d)
    return write_turnover(wh, rows, d, d)


def account_turnover_period(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                            end=dt.date(2018, 1, 31), warehouse: Warehouse | None = None
                            ) -> DataFrame:
    """The day job for every day of a period (January 2018 by default), written to the mart."""
    s, e = to_date(start), to_date(end)
    wh = warehouse or Warehouse(spark)
    rows = account_turnover(Tables(spark, tables_dir, wh), s, e)
    return write_turnover(wh, rows, s, e)


def account_turnover_full_history(spark: SparkSession, tables_dir: str,
                                  start=dt.date(2018, 1, 1), end=dt.date(2018, 12, 31),
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """The day job over the whole posting year, written to the mart partitioned by day."""
    return account_turnover_period(spark, tables_dir, start, end, warehouse)


def account_turnover_one_sided(spark: SparkSession, tables_dir: str, start=dt.date(2018, 1, 1),
                               end=dt.date(2018, 1, 31)) -> DataFrame:
    """January turnover that also keeps accounts with postings on one side only."""
    return account_turnover(Tables(spark, tables_dir), start, end, include_one_sided=True)
